"""The column naming rule used for every source table.

A raw name is lower-cased, each run of characters outside ``a-z0-9``
(spaces, punctuation, non-ASCII letters) becomes one underscore, and
underscores are stripped from both ends: ``Order ID`` -> ``order_id``,
``Sub-Category`` -> ``sub_category``, ``Région`` -> ``r_gion``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTSIDE_NAME = re.compile(r"[^a-z0-9]+")


def normalize_name(name: str) -> str:
    """Apply the naming rule to one raw column name."""
    return _OUTSIDE_NAME.sub("_", name.lower()).strip("_")


def normalized_name_expr(name: Column) -> Column:
    """The same rule as a Spark expression, for names held in data (JSON keys)."""
    collapsed = F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_")
    return F.regexp_replace(collapsed, "^_+|_+$", "")
