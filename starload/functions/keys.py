"""Stable surrogate keys derived from a member's attributes.

A dimension member (for example a shipping destination) gets a 64-bit key
that is a pure function of its attribute values, so the same member receives
the same key on every run, whatever the input order or partitioning, and a
fact row can compute its key without joining to the dimension.

Each attribute is encoded as ``<length>:<text>`` (``~`` for null) and the
parts are joined with ``|`` before hashing, so ``('a', NULL)`` and
``(NULL, 'a')`` or ``('a|b', 'c')`` and ``('a', 'b|c')`` never share an
encoding. The hash is Spark's built-in 64-bit xxHash, evaluated JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def member_encoding(*attrs: Column | str) -> Column:
    """Unambiguous text encoding of an attribute tuple, nulls included."""
    parts = []
    for attr in attrs:
        text = _as_column(attr).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    return F.concat_ws("|", *parts)


def surrogate_key(*attrs: Column | str) -> Column:
    """64-bit key of an attribute tuple; equal tuples (nulls equal) give equal keys."""
    return F.xxhash64(member_encoding(*attrs))
