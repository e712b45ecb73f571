"""Tables as bags: rows with a signed number of copies, compared and added up without repeating a row.

A row that a table holds a billion times is one row here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "row_copies"


def as_bag(table: DataFrame, copies: int = 1) -> DataFrame:
    """``table`` with ``copies`` for each of its rows in the column ``row_copies``."""
    return table.withColumn(COPIES, F.lit(copies).cast("long"))


def add_up(bag: DataFrame) -> DataFrame:
    """One row per distinct row, nulls being equal, with its copies in all; rows that cancel out are left out."""
    columns = [c for c in bag.columns if c != COPIES]
    return bag.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)


def bag_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What leads from the bag ``old`` to ``new``: rows with the copies added (above zero) or removed (below)."""
    return add_up(old.withColumn(COPIES, -F.col(COPIES)).unionByName(new))
