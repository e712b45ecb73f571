"""Upserts by key: new values replace old ones, new keys are added, absent keys stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.session import stored


class MergeKeyError(ValueError):
    """Raised when a merge source has null or repeated keys."""


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to a target schema by name; missing columns become null, extras drop."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys`` (type 1).

    Source rows replace target rows with the same key whole, nulls included;
    source keys absent from the target are inserted; target rows whose key is
    absent from the source are kept unchanged. The source is cast to the
    target's schema.

    Only key columns are shuffled to find the target keys missing from the
    source (few, when each load is a full snapshot). These keys are stored, so
    that Spark knows their size before it plans the semi-join that filters the
    target's whole rows: a small key set is broadcast, and the table is not
    shuffled row by row on every load.
    """
    keys = list(keys)
    if target is None:
        return source
    src = align_to(source, target.schema)
    gone = stored(target.select(*keys).join(src.select(*keys), keys, "left_anti").distinct(), "kept-keys")
    # A join on column names puts the keys first; restore the target's order.
    kept = target.join(gone, keys, "left_semi").select(*target.columns)
    return kept.unionByName(src)


def check_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise when any key is null or carried by more than one row (one aggregate, nothing collected but a sample)."""
    keys = list(keys)
    null_any = None
    for k in keys:
        c = F.col(k).isNull()
        null_any = c if null_any is None else null_any | c
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    bad = counts.where(null_any | (F.col("__n") > 1))
    sample = bad.limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise MergeKeyError(f"{what} has null or repeated keys {keys}: e.g. {shown}")
