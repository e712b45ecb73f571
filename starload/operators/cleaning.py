"""Cleaning steps applied to source entities before dimensions are built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.names import normalize_name


class ColumnNameError(ValueError):
    """Raised when normalised column names would be empty or collide."""


def normalized_names(names: Sequence[str], table: str = "table") -> list[str]:
    """Normalise a list of names, refusing empty or colliding results."""
    out = [normalize_name(n) for n in names]
    empty = [raw for raw, new in zip(names, out) if not new]
    if empty:
        raise ColumnNameError(f"{table}: column names {empty!r} normalise to an empty name")
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ColumnNameError(f"{table}: columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return out


def normalize_columns(df: DataFrame, table: str = "table") -> DataFrame:
    """Rename every top-level column by the naming rule (positional, so dotted names are safe)."""
    return df.toDF(*normalized_names(df.columns, table))


def drop_null_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all non-null; repeats are kept."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def dedup_by_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[Column | str] = (),
    latest: bool = False,
) -> DataFrame:
    """Keep exactly one whole input row per key value; null keys form one group.

    The survivor is the least row (the greatest when ``latest``) by
    ``order_by`` and then by every other column, so it never depends on
    partitioning. It is computed with ``min``/``max`` over a struct, a hash
    aggregate with a map-side partial step, so a key holding a large share
    of the rows is reduced on the map side instead of in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    fields = [c.alias(f"__order{i}") for i, c in enumerate(order_cols)] + [F.col(c) for c in others]
    pick = F.max if latest else F.min
    best = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("__row"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct tuples (case and spaces count, nulls equal)."""
    return (df.select(*columns) if columns else df).distinct()
