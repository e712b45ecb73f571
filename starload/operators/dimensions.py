"""Dimension construction and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import surrogate_key
from starload.operators.cleaning import dedup_by_key, drop_null_keys


def natural_dimension(
    df: DataFrame, key: str, columns: Sequence[str] | None = None, order_by: Sequence = ()
) -> DataFrame:
    """One row per non-null natural key, optionally projected to ``columns``."""
    src = df.select(*columns) if columns else df
    return dedup_by_key(drop_null_keys(src, key), key, order_by=order_by)


def surrogate_dimension(df: DataFrame, attrs: Sequence[str], key_name: str) -> DataFrame:
    """Distinct attribute tuples (nulls equal) with a key derived from the tuple."""
    return df.select(*attrs).distinct().withColumn(key_name, surrogate_key(*attrs))


def attach_key(df: DataFrame, attrs: Sequence[str], key_name: str) -> DataFrame:
    """Give each row the key of its member without a join.

    Keys are a function of the attributes, so the lookup is a projection: it
    agrees with ``surrogate_dimension`` on every member, nulls included.
    """
    return df.withColumn(key_name, surrogate_key(*attrs))


def lookup_key(
    df: DataFrame, dim: DataFrame, attrs: Sequence[str], key_name: str, null_safe: bool = True
) -> DataFrame:
    """Join rows to a dimension whose keys are not derivable, matching on ``attrs``.

    With ``null_safe`` a null attribute matches a null member attribute, so no
    row is lost; with ``null_safe=False`` rows with a null attribute drop out.
    """
    d = dim.select(*[F.col(a).alias(f"__dim_{a}") for a in attrs], F.col(key_name))
    cond = None
    for a in attrs:
        c = df[a].eqNullSafe(d[f"__dim_{a}"]) if null_safe else df[a] == d[f"__dim_{a}"]
        cond = c if cond is None else cond & c
    return df.join(d, cond, "inner").drop(*[f"__dim_{a}" for a in attrs])


def flag_exists(df: DataFrame, other: DataFrame, key: str, flag: str, other_key: str | None = None) -> DataFrame:
    """Add an int flag: 1 when the row's key appears in ``other`` (any number of times), else 0.

    ``other`` is reduced to its distinct keys first, so the row count never changes.
    """
    ok = other_key or key
    marks = other.select(F.col(ok).alias("__flag_key")).where(F.col("__flag_key").isNotNull()).distinct()
    marks = marks.withColumn("__flag_hit", F.lit(1))
    joined = df.join(marks, df[key] == marks["__flag_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("__flag_hit"), F.lit(0)).cast("int")).drop(
        "__flag_key", "__flag_hit"
    )
