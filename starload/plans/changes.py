"""What each load changed in the fact, and a sales summary kept current from it.

A load can record its changes in a table beside the fact, under the number of the
fact's version that it writes. They are written first, and readers see changes of
committed versions only, so a load and its changes appear together and a
failed load has none. The summary adds new rows and takes away old ones, so it
never reads the fact again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.money import MONEY_DECIMAL
from starload.operators.changes import BEFORE, DELETE, INSERT, change_rows, changed_pairs
from starload.sources.tables import (
    committed_versions,
    next_version,
    read_table,
    version_path,
    write_table,
)

CHANGES = "fact_changes"
SUMMARY = "sales_summary"
GROUP = ["country", "order_priority"]
SUMS = ["order_lines", "returned_lines", "sales", "profit", "profit_lines"]


def write_with_changes(merged: DataFrame, source: DataFrame, path: str, changes: str, keys: list[str], whole: bool) -> None:
    """Write ``merged`` as the next version of the table at ``path``, and what it changes at ``changes``.

    ``merged`` is the current table after the merge of ``source``; with
    ``whole`` it may be any table, and rows that it lacks are recorded as deleted.
    """
    spark = merged.sparkSession
    current = read_table(spark, path)
    new = merged if whole else source
    if current is None:
        rows = new.select(F.lit(INSERT).alias("change"), "*")
    else:
        rows = change_rows(changed_pairs(current, new, keys, whole))
    version = next_version(spark, path, changes)
    rows.write.parquet(version_path(changes, version))
    write_table(merged, path, version)


def fact_changes(spark: SparkSession, table_root: str, after: int = 0) -> DataFrame | None:
    """Recorded changes of the loads after load ``after``: load, change and the fact's columns; None if there are none.

    A load's number is that of the fact's version. Changes are ``insert``,
    ``before`` and ``after`` with old and new values, and ``delete``.
    """
    root, changes = table_root.rstrip("/"), f"{table_root.rstrip('/')}/{CHANGES}"
    recorded = set(committed_versions(spark, changes)) & set(committed_versions(spark, f"{root}/fact_orders"))
    folders = [version_path(changes, v) for v in sorted(recorded) if v > after]
    if not folders:
        return None
    rows = spark.read.option("basePath", changes).parquet(*folders)
    return rows.select(F.col("v").cast("int").alias("load"), *(c for c in rows.columns if c != "v"))


def refresh_sales_summary(spark: SparkSession, table_root: str) -> None:
    """Bring the stored summary up to date with the loads recorded since its last refresh."""
    root = table_root.rstrip("/")
    path = f"{root}/{SUMMARY}"
    summary = read_table(spark, path)
    done = 0 if summary is None else summary.agg(F.max("applied_load")).first()[0] or 0
    changes = fact_changes(spark, root, done)
    if changes is None:
        return
    applied = changes.agg(F.max("load")).first()[0]
    if applied is None:  # the loads changed nothing
        return
    sign = F.when(F.col("change").isin(BEFORE, DELETE), -1).otherwise(1)
    members = read_table(spark, f"{root}/dim_location").select("location_key", "country")
    profiles = read_table(spark, f"{root}/dim_order_profile").select("profile_key", "order_priority")
    signed = changes.join(members, "location_key").join(profiles, "profile_key").select(
        *GROUP,
        sign.cast("long").alias("order_lines"),
        F.when(F.col("returned") == 1, sign).otherwise(0).cast("long").alias("returned_lines"),
        (sign * F.col("sales").cast(MONEY_DECIMAL)).alias("sales"),
        (sign * F.coalesce(F.col("profit").cast(MONEY_DECIMAL), F.lit(0))).alias("profit"),
        F.when(F.col("profit").isNotNull(), sign).otherwise(0).cast("long").alias("profit_lines"),
        F.col("load").alias("changed_by"),
    )
    types = [f"CAST(sum({c}) AS {'decimal(38,10)' if c in ('sales', 'profit') else 'bigint'}) AS {c}" for c in SUMS]
    rows = signed.groupBy(*GROUP).agg(*map(F.expr, types), F.max("changed_by").alias("changed_by"))
    if summary is not None:
        rows = summary.drop("applied_load").unionByName(rows).groupBy(*GROUP)
        rows = rows.agg(*map(F.expr, types), F.max("changed_by").alias("changed_by"))
    write_table(rows.where("order_lines > 0").withColumn("applied_load", F.lit(applied)), path)


def sales_summary(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored summary: lines, returned lines, sales and profit by country and order priority.

    ``changed_by`` is the last load that changed a row of the group.
    """
    rows = read_table(spark, f"{table_root.rstrip('/')}/{SUMMARY}")
    profit = F.when(F.col("profit_lines") > 0, F.col("profit").cast("double"))
    return rows.select(
        *GROUP, "order_lines", "returned_lines", F.col("sales").cast("double").alias("sales"), profit.alias("profit"), "changed_by"
    )
