"""Tables stored by month, whose versions share the months that did not change.

The rows of a month lie in a folder of their own. A version of the table is a short
list of folders, itself kept as a versioned table (``sources.tables``): writing the
next list switches all months at once. Folders are never changed after that, so
a merge that stops midway leaves every month as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.changes import changed_pairs
from starload.operators.merge import align_to, check_unique_keys
from starload.sources.tables import read_table, write_table

NO_MONTH = "none"
_LISTING = "month string, folder string, rows long"


def month_of(date: Column) -> Column:
    """The name of a date's month; rows without a date have a month of their own."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_MONTH))


def month_folders(spark: SparkSession, path: str) -> dict[str, tuple[str, int]]:
    """The folder and number of rows of each month of the table's current version."""
    listing = read_table(spark, f"{path}/versions")
    return {} if listing is None else {r.month: (r.folder, r.rows) for r in listing.collect()}


def read_months(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame | None:
    """The table, or only some months' rows; None if there are none."""
    folders = [f for m, (f, _) in month_folders(spark, path).items() if months is None or m in months]
    return spark.read.parquet(*(f"{path}/{f}" for f in sorted(folders))) if folders else None


def _write_months(rows: DataFrame, path: str, date: str, keys: Sequence[str]) -> dict[str, tuple[str, int]]:
    """Write the rows into new folders by month; a large month is dealt to several tasks by key."""
    folder = f"data/{uuid.uuid4().hex}"
    rows = rows.withColumn("__month", month_of(F.col(date)))
    rows.repartitionByRange("__month", *keys).write.partitionBy("__month").parquet(f"{path}/{folder}")
    counts = rows.sparkSession.read.schema("__month string").parquet(f"{path}/{folder}").groupBy("__month").count().collect()
    return {m: (f"{folder}/__month={m}", n) for m, n in counts}


def merge_months(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Merge rows by key into the table at ``path`` and rewrite only the months in which rows change.

    The source replaces rows of the same key whole, also if they move to
    another month, and adds new keys; other rows stay. Null or repeated keys
    fail before anything is written. Returns one row per month that has or had rows:
    month (its first day, null for rows without a date), rows_before,
    rows_after, changed_rows (those it did not hold before) and rewritten.
    """
    keys = list(keys)
    check_unique_keys(source, keys, "source")
    before = month_folders(spark, path)
    target = read_months(spark, path)
    if target is None:
        after = _write_months(source, path, date, keys)
        changed = {m: n for m, (_, n) in after.items()}
        touched = set(after)
    else:
        source = align_to(source, target.schema)
        pairs = changed_pairs(target, source, keys).select(
            F.when(F.col("old").isNotNull(), month_of(F.col(f"old.{date}"))).alias("left"), month_of(F.col(f"new.{date}")).alias("entered")
        )
        moves = pairs.groupBy("left", "entered").count().collect()  # at most the months, squared
        changed = {}
        for _, month, n in moves:
            changed[month] = changed.get(month, 0) + n
        touched = {m for left, entered, _ in moves for m in (left, entered) if m is not None}
        after = {m: f for m, f in before.items() if m not in touched}
        if touched:
            chosen = source.where(month_of(F.col(date)).isin(*touched))
            kept = read_months(spark, path, sorted(touched))
            if kept is not None:
                chosen = kept.join(source.select(*keys), keys, "left_anti").select(*source.columns).unionByName(chosen)
            after |= _write_months(chosen, path, date, keys)
    if touched:
        listing = spark.createDataFrame([(m, f, n) for m, (f, n) in sorted(after.items())], _LISTING)
        write_table(listing.coalesce(1), f"{path}/versions")
    months = sorted({*before, *after})
    report = [
        (None if m == NO_MONTH else m, before.get(m, ("", 0))[1], after.get(m, ("", 0))[1], changed.get(m, 0), m in touched)
        for m in months
    ]
    report = spark.createDataFrame(report, "month string, rows_before long, rows_after long, changed_rows long, rewritten boolean")
    return report.withColumn("month", F.to_date("month", "yyyy-MM"))
