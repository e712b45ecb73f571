"""Merges into a table stored by month: contents, reports and the files of months that don't change."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from starload.operators.merge import MergeKeyError
from starload.plans import upserts
from starload.sources.months import merge_months, month_folders, read_months

SCHEMA = "id long, day date, amount double"


def day(month, d=1):
    return dt.date(2026, month, d)


FIRST = [(1, day(1), 1.0), (2, day(1), 2.0), (3, day(2), None), (4, day(3), 4.0), (5, None, 5.0), (6, day(4), 6.0)]
# Row 2 moves from January to March, row 6 leaves April empty, row 3 is the same, row 7 is new.
SECOND = [(2, day(3), 2.0), (3, day(2), None), (6, day(5), 6.0), (7, None, 7.0)]


def files(spark, path, month):
    folder = f"{path}/{month_folders(spark, path)[month][0]}"
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def test_only_changed_months_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "fact")
    merge_months(spark, path, spark.createDataFrame(FIRST, SCHEMA), ["id"], "day")
    february = files(spark, path, "2026-02")
    source = spark.createDataFrame(SECOND, SCHEMA)
    report = sorted(map(tuple, merge_months(spark, path, source, ["id"], "day").collect()), key=str)
    assert report == [
        (None, 1, 2, 1, True),
        (day(1), 2, 1, 0, True),
        (day(2), 1, 1, 0, False),
        (day(3), 1, 2, 1, True),
        (day(4), 1, 0, 0, True),
        (day(5), 0, 1, 1, True),
    ]
    expected = {i: (i, d, a) for i, d, a in FIRST} | {i: (i, d, a) for i, d, a in SECOND}
    assert sorted(map(tuple, read_months(spark, path).collect())) == sorted(expected.values())
    assert files(spark, path, "2026-02") == february
    again = merge_months(spark, path, source, ["id"], "day").collect()
    assert not any(r.rewritten or r.changed_rows for r in again)


def test_a_failed_merge_leaves_every_month(spark, tmp_path):
    path = str(tmp_path / "fact")
    merge_months(spark, path, spark.createDataFrame(FIRST, SCHEMA), ["id"], "day")
    for rows in ([(None, day(1), 1.0)], [(9, day(1), 1.0), (9, day(2), 1.0)]):
        with pytest.raises(MergeKeyError):
            merge_months(spark, path, spark.createDataFrame(rows, SCHEMA), ["id"], "day")
    stopped = spark.createDataFrame(SECOND, SCHEMA).withColumn("amount", F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        merge_months(spark, path, stopped, ["id"], "day")
    assert sorted(map(tuple, read_months(spark, path).collect()), key=str) == sorted(FIRST, key=str)


def test_fact_by_month_equals_the_plain_merge(spark, sf, tmp_path):
    report = upserts.fact_month_merge(spark, sf, str(tmp_path / "fact"))
    assert report.columns == ["order_month", "rows_before", "rows_after", "changed_rows", "rewritten"]
    merged = upserts.fact_upsert(spark, sf)
    by_month = read_months(spark, str(tmp_path / "fact"))
    assert by_month.exceptAll(merged).isEmpty() and merged.exceptAll(by_month).isEmpty()
    months = {r.order_month: r.rows_after for r in report.collect() if r.rows_after}
    assert months == dict(map(tuple, merged.groupBy(F.to_date(F.date_trunc("month", "order_date"))).count().collect()))


@pytest.mark.parametrize("merge", [upserts.fact_upsert, upserts.fact_month_merge])
def test_fact_is_built_once_per_merge(spark, sf, tmp_path, monkeypatch, merge):
    class Seen(Exception):
        pass

    def split(candidates):
        raise Seen(candidates.inputFiles())

    monkeypatch.setattr(upserts, "split_fact", split)
    with pytest.raises(Seen) as seen:
        merge(spark, sf, str(tmp_path / "fact"))
    # Both sides of the split read the stored fact, not the landed files that it is built from.
    assert seen.value.args[0] and not [f for f in seen.value.args[0] if "landing_files" in f]
