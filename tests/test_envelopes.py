import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.functions.json import envelope_problem
from starload.plans.raw_files import late_files_df, raw_file_catalog_df
from starload.plans.snapshots import landed_entity
from starload.sources.landing import describe_paths, latest_snapshot, read_snapshot, write_snapshot


@pytest.mark.parametrize(
    "body,reason",
    [
        ('{"data": []}', None),
        ('{"data": [{"a": 1}]}', None),
        ('{"data": [{"a": 1}', "malformed_json"),  # cut off, made up for the test
        ('{"detail": "Database connection failed"}', "missing_data"),
        ('{"data": 5}', "data_not_array"),
        ('{"data": null}', "data_not_array"),
        ("[1, 2]", "not_object"),
    ],
)
def test_envelope_problems(spark, body, reason):
    got = spark.createDataFrame([(body,)], "b string").select(envelope_problem(F.col("b"))).first()[0]
    assert got == reason


def test_paths_runs_and_latest_snapshot(spark):
    paths = [
        "raw_data/returned/year=2026/month=12/day=29/returned_061500_00000000.json",
        "raw_data/returned/year=2026/month=12/day=29/returned_061500_00000000 (1).json",
        "raw_data/shipping/year=2026/month=12/day=29/shipping_061500_00000000.json",
        "raw_data/shipping/year=2026/month=12/day=29/shipping_093000_00000000.json",
        "raw_data/order_details/year=2026/month=12/day=29/run=223000/envelope=3/part-0000.txt",
    ]
    df = describe_paths(spark.createDataFrame([(p,) for p in paths], "path string"))
    got = {(r["entity"], r["snapshot_time"]) for r in df.collect()}
    assert ("order_details", "223000") in got and ("returned", "061500") in got
    chosen = {r["path"] for r in latest_snapshot(df).collect()}
    assert paths[2] not in chosen and paths[3] in chosen and paths[0] in chosen and paths[1] in chosen


def test_catalog_and_late_files(spark):
    t = lambda h, m: dt.datetime(2026, 12, 29, h, m)
    rows = [
        ("raw_data/a/year=2026/month=12/day=29/a_061500_0.json", t(6, 15), '{"data": [1, 2]}'),
        ("raw_data/b/year=2026/month=12/day=29/b_093000_0.json", t(9, 30), '{"data": []}'),
        ("raw_data/a/year=2026/month=12/day=29/a_061500_1.json", t(10, 5), '{"data'),
    ]
    landed = spark.createDataFrame(rows, "path string, landed_at timestamp, body string")
    cat = {r["path"]: (r["valid"], r["records"]) for r in raw_file_catalog_df(landed).collect()}
    assert cat[rows[0][0]] == (True, 2) and cat[rows[1][0]] == (True, 0) and cat[rows[2][0]] == (False, None)
    late = late_files_df(landed).collect()
    assert [(r["path"], r["later_run"]) for r in late] == [(rows[2][0], "093000")]


def test_snapshot_write_and_declared_read(spark, tmp_path):
    root = str(tmp_path)
    run = dt.datetime(2026, 12, 30, 22, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, f"x{i}", None) for i in range(25)], "row_id long, name string, note string")
    files = write_snapshot(df, root, "things", run, max_records=10)
    counts = [r["records"] for r in files.collect()]
    assert max(counts) <= 10 and sum(counts) == 25
    back = read_snapshot(spark, root, "things", "2026-12-30", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    empty = write_snapshot(df.limit(0), root, "nothing", run)
    assert [r["records"] for r in empty.collect()] == [0]
    assert read_snapshot(spark, root, "nothing", "2026-12-30", df.schema).count() == 0
    with pytest.raises(Exception):
        write_snapshot(df, root, "things", run)  # a run never overwrites earlier files


def test_file_names_with_glob_characters_are_read_exactly(spark, tmp_path):
    from starload.sources.landing import read_bodies

    odd = tmp_path / "orders_061500_0 [copy] {2}.json"
    odd.write_text('{"data": [{"a": 1}]}')
    (tmp_path / "orders_061500_0 c.json").write_text('{"data": []}')
    rows = read_bodies(spark, [str(odd)]).collect()
    assert len(rows) == 1 and rows[0]["body"] == '{"data": [{"a": 1}]}'
    assert rows[0]["location"].endswith("[copy] {2}.json")


def test_one_run_is_parsed_once_and_in_parallel(spark, capsys):
    folder = "raw_data/returned/year=2026/month=12/day=29"
    rows = [(f"{folder}/returned_093000_{i}.json", f'{{"data": [{{"Order ID": "o{i}"}}, null]}}') for i in range(40)]
    rows += [(f"{folder}/returned_061500_0.json", '{"data": [{"Order ID": "early"}]}')]
    rows += [(f"{folder}/returned_093000_x.json", '{"data')]  # cut off, made up for the test
    rows += [(f"{folder}/returned_093000_y.json", '{"data": []}')]
    landed = spark.createDataFrame(rows, "path string, body string").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = landed_entity(landed, "returned", dt.date(2026, 12, 29)).select("order_id", F.spark_partition_id().alias("task"))
        got.explain()
        found = got.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["order_id"] or "" for r in found) == sorted([f"o{i}" for i in range(40)] + [""] * 40)
    assert len({r["task"] for r in found}) > 1
    assert capsys.readouterr().out.split("== Physical Plan ==")[1].count("parseJson") == 1
