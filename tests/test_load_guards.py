"""What a load accepts and refuses, and how its tables are published and kept."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fixture_day import DAY1, day2, write_day
from starload.plans import load, raw_files
from starload.plans.load import load_day, publish_star, read_star
from starload.sources.landing import SnapshotError, read_snapshot
from starload.sources.tables import read_table, restore_version, superseded_versions, write_table


def write_plain(root, day, tables, run="061500"):
    """One file per entity, named only by entity and run time."""
    y, m, d = day.split("-")
    for entity, records in tables.items():
        folder = f"{root}/raw_data/{entity}/year={y}/month={m}/day={d}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{entity}_{run}.json", "w", encoding="utf-8") as out:
            json.dump({"data": records}, out)


def test_a_day_of_plainly_named_files_loads(spark, tmp_path):
    write_plain(f"{tmp_path}/raw", "2024-03-05", DAY1)
    counts = {r.table_name: r.row_count for r in load_day(spark, f"{tmp_path}/raw", f"{tmp_path}/star", "2024-03-05").collect()}
    assert counts["dim_customer"] == 2 and counts["fact_orders"] == 3


def test_one_run_in_both_layouts_is_read_whole(spark, tmp_path):
    write_plain(str(tmp_path), "2024-03-05", {"customers": DAY1["customers"][:1]})
    folder = f"{tmp_path}/raw_data/customers/year=2024/month=03/day=05/run=061500"
    os.makedirs(folder)
    with open(f"{folder}/part.json", "w", encoding="utf-8") as out:
        json.dump({"data": DAY1["customers"][1:2]}, out)
    rows = read_snapshot(spark, str(tmp_path), "customers", "2024-03-05").collect()
    assert {r.customer_id for r in rows} == {"C1", "C2"}


def test_members_that_share_a_key_load_with_keys_of_their_own(spark, tmp_path, monkeypatch):
    write_day(f"{tmp_path}/raw", "2024-03-05", DAY1)
    build = load.retail.build_star

    def collide(entities):
        star = build(entities)
        return star | {"dim_location": star["dim_location"].withColumn("location_key", F.lit(7).cast("long"))}

    monkeypatch.setattr(load.retail, "build_star", collide)
    load_day(spark, f"{tmp_path}/raw", f"{tmp_path}/star", "2024-03-05")
    star = read_star(spark, f"{tmp_path}/star")
    assert star["dim_location"].select("location_key").distinct().count() == star["dim_location"].count() == 2
    cities = star["fact_orders"].join(star["dim_location"], "location_key").select("row_id", "city").collect()
    assert {r.row_id: r.city for r in cities} == {1: "Lyon", 2: "Lyon", 3: "Singapore"}


def test_invalid_files_are_listed_and_valid_ones_pass_on(spark, tmp_path):
    path = "raw_data/orders/year=2024/month=03/day=05/orders_{}.json"
    rows = [(path.format(1), '{"data": []}'), (path.format(2), '{"data": ['), (path.format(3), "[]"), (path.format(4), '{"data": 1}')]
    landed = spark.createDataFrame(rows, "path string, body string")
    bad = raw_files.quarantine_files(landed, f"{tmp_path}/checked").collect()
    assert {r.path[-6]: r.reason for r in bad} == {"2": "malformed_json", "3": "not_object", "4": "data_not_array"}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/checked/valid").collect()] == rows[:1]


def test_published_names_show_each_load_to_other_sessions(spark, tmp_path):
    raw, star = f"{tmp_path}/raw", f"{tmp_path}/star"
    write_day(raw, "2024-03-05", DAY1)
    write_day(raw, "2024-03-06", day2())
    seen = []
    try:
        for day in ("2024-03-05", "2024-03-06"):
            load_day(spark, raw, star, day)
            publish_star(spark, star, "star_test")
            other = spark.newSession()
            for name, table in read_star(spark, star).items():
                if name != "fact_quarantine":
                    assert table.exceptAll(spark.table(f"star_test.{name}")).isEmpty()
            seen.append(other.table("star_test.fact_orders").count())
        assert seen == [3, 4]
        assert not spark.catalog.tableExists("star_test.fact_quarantine")
    finally:
        spark.sql("DROP DATABASE IF EXISTS star_test CASCADE")


def test_earlier_versions_are_listed_and_can_be_restored(spark, tmp_path):
    path = f"{tmp_path}/t"
    for n in (1, 2, 3):
        write_table(spark.range(n), path)
    assert [p[-6:] for p in superseded_versions(spark, path, 2)] == ["000001"]
    assert superseded_versions(spark, path, 5) == []
    restore_version(spark, path, 1)
    assert read_table(spark, path).count() == 1


def test_a_write_without_marker_is_refused(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            write_table(spark.range(1), f"{tmp_path}/t")
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_only_reported_files_load(spark, tmp_path):
    write_plain(f"{tmp_path}/raw", "2024-03-05", DAY1)
    write_plain(f"{tmp_path}/raw", "2024-03-05", {"customers": DAY1["customers"][:1], "products": []}, "093000")
    path = "raw_data/{0}/year=2024/month=03/day=05/{0}_{1}.json"
    early, late = dt.datetime(2024, 3, 5, 6, 15), dt.datetime(2024, 3, 5, 9, 30)
    rows = [(early, e, "ok", [path.format(e, "061500")] * 2) for e in DAY1]
    rows += [(late, "customers", "ok", [path.format("customers", "093000")]), (late, "products", "ok", []), (late, "products", "failed", [])]
    schema = "run_at timestamp, entity string, status string, files array<string>"
    manifests = spark.createDataFrame(rows, schema)
    got = {r.table_name: r for r in load.load_day_from_manifests(spark, f"{tmp_path}/raw", f"{tmp_path}/a", "2024-03-05", manifests).collect()}
    assert (got["dim_customer"].row_count, got["dim_customer"].source_runs) == (1, "customers=093000")
    assert (got["dim_product"].row_count, got["dim_product"].source_runs) == (2, "products=061500")
    assert got["fact_orders"].row_count == 3
    incomplete = manifests.where("entity not in ('orders', 'returned')")
    with pytest.raises(SnapshotError, match="orders, returned"):
        load.load_day_from_manifests(spark, f"{tmp_path}/raw", f"{tmp_path}/b", "2024-03-05", incomplete)
    gone = spark.createDataFrame([(late, "shipping", "ok", ["raw_data/shipping/gone.json"])], schema)
    with pytest.raises(SnapshotError, match="shipping"):
        load.load_day_from_manifests(spark, f"{tmp_path}/raw", f"{tmp_path}/b", "2024-03-05", manifests.unionByName(gone))
    assert not os.path.exists(f"{tmp_path}/b")
