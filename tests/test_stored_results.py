"""Jobs whose result is a written table or a looked-up key, on the small exported tables."""

import os

import pytest
from pyspark.sql import functions as F

from starload.plans import raw_files, snapshots, star, upserts
from starload.sources.operational import  read_source_table


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "lookup, dimension, key",
    [(star.location_key_lookup, star.dim_location, "location_key"), (star.profile_key_lookup, star.dim_order_profile, "profile_key")],
)
def test_every_joined_line_gets_the_key_of_its_own_member(spark, small, lookup, dimension, key):
    lines, members = lookup(spark, small), dimension(spark, small)
    assert lines.where(F.col(key).isNull()).isEmpty()
    assert lines.count() == star.order_lines_joined(spark, small).count()
    attributes = [c for c in members.columns if c != key and c in lines.columns]
    if attributes:
        assert lines.select(key, *attributes).subtract(members.select(key, *attributes)).isEmpty()
    assert lines.select(key).subtract(members.select(key)).isEmpty()


def test_unwrapped_envelopes_have_a_row_per_record(spark, small):
    rows = raw_files.envelope_unwrap(spark, small)
    catalog = raw_files.raw_file_catalog(spark, small).where("entity = 'order_details'")
    counts = {r.path: r.records for r in catalog.where("records > 0").collect()}
    assert {r["path"]: r["count"] for r in rows.groupBy("path").count().collect()} == counts


def test_first_load_and_later_merge_of_a_dimension(spark, small, tmp_path):
    products = {r.product_id for r in read_source_table(spark, small, "products").collect()} - {None}
    table = upserts.initial_load(spark, small, f"{tmp_path}/p").collect()
    assert sorted(r.product_id for r in table) == sorted(products)
    now = {r.customer_id: r for r in star.dim_customer(spark, small).collect()}
    landed = snapshots.landed_entity(raw_files.read_landed(spark, small), "customers", snapshots.LAST_DAY, "093000")
    before = {r.customer_id for r in landed.collect()} - {None}
    merged = {r.customer_id: r for r in upserts.scd1_upsert(spark, small, f"{tmp_path}/c").collect()}
    assert set(merged) == set(now) | before
    assert all(merged[k].asDict() == r.asDict() for k, r in now.items())


def test_no_surrogate_key_is_shared(spark, small):
    assert snapshots.surrogate_collision_check(spark, small).isEmpty()
    members = spark.createDataFrame([("a", None, "c", "r"), ("b", None, "c", "r")], "city string, state string, country string, region string")
    profiles = spark.createDataFrame([], "order_priority string, market string, ship_mode string")
    assert snapshots.surrogate_collision_check_df([members, members], [profiles]).isEmpty()


def test_surrogate_members_cover_source_and_landing(spark, small):
    rows = snapshots.surrogate_key_members(spark, small)
    assert rows.where("not in_source and not in_landing").isEmpty()
    assert rows.count() == rows.select("location_key").distinct().count()
