"""Merges move keys between workers, not whole tables, when few rows need more than that."""

import re

import pytest
from pyspark.sql import functions as F
from starload.operators.merge import upsert
from starload.plans import retail
from starload.plans.load import changed_rows, row_differences, split_fact


@pytest.fixture()
def plan(spark):
    """The plan of a table as if the test's tables were too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture()
def fact(spark, tmp_path):
    spark.range(50_000).select(F.col("id").alias("row_id"), F.sha2(F.col("id").cast("string"), 256).alias("note")).write.parquet(f"{tmp_path}/fact")
    return spark.read.parquet(f"{tmp_path}/fact")


def test_rows_to_quarantine_are_found_by_their_keys(fact, plan):
    good, quarantined = split_fact(fact.unionByName(fact.where("row_id < 5")).unionByName(fact.where("row_id = 9").withColumn("row_id", F.lit(None).cast("long"))))
    assert "Exchange hashpartitioning" not in plan(good) + plan(quarantined)
    assert (good.count(), quarantined.count()) == (49_995, 11)


def test_each_order_table_is_shuffled_once(spark, plan):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    row = spark.range(10).select(F.to_json(F.struct(F.col("id").cast("string").alias("order_id"))).alias("row"))
    schemas = [retail.ENTITY_SCHEMAS[e] for e in ("order_details", "shipping", "orders")]
    tables = [row.select(F.from_json("row", schema).alias("row")).select("row.*") for schema in schemas]
    assert plan(retail.join_order_lines(*tables)).count("Exchange hashpartitioning") == 3


def test_an_upsert_does_not_shuffle_the_stored_rows(fact, plan):
    merged = upsert(fact.where("row_id < 40000"), fact.where("row_id >= 10"), ["row_id"])
    assert "Exchange hashpartitioning" not in plan(merged)
    assert merged.count() == merged.distinct().count() == 50_000


def test_tables_are_compared_without_shuffling_their_rows(spark, fact, plan):
    shuffled = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan(row_differences(fact, fact)))
    assert len(shuffled) == 1 and "note" not in shuffled[0]
    a = spark.createDataFrame([(1, None), (1, None), (2, 1), (3, None)], "x long, y long")
    b = spark.createDataFrame([(None, 1), (1, 2), (3, None)], "y long, x long")
    assert changed_rows(a, a) == changed_rows(a.limit(0), a.limit(0)) == 0
    assert changed_rows(a, b) == changed_rows(b, a) == 3
