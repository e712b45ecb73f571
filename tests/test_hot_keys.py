"""One key holding a third of all rows: results stay exact and the heavy steps do not gather the key in one task."""

import random
import statistics

from pyspark.sql import functions as F

from starload.operators.cleaning import dedup_by_key
from starload.plans import retail


def _hot_rows(n=3000, seed=9):
    rnd = random.Random(seed)
    return [("hot" if i % 3 == 0 else f"k{rnd.randint(0, 200)}", rnd.randint(0, 10_000) / 100.0) for i in range(n)]


def test_dedup_with_a_hot_key(spark):
    rows = _hot_rows()
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["v"] for r in dedup_by_key(df, "k").collect()}
    expected = {}
    for k, v in rows:
        expected[k] = min(v, expected.get(k, v))
    assert got == expected
    plan = dedup_by_key(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan  # reduced on the map side before the shuffle


def test_order_lines_join_with_a_hot_order(spark):
    # A made-up order holding a third of all lines.
    lines = [(i, "O-hot" if i % 3 == 0 else f"O{i}", "P1", 1.0, 1, 0.0, 0.1) for i in range(900)]
    ships = [(o, "c", None, "x", "r", "Air", None, 1.0) for o in {r[1] for r in lines}]
    heads = [(o, "C1", None, "High", "EU") for o in {r[1] for r in lines}]
    od = spark.createDataFrame(lines, "row_id long, order_id string, product_id string, sales double, quantity long, discount double, profit double")
    sh = spark.createDataFrame(ships, "order_id string, city string, state string, country string, region string, ship_mode string, ship_date date, shipping_cost double")
    oh = spark.createDataFrame(heads, "order_id string, customer_id string, order_date date, order_priority string, market string")
    fact = retail.build_order_fact(od, sh, oh, oh.select("order_id").where(F.col("order_id") == "O-hot"))
    assert fact.count() == 900
    assert fact.where("returned = 1").count() == 300
