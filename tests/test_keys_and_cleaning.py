
from pyspark.sql import functions as F

from starload.functions.keys import surrogate_key
from starload.operators.cleaning import dedup_by_key, distinct_rows, drop_null_keys


def test_key_tells_null_positions_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a|b", "c"), ("a", "b|c"), ("", None), (None, "")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == len(keys)


def test_key_is_stable_across_partitioning_and_runs(spark):
    rows = [(f"c{i % 37}", None if i % 5 == 0 else f"s{i % 3}", "Ünïcode ✓") for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    k1 = {tuple(r[:3]): r[3] for r in df.select("a", "b", "c", surrogate_key("a", "b", "c").alias("k")).collect()}
    k2 = {
        tuple(r[:3]): r[3]
        for r in df.repartition(7, "c").select("a", "b", "c", surrogate_key("a", "b", "c").alias("k")).collect()
    }
    assert k1 == k2
    assert len(set(k1.values())) == len(k1)


def test_drop_null_keys_keeps_repeats_and_empty_strings(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("", 3)], "k string, v int")
    assert sorted(drop_null_keys(df, "k").collect()) == sorted([("a", 1), ("a", 1), ("", 3)])


def test_dedup_keeps_one_whole_row_per_key_independent_of_partitioning(spark):
    rows = [(f"k{i % 10}" if i % 13 else None, i % 4, f"v{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    one = dedup_by_key(df, "k").collect()
    other = dedup_by_key(df.repartition(11), "k").collect()
    assert sorted(one, key=str) == sorted(other, key=str)
    assert len(one) == len({r[0] for r in rows})
    assert set(map(tuple, one)) <= set(rows)


def test_dedup_honours_caller_ordering(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("k", 2, "mid")], "k string, t int, v string")
    assert dedup_by_key(df, "k", order_by=["t"], latest=True).collect()[0]["v"] == "new"
    assert dedup_by_key(df, "k", order_by=["t"]).collect()[0]["v"] == "old"


def test_distinct_is_exact(spark):
    df = spark.createDataFrame([("Lyon", None), ("Lyon ", None), ("lyon", None), ("Lyon", None)], "c string, s string")
    assert distinct_rows(df).count() == 3


def test_lookup_join_and_computed_keys_agree(spark):
    from starload.operators.dimensions import attach_key, lookup_key, surrogate_dimension

    rows = [("Lyon", "Rhône", "France"), ("Singapore", None, "Singapore"), ("Lyon", "Rhône", "France"), (None, None, None)]
    df = spark.createDataFrame(rows, "city string, state string, country string").withColumn("line", F.monotonically_increasing_id())
    attrs = ["city", "state", "country"]
    dim = surrogate_dimension(df, attrs, "k")
    joined = {r["line"]: r["k"] for r in lookup_key(df, dim, attrs, "k").collect()}
    computed = {r["line"]: r["k"] for r in attach_key(df, attrs, "k").collect()}
    assert joined == computed and len(joined) == len(rows)
    strict = lookup_key(df, dim, attrs, "k", null_safe=False).count()
    assert strict == 2  # rows with a null attribute drop out of a plain equi-join
