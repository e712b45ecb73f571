import pytest
from pyspark.sql import functions as F

from starload.operators.merge import MergeKeyError, check_unique_keys, upsert
from starload.sources.tables import current_version, read_table, write_table


def test_write_read_and_versions(spark, tmp_path):
    path = str(tmp_path / "t")
    assert read_table(spark, path) is None
    write_table(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    write_table(spark.createDataFrame([(2, "b")], "k int, v string"), path)
    assert current_version(spark, path) == 2
    assert read_table(spark, path).collect() == [(2, "b")]


def test_interrupted_write_leaves_previous_version(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1, "a")], "k int, v string"), path)
    failing = spark.range(100).select(
        F.when(F.col("id") == 50, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("int").alias("k"),
        F.lit("x").alias("v"),
    )
    with pytest.raises(Exception):
        write_table(failing, path)
    assert read_table(spark, path).collect() == [(1, "a")]
    write_table(spark.createDataFrame([(3, "c")], "k int, v string"), path)
    assert read_table(spark, path).collect() == [(3, "c")]


def test_upsert_replaces_whole_rows_inserts_and_keeps_absent_keys(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(2, "B", None), (3, "c", "z")], "k int, v string, w string")
    merged = upsert(target, source, ["k"])
    assert merged.columns == target.columns
    assert sorted(merged.collect()) == [(1, "a", "x"), (2, "B", None), (3, "c", "z")]
    assert sorted(upsert(merged, source, ["k"]).collect()) == sorted(merged.collect())


def test_upsert_casts_source_to_target_schema(spark):
    target = spark.createDataFrame([(1, 1.5)], "k long, v double")
    source = spark.createDataFrame([(2, 2, "extra")], "k int, v int, e string")
    merged = upsert(target, source, ["k"])
    assert merged.schema == target.schema


def test_unique_key_check(spark):
    check_unique_keys(spark.createDataFrame([(1,), (2,)], "k int"), ["k"])
    with pytest.raises(MergeKeyError):
        check_unique_keys(spark.createDataFrame([(1,), (1,)], "k int"), ["k"])
    with pytest.raises(MergeKeyError):
        check_unique_keys(spark.createDataFrame([(None,)], "k int"), ["k"])


def test_upsert_properties_on_random_inputs(spark):
    import random

    rnd = random.Random(11)
    for _ in range(3):
        target = {k: rnd.choice(["a", "b", None]) for k in rnd.sample(range(40), 15)}
        source = {k: rnd.choice(["x", "y", None]) for k in rnd.sample(range(40), 15)}
        t = spark.createDataFrame(sorted(target.items()), "k int, v string")
        s = spark.createDataFrame(sorted(source.items()), "k int, v string")
        merged = dict(map(tuple, upsert(t, s, ["k"]).collect()))
        assert set(merged) == set(target) | set(source)
        assert all(merged[k] == v for k, v in source.items())
        assert all(merged[k] == v for k, v in target.items() if k not in source)
        again = dict(map(tuple, upsert(upsert(t, s, ["k"]), s, ["k"]).collect()))
        assert again == merged
