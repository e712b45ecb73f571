import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from starload.sources.tables import current_version, read_table, write_table

RUN = dt.datetime(2026, 12, 30, 22, 30, tzinfo=dt.timezone.utc)


def test_initial_load_ignores_an_interrupted_write_and_merges_into_committed_data(spark, tmp_path):
    path = str(tmp_path / "dim_product")
    failing = spark.range(10).select(
        F.when(F.col("id") == 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("k")
    )
    with pytest.raises(Exception):
        write_table(failing, path)
    assert current_version(spark, path) is None  # only an uncommitted folder: the location is empty
    write_table(spark.createDataFrame([(1,)], "k long"), path)
    assert read_table(spark, path).collect() == [(1,)]
    with pytest.raises(Exception):
        write_table(failing, path)
    assert read_table(spark, path).collect() == [(1,)]
