"""Extraction of changes: repeated and null rows, a failed run, and several runs in a row."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F
from starload.functions.names import normalize_name
from starload.operators.bags import COPIES, as_bag, bag_changes
from starload.plans.load import changed_rows, load_day
from starload.plans.retail import ENTITY_SCHEMAS

DAY = dt.date(2026, 1, 5)


def source(spark, tables):
    """The records as source tables with the declared columns."""

    def read(entity):
        bodies = [(json.dumps({normalize_name(k): v for k, v in r.items()}),) for r in tables[entity]]
        rows = spark.createDataFrame(bodies, "body string")
        return rows.select(F.from_json("body", ENTITY_SCHEMAS[entity]).alias("r")).select("r.*")

    return read


def counts(report):
    return {r.entity: (r.added, r.removed) for r in report.collect() if r.added or r.removed}


def test_bags_count_copies_and_nulls(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "n int, t string")
    new = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (2, "a"), (3, "b"), (None, None)], "n int, t string")
    got = {(r.n, r.t): r[COPIES] for r in bag_changes(as_bag(old), as_bag(new)).collect()}
    assert got == {(1, None): -1, (2, "a"): 2, (None, None): 1}
