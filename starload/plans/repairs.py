"""Repairs of a loaded star: quarantined order lines recovered, missing dimension members filled in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.cleaning import dedup_by_key
from starload.operators.merge import upsert
from starload.plans.changes import CHANGES, write_with_changes
from starload.plans.load import INFERRED, load_entities
from starload.session import shared_work_dir
from starload.sources.operational import source_entities
from starload.sources.tables import read_table, write_table

# The dimensions that sources may deliver later than the lines naming their members.
NAMED_MEMBERS = {"customer": ("dim_customer", "customer_id"), "product": ("dim_product", "product_id")}


def recover_quarantined(spark: SparkSession, table_root: str, record_changes: bool = False) -> DataFrame:
    """Bring each quarantined row_id into the fact as one row, and return these rows.

    A line is quarantined once for every shipment of its order. The least of its
    rows, over all columns, is kept, so the choice depends on the rows alone. Rows without a
    row_id stay in quarantine. The fact is written first: a recovery that
    stops midway leaves the rows in both tables, and the next one completes
    it. ``record_changes`` keeps what changes in the fact (see ``plans.changes``).
    """
    root = table_root.rstrip("/")
    fact_path, quarantine_path = f"{root}/fact_orders", f"{root}/fact_quarantine"
    fact, quarantine = read_table(spark, fact_path), read_table(spark, quarantine_path)
    recovered = dedup_by_key(quarantine.where("row_id IS NOT NULL"), "row_id")
    if recovered.isEmpty():
        return fact.where("false")
    merged = upsert(fact, recovered, ["row_id"])
    if record_changes:
        write_with_changes(merged, recovered, fact_path, f"{root}/{CHANGES}", ["row_id"], whole=False)
    else:
        write_table(merged, fact_path)
    write_table(quarantine.where("row_id IS NULL"), quarantine_path)
    fact = read_table(spark, fact_path)
    return fact.join(recovered.select("row_id"), "row_id", "left_semi").select(*fact.columns)


def quarantine_recovery(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Load the source tables into an empty star and recover its quarantined lines; the recovered rows."""
    location = location or f"{shared_work_dir(spark, 'recovery')}/star"
    load_entities(spark, source_entities(spark, source_dir), location)
    return recover_quarantined(spark, location)


def add_inferred_members(spark: SparkSession, table_root: str) -> None:
    """Give every customer and product that the fact names, but no record describes, a row in its dimension.

    Such a row has the id, null attributes and ``inferred`` true; all others have
    false. Run it after each load: a later load replaces the row when the
    record arrives. Ids are compared exactly, and a null id gets no row.
    """
    root = table_root.rstrip("/")
    fact = read_table(spark, f"{root}/fact_orders")
    for name, key in NAMED_MEMBERS.values():
        members = read_table(spark, f"{root}/{name}")
        missing = fact.select(key).where(F.col(key).isNotNull()).distinct().join(members.select(key), key, "left_anti")
        if INFERRED in members.columns and missing.isEmpty():
            continue
        if INFERRED not in members.columns:
            members = members.withColumn(INFERRED, F.lit(False))
        write_table(members.unionByName(missing.withColumn(INFERRED, F.lit(True)), allowMissingColumns=True), f"{root}/{name}")


def named_members(spark: SparkSession, table_root: str) -> DataFrame:
    """``dimension``, ``member_id`` and ``inferred`` of all customers and products as stored now."""
    tables = [
        read_table(spark, f"{table_root.rstrip('/')}/{name}").select(
            F.lit(dimension).alias("dimension"), F.col(key).alias("member_id"), INFERRED
        )
        for dimension, (name, key) in NAMED_MEMBERS.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def arrivals(before: DataFrame, after: DataFrame) -> DataFrame:
    """The members ``after`` a load with ``inferred_first``, what ``before`` says of them (null if they are new)."""
    first = before.withColumnRenamed(INFERRED, "inferred_first")
    return after.join(first, ["dimension", "member_id"], "left").select("dimension", "member_id", "inferred_first", INFERRED)
