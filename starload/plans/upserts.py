"""Merges into the table store: first load, type 1 dimension merge, fact merge.

Each job writes the merged result as the table's next version, so the
replacement is atomic and the previous content stays readable until it
commits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starload.operators.merge import check_unique_keys, upsert
from starload.plans import retail
from starload.plans.load import split_fact
from starload.plans.raw_files import read_landed
from starload.plans.snapshots import LAST_DAY, landed_entity
from starload.session import shared_work_dir, stored
from starload.sources.months import merge_months
from starload.sources.operational import ENTITIES, read_source_table, source_entities
from starload.sources.tables import read_table, write_table


def merge_into(spark: SparkSession, source: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Upsert ``source`` into the table at ``path`` (creating it when absent) and return the table after."""
    write_table(upsert(read_table(spark, path), source, keys), path)
    return read_table(spark, path)


def initial_load(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """First load of the product dimension into an empty location; the table read back."""
    location = location or f"{shared_work_dir(spark, 'initial-load')}/dim_product"
    dim = retail.build_product_dim(read_source_table(spark, source_dir, "products"))
    return merge_into(spark, dim, location, ["product_id"])


def scd1_upsert(spark: SparkSession, source_dir: str, location: str | None = None, run: str = "093000") -> DataFrame:
    """Customer dimension from the last landed run, then merged with the dimension built from the source now."""
    location = location or f"{shared_work_dir(spark, 'scd1')}/dim_customer"
    landed = landed_entity(read_landed(spark, source_dir), "customers", LAST_DAY, run)
    merge_into(spark, retail.build_customer_dim(landed), location, ["customer_id"])
    source = retail.build_customer_dim(read_source_table(spark, source_dir, "customers"))
    return merge_into(spark, source, location, ["customer_id"])


def landed_day_entities(spark: SparkSession, source_dir: str, day: dt.date = LAST_DAY) -> dict[str, DataFrame]:
    """The six entities as landed on ``day`` (latest run of each), decoded from the landed-files catalogue."""
    landed = read_landed(spark, source_dir)
    return {e: landed_entity(landed, e, day) for e in ENTITIES}


def keyed_fact(entities: dict[str, DataFrame]) -> DataFrame:
    """The fact rows with a row_id of their own; the fact is stored first, as finding them reads it twice."""
    return split_fact(stored(retail.build_star(entities)["fact_orders"], "fact-candidates"))[0]


def fact_upsert(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Fact from the last landed day, then merged by row_id with the fact built from the source now.

    Rows with a null or repeated row_id are set aside before the merge, and
    the merge refuses a source that still has such keys, writing nothing.
    """
    location = location or f"{shared_work_dir(spark, 'fact')}/fact_orders"
    merge_into(spark, keyed_fact(landed_day_entities(spark, source_dir)), location, ["row_id"])
    good2 = stored(keyed_fact(source_entities(spark, source_dir)), "fact")
    check_unique_keys(good2, ["row_id"], "fact source")
    return merge_into(spark, good2, location, ["row_id"])


def fact_month_merge(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """``fact_upsert`` on a fact stored by order month: what the second merge did to each month."""
    location = location or f"{shared_work_dir(spark, 'fact-months')}/fact_orders"
    first = keyed_fact(landed_day_entities(spark, source_dir))
    merge_months(spark, location, stored(first, "fact"), ["row_id"], "order_date")
    second = keyed_fact(source_entities(spark, source_dir))
    report = merge_months(spark, location, stored(second, "fact"), ["row_id"], "order_date")
    return report.withColumnRenamed("month", "order_month")
