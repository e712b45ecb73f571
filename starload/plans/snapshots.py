"""Comparisons between what was last landed and the source as it is now.

The landed side is read from a catalogue of landed files (path, landed_at,
body): the records of one run of one day, decoded against the entity's
declared schema. The comparisons are full outer or anti joins on the key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starload.functions.keys import surrogate_key
from starload.operators.joins import null_safe_join
from starload.plans import retail
from starload.plans.raw_files import read_landed, valid_records
from starload.sources.landing import describe_paths, latest_snapshot, typed_columns
from starload.sources.operational import read_source_table

LAST_DAY = dt.date(2026, 12, 29)


def landed_entity(
    landed: DataFrame, entity: str, day: dt.date, run: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """Records of an entity's valid landed files for one day: one run, or the latest when ``run`` is None."""
    files = describe_paths(landed).where((F.col("entity") == entity) & (F.col("snapshot_day") == F.lit(day)))
    files = files.where(F.col("snapshot_time") == run) if run else latest_snapshot(files)
    # A few row groups can hold all bodies; dealt by path, they are parsed in parallel.
    recs = valid_records(files.select("path", "body").repartition("path"), ["path"])
    return typed_columns(recs, schema or retail.ENTITY_SCHEMAS[entity])


def dimension_changes_df(old: DataFrame, new: DataFrame, key: str, compared: list[str], name: str) -> DataFrame:
    def side(df: DataFrame, tag: str) -> DataFrame:
        d = df.select(key, *compared).where(F.col(key).isNotNull()).distinct()
        return d.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"{tag}_n"), F.min(F.struct(*compared)).alias(f"{tag}_row")
        )

    j = side(old, "old").join(side(new, "new"), key, "full")
    change = (
        F.when(F.col("old_n").isNull(), F.lit("added"))
        .when(F.col("new_n").isNull(), F.lit("removed"))
        .when((F.col("old_n") >= 2) | (F.col("new_n") >= 2), F.lit("ambiguous"))
        .when(~F.col("old_row").eqNullSafe(F.col("new_row")), F.lit("changed"))
    )
    out = j.select(
        key,
        change.alias("change"),
        F.when(F.col("old_n") == 1, F.col(f"old_row.{name}")).alias("old_name"),
        F.when(F.col("new_n") == 1, F.col(f"new_row.{name}")).alias("new_name"),
    )
    return out.where(F.col("change").isNotNull())


def dimension_changes(spark: SparkSession, source_dir: str, run: str = "093000") -> DataFrame:
    """What a type 1 merge would change in the product dimension: last landed run vs the source now."""
    old = landed_entity(read_landed(spark, source_dir), "products", LAST_DAY, run)
    new = read_source_table(spark, source_dir, "products")
    return dimension_changes_df(old, new, "product_id", ["product_name", "category", "sub_category"], "product_name")


def source_deletions_df(old_customers: DataFrame, customers: DataFrame) -> DataFrame:
    old = old_customers.where(F.col("customer_id").isNotNull())
    gone = old.join(customers.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_anti")
    return gone.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))


def source_deletions(spark: SparkSession, source_dir: str, run: str = "093000") -> DataFrame:
    """Customers of the last landed run that the source no longer has (the dimension keeps them)."""
    old = landed_entity(read_landed(spark, source_dir), "customers", LAST_DAY, run)
    return source_deletions_df(old, read_source_table(spark, source_dir, "customers"))


SOURCE_DELETIONS_SQL = """
WITH f AS (SELECT body FROM landing_files
           WHERE path LIKE 'raw_data/customers/year=2026/month=12/day=29/customers\\_093000\\_%' ESCAPE '\\'),
     r AS (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec FROM f),
     o AS (SELECT json_extract_string(rec, '$."Customer ID"') AS customer_id,
                  json_extract_string(rec, '$."Customer Name"') AS customer_name FROM r)
SELECT customer_id, min(customer_name) AS customer_name FROM o
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""


def surrogate_key_df(source_shipping: DataFrame, landed_shipping: DataFrame) -> DataFrame:
    attrs = retail.LOCATION_ATTRS
    src = source_shipping.select(*attrs).distinct().withColumn("in_source", F.lit(True))
    lnd = landed_shipping.select(*attrs).distinct().withColumn("in_landing", F.lit(True))
    both = null_safe_join(src, lnd, attrs, "full")
    both = both.select(
        *attrs,
        F.coalesce(F.col("in_source"), F.lit(False)).alias("in_source"),
        F.coalesce(F.col("in_landing"), F.lit(False)).alias("in_landing"),
    )
    return both.withColumn("location_key", surrogate_key(*attrs))


def surrogate_key_members(spark: SparkSession, source_dir: str, run: str = "093000") -> DataFrame:
    """Location members of the source and of the last landed run, with flags and their derived key."""
    landed = landed_entity(read_landed(spark, source_dir), "shipping", LAST_DAY, run)
    return surrogate_key_df(read_source_table(spark, source_dir, "shipping"), landed)


def _profile_members(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_priority", "market").join(
        shipping.select("order_id", "ship_mode"), "order_id"
    ).select(*retail.PROFILE_ATTRS)


def surrogate_collision_check_df(location_members: list[DataFrame], profile_members: list[DataFrame]) -> DataFrame:
    parts = []
    for dim, attrs, members in [
        ("location", retail.LOCATION_ATTRS, location_members),
        ("order_profile", retail.PROFILE_ATTRS, profile_members),
    ]:
        m = reduce(DataFrame.unionByName, [x.select(*attrs) for x in members]).distinct()
        keyed = m.select(F.lit(dim).alias("dimension"), surrogate_key(*attrs).alias("surrogate_key"))
        parts.append(keyed.groupBy("dimension", "surrogate_key").agg(F.count(F.lit(1)).alias("members")))
    return reduce(DataFrame.unionByName, parts).where(F.col("members") > 1)


def surrogate_collision_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate keys shared by two different members, across the source and the last landed snapshots."""
    landed = read_landed(spark, source_dir)
    l_ship = landed_entity(landed, "shipping", LAST_DAY)
    l_orders = landed_entity(landed, "orders", LAST_DAY)
    ship = read_source_table(spark, source_dir, "shipping")
    orders = read_source_table(spark, source_dir, "order_headers")
    return surrogate_collision_check_df([ship, l_ship], [_profile_members(orders, ship), _profile_members(l_orders, l_ship)])


DIMENSION_CHANGES_SQL = """
WITH f AS (SELECT body FROM landing_files
           WHERE path LIKE 'raw_data/products/year=2026/month=12/day=29/products\\_093000\\_%' ESCAPE '\\'),
     r AS (SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec FROM f),
     o AS (SELECT DISTINCT json_extract_string(rec, '$."Product ID"') AS product_id,
                  json_extract_string(rec, '$."Product Name"') AS product_name,
                  json_extract_string(rec, '$."Category"') AS category,
                  json_extract_string(rec, '$."Sub-Category"') AS sub_category FROM r),
     n AS (SELECT DISTINCT product_id, product_name, category, sub_category FROM products),
     og AS (SELECT product_id, count(*) AS c, min(product_name) AS nm, min(category) AS ca, min(sub_category) AS su
            FROM o WHERE product_id IS NOT NULL GROUP BY product_id),
     ng AS (SELECT product_id, count(*) AS c, min(product_name) AS nm, min(category) AS ca, min(sub_category) AS su
            FROM n WHERE product_id IS NOT NULL GROUP BY product_id),
     j AS (SELECT coalesce(og.product_id, ng.product_id) AS product_id,
                  CASE WHEN og.product_id IS NULL THEN 'added'
                       WHEN ng.product_id IS NULL THEN 'removed'
                       WHEN og.c >= 2 OR ng.c >= 2 THEN 'ambiguous'
                       WHEN og.nm IS DISTINCT FROM ng.nm OR og.ca IS DISTINCT FROM ng.ca
                            OR og.su IS DISTINCT FROM ng.su THEN 'changed' END AS change,
                  CASE WHEN og.c = 1 THEN og.nm END AS old_name,
                  CASE WHEN ng.c = 1 THEN ng.nm END AS new_name
           FROM og FULL JOIN ng ON og.product_id = ng.product_id)
SELECT * FROM j WHERE change IS NOT NULL
"""
