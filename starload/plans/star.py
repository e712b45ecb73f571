"""The star's tables and steps, built from the exported source tables.

These queries expose each step of the star build on its own: cleaning,
members, keys, joins, the returned flag, the fact and a first analysis
answered from the star through Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.keys import surrogate_key
from starload.operators.cleaning import dedup_by_key, distinct_rows, drop_null_keys, normalized_names
from starload.plans import retail
from starload.sources.operational import read_source_table, source_entities

SIX_TABLES = ["customers", "products", "order_headers", "shipping", "order_details", "returned"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: every column, one row per non-null customer_id."""
    return retail.build_customer_dim(read_source_table(spark, source_dir, "customers"))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: id, name, category, sub-category, one row per non-null product_id."""
    return retail.build_product_dim(read_source_table(spark, source_dir, "products"))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: distinct destinations with a derived ``location_key``."""
    return retail.build_location_dim(read_source_table(spark, source_dir, "shipping"))


def dim_order_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-profile junk dimension of shipped orders with a derived ``profile_key``."""
    return retail.build_order_profile_dim(
        read_source_table(spark, source_dir, "order_headers"), read_source_table(spark, source_dir, "shipping")
    )


def customers_with_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose customer_id is not null; repeats kept."""
    return drop_null_keys(read_source_table(spark, source_dir, "customers"), "customer_id")


def products_one_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products reduced to one whole row per product_id (null ids form one group)."""
    return dedup_by_key(read_source_table(spark, source_dir, "products"), "product_id")


def distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (city, state, country, region) tuples of shipping, compared exactly."""
    return distinct_rows(read_source_table(spark, source_dir, "shipping"), retail.LOCATION_ATTRS)


def order_lines_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines joined to their shipments and headers; lines lacking either drop out."""
    e = source_entities(spark, source_dir)
    return retail.join_order_lines(e["order_details"], e["shipping"], e["orders"])


def returned_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order line with returned = 1 when its order was returned, else 0."""
    lines = read_source_table(spark, source_dir, "order_details").distinct()
    returned = read_source_table(spark, source_dir, "returned")
    return retail.flag_returned(lines, returned).select("row_id", "order_id", "returned")


def location_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined order lines with the location_key of their destination member."""
    lines = order_lines_joined(spark, source_dir)
    return lines.select(
        "row_id", "order_id", *retail.LOCATION_ATTRS, surrogate_key(*retail.LOCATION_ATTRS).alias("location_key")
    )


def profile_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined order lines with the profile_key of their priority/market/ship-mode member."""
    lines = order_lines_joined(spark, source_dir)
    return lines.select(
        "row_id", "order_id", *retail.PROFILE_ATTRS, surrogate_key(*retail.PROFILE_ATTRS).alias("profile_key")
    )


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact built from the source tables."""
    e = source_entities(spark, source_dir)
    return retail.build_order_fact(e["order_details"], e["shipping"], e["orders"], e["returned"])


def star_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines, returned lines, sales and profit by destination country and priority, from the star.

    The star's tables are registered as temporary views and queried with
    Spark SQL, joining the fact to both dimensions on their surrogate keys.
    """
    star = retail.build_star(source_entities(spark, source_dir))
    retail.register_star(star)
    return spark.sql(retail.STAR_SALES_SUMMARY_SPARK_SQL)


STAR_SALES_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     s AS (SELECT DISTINCT * FROM shipping),
     h AS (SELECT DISTINCT * FROM order_headers),
     r AS (SELECT DISTINCT order_id FROM returned WHERE order_id IS NOT NULL)
SELECT s.country, h.order_priority, count(*) AS order_lines,
       count(r.order_id) AS returned_lines,
       CAST(sum(CAST(l.sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
       CAST(sum(CAST(l.profit AS DECIMAL(28,10))) AS DOUBLE) AS profit
FROM l JOIN s ON l.order_id = s.order_id JOIN h ON l.order_id = h.order_id
LEFT JOIN r ON l.order_id = r.order_id
GROUP BY s.country, h.order_priority
"""

DISTINCT_MEMBERS_SQL = "SELECT DISTINCT city, state, country, region FROM shipping"

CUSTOMERS_WITH_KEYS_SQL = "SELECT * FROM customers WHERE customer_id IS NOT NULL"

ORDER_LINES_JOINED_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     s AS (SELECT DISTINCT * FROM shipping),
     h AS (SELECT DISTINCT * FROM order_headers)
SELECT l.row_id, l.order_id, l.product_id, l.sales, l.quantity, l.discount, l.profit,
       s.city, s.state, s.country, s.region, s.ship_mode, s.ship_date, s.shipping_cost,
       h.customer_id, h.order_date, h.order_priority, h.market
FROM l JOIN s ON l.order_id = s.order_id JOIN h ON l.order_id = h.order_id
"""

RETURNED_FLAG_SQL = """
SELECT DISTINCT row_id, order_id,
       CASE WHEN order_id IN (SELECT order_id FROM returned WHERE order_id IS NOT NULL) THEN 1 ELSE 0 END AS returned
FROM (SELECT DISTINCT * FROM order_details)
"""


def fact_key_check_df(fact: DataFrame) -> DataFrame:
    """Fact keys that are null or carried by more than one fact row, which would break a merge on row_id."""
    counts = fact.groupBy("row_id").agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counts.where(F.col("row_id").isNull() | (F.col("occurrences") > 1))
    return bad.select(
        "row_id",
        "occurrences",
        F.when(F.col("row_id").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("reason"),
    )


def fact_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys of the joined fact rows that are null or repeated."""
    e = source_entities(spark, source_dir)
    lines = retail.join_order_lines(e["order_details"], e["shipping"], e["orders"])
    return fact_key_check_df(lines)


FACT_KEY_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     s AS (SELECT DISTINCT * FROM shipping),
     h AS (SELECT DISTINCT * FROM order_headers),
     f AS (SELECT l.row_id FROM l JOIN s ON l.order_id = s.order_id JOIN h ON l.order_id = h.order_id)
SELECT row_id, count(*) AS occurrences, CASE WHEN row_id IS NULL THEN 'null' ELSE 'repeated' END AS reason
FROM f GROUP BY row_id HAVING row_id IS NULL OR count(*) > 1
"""


def normalize_columns_report(spark: SparkSession, source_dir: str, tables=SIX_TABLES) -> DataFrame:
    """Every column of the source tables with its position, raw name and normalised name.

    Fails naming the table when a name would normalise to empty or collide.
    Only the tables' schemas are read, never their rows.
    """
    rows = []
    for table in tables:
        raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet").columns
        for pos, (r, n) in enumerate(zip(raw, normalized_names(raw, table)), start=1):
            rows.append((table, pos, r, n))
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, name string")
