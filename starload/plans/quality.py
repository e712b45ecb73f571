"""Data-quality reports run before a load: what the star would drop, repeat or pass through.

Exact repeated source rows count once and ids compare exactly (case and
spaces count). Each report is a set of anti/semi joins and aggregates, so
it scales with the tables and never gathers a group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans import retail
from starload.plans.star import fact_key_check_df
from starload.sources.operational import read_source_table, source_entities

SIX_TABLES = ["customers", "products", "order_headers", "shipping", "order_details", "returned"]


def _ids(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def load_audit_df(
    order_details: DataFrame,
    shipping: DataFrame,
    order_headers: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    returned: DataFrame,
) -> DataFrame:
    lines = order_details.distinct()
    flagged = (
        lines.join(_ids(order_headers, "order_id", "__h").withColumn("__has_h", F.lit(1)), F.col("order_id") == F.col("__h"), "left")
        .join(_ids(shipping, "order_id", "__s").withColumn("__has_s", F.lit(1)), F.col("order_id") == F.col("__s"), "left")
        .join(_ids(products, "product_id", "__p").withColumn("__has_p", F.lit(1)), F.col("product_id") == F.col("__p"), "left")
    )
    line_counts = flagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("__has_h").isNull(), 1)).alias("lines_without_order"),
        F.count(F.when(F.col("__has_s").isNull(), 1)).alias("lines_without_shipment"),
        F.count(F.when(F.col("__has_p").isNull(), 1)).alias("lines_unknown_product"),
    )
    heads = order_headers.distinct().join(
        _ids(customers, "customer_id", "__c").withColumn("__has_c", F.lit(1)), F.col("customer_id") == F.col("__c"), "left"
    )
    order_counts = heads.agg(F.count(F.when(F.col("__has_c").isNull(), 1)).alias("orders_unknown_customer"))
    fact = retail.build_order_fact(order_details, shipping, order_headers, returned)
    fact_counts = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    bad = fact_key_check_df(fact).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("quarantined_rows"))
    measures = [
        (line_counts, ["lines", "lines_without_order", "lines_without_shipment", "lines_unknown_product"]),
        (order_counts, ["orders_unknown_customer"]),
        (fact_counts, ["fact_rows"]),
        (bad, ["quarantined_rows"]),
    ]
    parts = []
    for df, names in measures:
        for n in names:
            parts.append(df.select(F.lit(n).alias("measure"), F.col(n).cast("bigint").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of what a load loses or lets through, one row per measure."""
    e = source_entities(spark, source_dir)
    return load_audit_df(e["order_details"], e["shipping"], e["orders"], e["products"], e["customers"], e["returned"])


LOAD_AUDIT_SQL = """
SELECT measure, CAST(value AS BIGINT) AS value FROM (
WITH l AS (SELECT DISTINCT * FROM order_details),
     s AS (SELECT DISTINCT * FROM shipping),
     h AS (SELECT DISTINCT * FROM order_headers),
     f AS (SELECT l.row_id FROM l JOIN s ON l.order_id = s.order_id JOIN h ON l.order_id = h.order_id),
     k AS (SELECT row_id, count(*) AS n FROM f GROUP BY row_id)
SELECT 'lines' AS measure, (SELECT count(*) FROM l) AS value
UNION ALL SELECT 'lines_without_order', (SELECT count(*) FROM l WHERE order_id IS NULL
       OR order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
UNION ALL SELECT 'lines_without_shipment', (SELECT count(*) FROM l WHERE order_id IS NULL
       OR order_id NOT IN (SELECT order_id FROM shipping WHERE order_id IS NOT NULL))
UNION ALL SELECT 'lines_unknown_product', (SELECT count(*) FROM l WHERE product_id IS NULL
       OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
UNION ALL SELECT 'orders_unknown_customer', (SELECT count(*) FROM h WHERE customer_id IS NULL
       OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM f)
UNION ALL SELECT 'quarantined_rows', (SELECT coalesce(sum(n), 0) FROM k WHERE row_id IS NULL OR n > 1)
)
"""


def orphan_order_lines_df(order_details: DataFrame, order_headers: DataFrame, shipping: DataFrame) -> DataFrame:
    lines = order_details.distinct()
    orphans = lines.join(_ids(order_headers, "order_id", "order_id"), "order_id", "left_anti")
    ships = _ids(shipping, "order_id", "__s").withColumn("__hit", F.lit(True))
    out = orphans.join(ships, F.col("order_id") == F.col("__s"), "left")
    return out.select("row_id", "order_id", "sales", F.coalesce(F.col("__hit"), F.lit(False)).alias("has_shipment"))


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines whose order is null or missing from the headers, with a has_shipment flag."""
    t = [read_source_table(spark, source_dir, n) for n in ("order_details", "order_headers", "shipping")]
    return orphan_order_lines_df(*t)


ORPHAN_ORDER_LINES_SQL = """
SELECT row_id, order_id, sales,
       coalesce(order_id IN (SELECT order_id FROM shipping WHERE order_id IS NOT NULL), false) AS has_shipment
FROM (SELECT DISTINCT * FROM order_details)
WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
"""


def unknown_product_lines_df(order_details: DataFrame, products: DataFrame) -> DataFrame:
    lines = order_details.distinct()
    return lines.join(_ids(products, "product_id", "product_id"), "product_id", "left_anti").select(
        "row_id", "order_id", "product_id"
    )


def unknown_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order lines whose product is null or missing from products (passed through by the fact)."""
    t = [read_source_table(spark, source_dir, n) for n in ("order_details", "products")]
    return unknown_product_lines_df(*t)


UNKNOWN_PRODUCT_LINES_SQL = """
SELECT row_id, order_id, product_id FROM (SELECT DISTINCT * FROM order_details)
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
"""


def multi_shipment_orders_df(shipping: DataFrame) -> DataFrame:
    ships = shipping.distinct().where(F.col("order_id").isNotNull())
    per = ships.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"),
    )
    return per.where(F.col("shipments") >= 2)


def multi_shipment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with two or more distinct shipping rows, which the fact repeats."""
    return multi_shipment_orders_df(read_source_table(spark, source_dir, "shipping"))


MULTI_SHIPMENT_ORDERS_SQL = """
SELECT order_id, count(*) AS shipments, min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date
FROM (SELECT DISTINCT * FROM shipping) WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
"""


def duplicate_profile_df(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, repeats, null keys and repeated keys of one table (key = first column).

    Rows are first reduced to distinct rows with their copy counts, then to
    keys with their distinct-row counts, then to one summary row: three
    aggregates in a chain, each with a map-side partial step.
    """
    key = df.columns[0]
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = copies.groupBy(key).agg(F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    summary = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("__distinct") >= 2), 1)).alias("repeated_keys"),
    )
    return summary.select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "null_keys",
        "repeated_keys",
    )


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeats and null keys of each of the six source tables, one row per table."""
    parts = [duplicate_profile_df(t, read_source_table(spark, source_dir, t)) for t in SIX_TABLES]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_SOURCE_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows,
       (SELECT count(*) FROM {t} WHERE {k} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL
                              GROUP BY {k} HAVING count(*) >= 2)) AS repeated_keys"""
    for t, k in [
        ("customers", "customer_id"),
        ("products", "product_id"),
        ("order_headers", "order_id"),
        ("shipping", "order_id"),
        ("order_details", "row_id"),
        ("returned", "order_id"),
    ]
)


def ship_before_order_df(shipping: DataFrame, order_headers: DataFrame) -> DataFrame:
    ships = shipping.distinct().where(F.col("order_id").isNotNull())
    heads = order_headers.distinct().where(F.col("order_id").isNotNull())
    j = ships.select("order_id", "ship_date", "city", "state", "country", "region", "ship_mode", "shipping_cost").join(
        heads.select("order_id", "order_date", "customer_id", "order_priority", "market"), "order_id"
    )
    early = j.where(F.col("ship_date") < F.col("order_date"))
    return early.select(
        "order_id", "order_date", "ship_date", F.datediff("order_date", "ship_date").cast("int").alias("days_early")
    )


def ship_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment/order pairs whose ship date precedes the order date."""
    t = [read_source_table(spark, source_dir, n) for n in ("shipping", "order_headers")]
    return ship_before_order_df(*t)


SHIP_BEFORE_ORDER_SQL = """
SELECT h.order_id, h.order_date, s.ship_date, CAST(h.order_date - s.ship_date AS INTEGER) AS days_early
FROM (SELECT DISTINCT * FROM shipping) s JOIN (SELECT DISTINCT * FROM order_headers) h ON s.order_id = h.order_id
WHERE s.ship_date < h.order_date
"""


def unknown_customer_orders_df(order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    heads = order_headers.distinct()
    return heads.join(_ids(customers, "customer_id", "customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_date"
    )


def unknown_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct order headers whose customer is null or missing from customers."""
    t = [read_source_table(spark, source_dir, n) for n in ("order_headers", "customers")]
    return unknown_customer_orders_df(*t)


UNKNOWN_CUSTOMER_ORDERS_SQL = """
SELECT order_id, customer_id, order_date FROM (SELECT DISTINCT * FROM order_headers)
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
"""
