"""Market-basket analyses: product pairs, frequent itemsets and co-purchase clusters.

A basket is the set of distinct non-null products of an order that has a
header. Baskets are bounded by the product catalogue, and products too rare
to reach the support threshold are removed before any pair is formed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.components import connected_components
from starload.plans.common import lines_with_known_order
from starload.session import materialize
from starload.sources.operational import read_source_table


def basket_items(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of lines with a header and a product."""
    lines = lines_with_known_order(order_details, order_headers).where(F.col("product_id").isNotNull())
    return lines.select("order_id", "product_id").distinct()


def product_pair_counts_df(order_details: DataFrame, order_headers: DataFrame, min_orders: int = 3) -> DataFrame:
    items = basket_items(order_details, order_headers)
    support = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= min_orders)
    frequent = items.join(support.select("product_id"), "product_id", "left_semi")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    return counts.where(F.col("orders") >= min_orders)


def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    t = [read_source_table(spark, source_dir, n) for n in ("order_details", "order_headers")]
    return product_pair_counts_df(*t)


PRODUCT_PAIR_COUNTS_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_details
           WHERE product_id IS NOT NULL
             AND order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def frequent_itemsets_df(order_details: DataFrame, order_headers: DataFrame, min_share: float = 0.001) -> DataFrame:
    """All product sets contained in at least ceil(min_share * baskets) baskets (FP-growth)."""
    from pyspark.ml.fpm import FPGrowth

    items = basket_items(order_details, order_headers)
    baskets = materialize(items.groupBy("order_id").agg(F.collect_list("product_id").alias("items")))
    # Orders whose lines all lack a product are baskets too, though empty ones.
    n = lines_with_known_order(order_details, order_headers).select("order_id").distinct().count()
    if baskets.isEmpty():
        return items.sparkSession.createDataFrame([], "items array<string>, size int, orders bigint")
    min_count = math.ceil(min_share * n - 1e-9)
    # FP-growth keeps sets with count >= ceil(minSupport * baskets); half a basket
    # below min_count makes that threshold exactly min_count.
    support = min(1.0, (min_count - 0.5) / baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"), F.col("freq").cast("bigint").alias("orders")
    )


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product set bought together in at least 0.1% of orders, of any size."""
    t = [read_source_table(spark, source_dir, n) for n in ("order_details", "order_headers")]
    return frequent_itemsets_df(*t)


def co_purchase_components_df(order_details: DataFrame, order_headers: DataFrame, min_orders: int = 3) -> DataFrame:
    pairs = product_pair_counts_df(order_details, order_headers, min_orders)
    labels = connected_components(pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("product_id"), F.col("label").alias("component"), "size"
    )


def co_purchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products grouped into connected clusters by repeated co-purchase (pairs in 3+ orders)."""
    t = [read_source_table(spark, source_dir, n) for n in ("order_details", "order_headers")]
    return co_purchase_components_df(*t)
