"""Approximate answers and samples for fast exploration.

Each uses a mergeable sketch or a per-row decision, so the work is a single
aggregate with a map-side partial step, or a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.common import lines_joined_to_headers, month_start, product_attributes
from starload.sources.operational import read_source_table


def approx_distinct_customers_df(order_headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    h = order_headers.where(F.col("customer_id").isNotNull())
    return h.groupBy("market", month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_estimate")
    )


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering customers per market and month from a HyperLogLog++ sketch (1% standard error)."""
    return approx_distinct_customers_df(read_source_table(spark, source_dir, "order_headers"))


def approx_sales_quantiles_df(order_details: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    lines = order_details.distinct()
    cats = product_attributes(products).select("product_id", "category")
    j = lines.join(cats, "product_id", "left")
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    out = j.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return out.select(
        "category", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def approx_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of line sales per category from a quantile sketch (rank error 1/10000)."""
    return approx_sales_quantiles_df(*[read_source_table(spark, source_dir, t) for t in ("order_details", "products")])


def heavy_hitter_products_df(order_details: DataFrame, share: float = 0.01) -> DataFrame:
    lines = order_details.where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = lines.agg(F.count(F.lit(1))).scalar()  # a scalar subquery, evaluated once
    return counts.where(F.col("lines_estimate") >= total * share).select("product_id", "lines_estimate")


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of order lines, with their line counts.

    Counting per product is a hash aggregate with a map-side partial step
    whose size is the product catalogue, so the counts are exact at no
    extra cost over a sketch.
    """
    return heavy_hitter_products_df(read_source_table(spark, source_dir, "order_details"))


def stratified_line_sample_df(order_details: DataFrame, order_headers: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    pop = lines_joined_to_headers(order_details, order_headers)
    # A uniform number in [0, 1) from a hash of the seed and the whole row:
    # the same rows are kept for the same seed whatever the partitioning.
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in pop.columns])
    u = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
    return pop.where(u < fraction).select("row_id", "order_id", "market", "sales")


def stratified_line_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of joined order lines, drawn independently within each market."""
    return stratified_line_sample_df(*[read_source_table(spark, source_dir, t) for t in ("order_details", "order_headers")])
