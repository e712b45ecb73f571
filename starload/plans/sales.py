"""Sales analyses answered directly from the order system's source tables.

Every analysis treats exact repeated source rows as one row and compares ids
exactly. Money is summed exactly (fixed point) and returned as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.money import MONEY_DECIMAL, exact_sum
from starload.operators.joins import null_safe_join
from starload.operators.ranking import value_counts_with_offsets
from starload.plans.common import (
    SOURCE_AS_OF,
    lines_joined_to_headers,
    lines_with_known_order,
    month_start,
    product_attributes,
)
from starload.session import materialize
from starload.sources.operational import read_source_table


def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source_table(spark, source_dir, n) for n in names]


# --------------------------------------------------------------------------- monthly sales per market
def sales_by_month_market_df(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers)
    return (
        j.groupBy(month_start("order_date").alias("month"), "market")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            exact_sum("sales").alias("sales"),
            exact_sum("profit").alias("profit"),
        )
    )


def sales_by_month_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lines, orders, quantity, sales and profit per market (market case kept, null a group)."""
    return sales_by_month_market_df(*_t(spark, source_dir, "order_details", "order_headers"))


SALES_BY_MONTH_MARKET_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL)
SELECT CAST(date_trunc('month', h.order_date) AS DATE) AS month, h.market,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(l.sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
       CAST(sum(CAST(l.profit AS DECIMAL(28,10))) AS DOUBLE) AS profit
FROM l JOIN h ON l.order_id = h.order_id
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- top products per category
def top_products_by_profit_df(
    order_details: DataFrame, order_headers: DataFrame, products: DataFrame, top: int = 10
) -> DataFrame:
    lines = lines_with_known_order(order_details, order_headers).where(F.col("product_id").isNotNull())
    per_product = lines.groupBy("product_id").agg(
        exact_sum("profit").alias("profit"), F.count(F.lit(1)).alias("lines")
    )
    per_product = per_product.join(
        product_attributes(products).select("product_id", "category", "product_name"), "product_id", "inner"
    )
    w = Window.partitionBy("category").orderBy(F.col("profit").desc_nulls_last(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("category", "rank", "product_id", "product_name", "profit", "lines")


def top_products_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most profitable products of each category, ranked by profit then product_id."""
    return top_products_by_profit_df(*_t(spark, source_dir, "order_details", "order_headers", "products"))


TOP_PRODUCTS_BY_PROFIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details
           WHERE product_id IS NOT NULL
             AND order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)),
     p AS (SELECT product_id, min(category) AS category, min(product_name) AS product_name
           FROM products WHERE product_id IS NOT NULL GROUP BY product_id),
     pp AS (SELECT l.product_id, p.category, p.product_name,
                   CAST(sum(CAST(l.profit AS DECIMAL(28,10))) AS DOUBLE) AS profit, count(*) AS lines
            FROM l JOIN p ON l.product_id = p.product_id
            GROUP BY l.product_id, p.category, p.product_name),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category
                  ORDER BY profit DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank FROM pp)
SELECT category, rank, product_id, product_name, profit, lines FROM r WHERE rank <= 10
"""


# --------------------------------------------------------------------------- return rates
def return_rate_by_category_df(
    order_details: DataFrame, order_headers: DataFrame, products: DataFrame, returned: DataFrame
) -> DataFrame:
    lines = lines_with_known_order(order_details, order_headers)
    cats = product_attributes(products).select("product_id", "category")
    order_cats = lines.join(cats, "product_id", "inner").select("order_id", "category").distinct()
    ret = returned.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("__r", F.lit(1))
    flagged = order_cats.join(ret, "order_id", "left")
    return (
        flagged.groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), F.count("__r").alias("returned_orders"))
        .withColumn("return_rate", F.col("returned_orders") / F.col("orders"))
    )


def return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders returned among orders with a line of each product category."""
    return return_rate_by_category_df(
        *_t(spark, source_dir, "order_details", "order_headers", "products", "returned")
    )


RETURN_RATE_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details
           WHERE order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)),
     p AS (SELECT product_id, min(category) AS category FROM products
           WHERE product_id IS NOT NULL GROUP BY product_id),
     oc AS (SELECT DISTINCT l.order_id, p.category FROM l JOIN p ON l.product_id = p.product_id)
SELECT category, count(*) AS orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM returned)) AS returned_orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM returned)) / count(*) AS return_rate
FROM oc GROUP BY category
"""


def return_rate_by_ship_mode_region_df(
    shipping: DataFrame, order_headers: DataFrame, returned: DataFrame
) -> DataFrame:
    ids = order_headers.select("order_id").where(F.col("order_id").isNotNull())
    ships = shipping.distinct().where(F.col("order_id").isNotNull()).join(ids, "order_id", "left_semi")
    groups = ships.select("ship_mode", "region", "order_id").distinct()
    ret = returned.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("__r", F.lit(1))
    return (
        groups.join(ret, "order_id", "left")
        .groupBy("ship_mode", "region")
        .agg(F.count(F.lit(1)).alias("shipped_orders"), F.count("__r").alias("returned_orders"))
        .withColumn("return_rate", F.col("returned_orders") / F.col("shipped_orders"))
    )


def return_rate_by_ship_mode_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate of shipped orders per ship mode and destination region."""
    return return_rate_by_ship_mode_region_df(*_t(spark, source_dir, "shipping", "order_headers", "returned"))


RETURN_RATE_BY_SHIP_MODE_REGION_SQL = """
WITH s AS (SELECT DISTINCT ship_mode, region, order_id FROM (SELECT DISTINCT * FROM shipping)
           WHERE order_id IS NOT NULL
             AND order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
SELECT ship_mode, region, count(*) AS shipped_orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM returned)) AS returned_orders,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM returned)) / count(*) AS return_rate
FROM s GROUP BY ship_mode, region
"""


# --------------------------------------------------------------------------- customers
def customer_lifetime_value_df(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers).where(F.col("customer_id").isNotNull())
    return j.groupBy("customer_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ordering customer: orders, lines, sales, profit, first and last order dates."""
    return customer_lifetime_value_df(*_t(spark, source_dir, "order_details", "order_headers"))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL)
SELECT h.customer_id, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(sum(CAST(l.sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
       CAST(sum(CAST(l.profit AS DECIMAL(28,10))) AS DOUBLE) AS profit,
       min(h.order_date) AS first_order_date, max(h.order_date) AS last_order_date
FROM l JOIN h ON l.order_id = h.order_id
WHERE h.customer_id IS NOT NULL
GROUP BY h.customer_id
"""


def rfm_scores(customers: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score`` from 1 to 5, among all customers of a group.

    Each score comes from the number of customers that do worse, counted on
    ``customers`` itself, so it should be a stored table. Equal values have equal scores.
    """
    group, scored = group or [], customers
    for value, score in (("recency_days", "r_score"), ("frequency", "f_score"), ("monetary", "m_score")):
        counts = value_counts_with_offsets(customers, group, value)
        worse = F.col("group_rows") - F.col("smaller") - F.col("cnt") if value == "recency_days" else F.col("smaller")
        fifth = (F.lit(1) + F.floor(F.lit(5) * worse / F.col("group_rows"))).cast("int")
        scored = null_safe_join(scored, counts.select(*group, value, fifth.alias(score)), [*group, value], "left")
    return scored


def customer_rfm_segments_df(order_details: DataFrame, order_headers: DataFrame, as_of: str = SOURCE_AS_OF) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers).where(F.col("customer_id").isNotNull())
    per = materialize(
        j.groupBy("customer_id").agg(
            F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).cast("int").alias("recency_days"),
            F.countDistinct("order_id").alias("frequency"),
            exact_sum("sales").alias("monetary"),
        )
    )

    return rfm_scores(per).select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per ordering customer (equal values, equal scores)."""
    return customer_rfm_segments_df(*_t(spark, source_dir, "order_details", "order_headers"))


CUSTOMER_RFM_SEGMENTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
     c AS (SELECT h.customer_id,
                  CAST(DATE '2026-12-30' - max(h.order_date) AS INTEGER) AS recency_days,
                  count(DISTINCT l.order_id) AS frequency,
                  CAST(sum(CAST(l.sales AS DECIMAL(28,10))) AS DOUBLE) AS monetary
           FROM l JOIN h ON l.order_id = h.order_id
           WHERE h.customer_id IS NOT NULL GROUP BY h.customer_id),
     n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM c c2 WHERE c2.recency_days > c.recency_days) / n.n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM c c2 WHERE c2.frequency < c.frequency) / n.n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM c c2 WHERE c2.monetary < c.monetary) / n.n) AS INTEGER) AS m_score
FROM c, n
"""


def first_purchase_cohorts_df(order_headers: DataFrame) -> DataFrame:
    h = order_headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = h.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(cohort, "customer_id")
    per = joined.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    per = per.join(sizes, "cohort_month")
    return per.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order."""
    return first_purchase_cohorts_df(*_t(spark, source_dir, "order_headers"))


FIRST_PURCHASE_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM order_headers WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, a.month, s.cohort_size
"""


def repeat_purchase_gap_df(order_headers: DataFrame) -> DataFrame:
    days = (
        order_headers.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("__gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("__first"),
        F.max("order_date").alias("__last"),
        F.max("__gap").cast("int").alias("max_gap_days"),
    )
    return per.where(F.col("order_days") >= 2).select(
        "customer_id",
        "order_days",
        (F.datediff("__last", "__first") / (F.col("order_days") - 1)).alias("mean_gap_days"),
        "max_gap_days",
    )


def repeat_purchase_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest gap in days between consecutive order days of repeat customers.

    A customer's distinct order days are bounded by the calendar, so the
    per-customer window stays small even for the largest accounts.
    """
    return repeat_purchase_gap_df(*_t(spark, source_dir, "order_headers"))


REPEAT_PURCHASE_GAP_SQL = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM order_headers
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
     g AS (SELECT customer_id, order_date,
                  order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
           FROM d)
SELECT customer_id, count(*) AS order_days,
       (max(order_date) - min(order_date)) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


# --------------------------------------------------------------------------- orders and lines
def loss_making_orders_df(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers)
    per = j.groupBy("order_id", "customer_id", "order_date", "order_priority", "market").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("sales"), exact_sum("profit").alias("profit")
    )
    return per.where(F.col("profit") < 0).select("order_id", "customer_id", "order_date", "lines", "sales", "profit")


def loss_making_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders (one row per distinct header) whose lines' profit adds up below zero."""
    return loss_making_orders_df(*_t(spark, source_dir, "order_details", "order_headers"))


LOSS_MAKING_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
     o AS (SELECT h.order_id, h.customer_id, h.order_date, count(*) AS lines,
                  CAST(sum(CAST(l.sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
                  CAST(sum(CAST(l.profit AS DECIMAL(28,10))) AS DOUBLE) AS profit
           FROM l JOIN h ON l.order_id = h.order_id
           GROUP BY h.order_id, h.customer_id, h.order_date, h.order_priority, h.market)
SELECT order_id, customer_id, order_date, lines, sales, profit FROM o WHERE profit < 0
"""


def basket_size_distribution_df(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    lines = lines_with_known_order(order_details, order_headers)
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("lines_per_order"))
    dist = per_order.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    total = per_order.agg(F.count(F.lit(1))).scalar()  # a scalar subquery, evaluated once
    return dist.withColumn("share", F.col("orders") / total)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders have one, two, three or more distinct lines, and their share of all orders."""
    return basket_size_distribution_df(*_t(spark, source_dir, "order_details", "order_headers"))


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details
           WHERE order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)),
     o AS (SELECT order_id, CAST(count(*) AS INTEGER) AS lines_per_order FROM l GROUP BY order_id)
SELECT lines_per_order, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM o GROUP BY lines_per_order
"""


def discount_profit_bands_df(order_details: DataFrame) -> DataFrame:
    lines = order_details.distinct()
    has_profit = F.col("profit").isNotNull()
    sales_p = exact_sum(F.when(has_profit, F.col("sales")))
    profit = exact_sum("profit")
    return lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sales").alias("sales"),
        profit.alias("profit"),
        F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines"),
        F.when(sales_p != 0, profit / sales_p).alias("margin"),
    )


def discount_profit_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, sales, profit, loss-making lines and margin per discount value."""
    return discount_profit_bands_df(*_t(spark, source_dir, "order_details"))


DISCOUNT_PROFIT_BANDS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT discount, count(*) AS lines,
       CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
       CAST(sum(CAST(profit AS DECIMAL(28,10))) AS DOUBLE) AS profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines,
       CASE WHEN sum(CAST(sales AS DECIMAL(28,10))) FILTER (WHERE profit IS NOT NULL) <> 0
            THEN CAST(sum(CAST(profit AS DECIMAL(28,10))) AS DOUBLE)
                 / CAST(sum(CAST(sales AS DECIMAL(28,10))) FILTER (WHERE profit IS NOT NULL) AS DOUBLE) END AS margin
FROM l GROUP BY discount
"""


def shipping_lead_time_df(shipping: DataFrame, order_headers: DataFrame) -> DataFrame:
    ships = shipping.distinct().where(F.col("order_id").isNotNull())
    heads = order_headers.distinct().where(F.col("order_id").isNotNull()).select("order_id", "order_date", "order_priority", "market", "customer_id")
    j = ships.join(heads, "order_id").where(F.col("ship_date").isNotNull() & F.col("order_date").isNotNull())
    j = j.withColumn("days", F.datediff("ship_date", "order_date"))
    return j.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.median("days").cast("double").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def shipping_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode: count, mean, min, median, max.

    The exact median keeps one counter per distinct day difference, which the
    calendar bounds, so the aggregate stays small at any volume.
    """
    return shipping_lead_time_df(*_t(spark, source_dir, "shipping", "order_headers"))


SHIPPING_LEAD_TIME_SQL = """
WITH s AS (SELECT DISTINCT * FROM shipping WHERE order_id IS NOT NULL),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
     j AS (SELECT s.ship_mode, CAST(s.ship_date - h.order_date AS INTEGER) AS days
           FROM s JOIN h ON s.order_id = h.order_id
           WHERE s.ship_date IS NOT NULL AND h.order_date IS NOT NULL)
SELECT ship_mode, count(*) AS shipments, avg(days) AS avg_days, CAST(min(days) AS INTEGER) AS min_days,
       CAST(median(days) AS DOUBLE) AS median_days, CAST(max(days) AS INTEGER) AS max_days
FROM j GROUP BY ship_mode
"""


def running_sales_by_market_df(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers)
    monthly = j.groupBy("market", month_start("order_date").alias("month")).agg(
        F.sum(F.col("sales").cast(MONEY_DECIMAL)).alias("__sales")
    )
    w = Window.partitionBy("market").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "market",
        "month",
        F.col("__sales").cast("double").alias("sales"),
        F.sum("__sales").over(w).cast("double").alias("cumulative_sales"),
    )


def running_sales_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per market with the running total since the market's first month."""
    return running_sales_by_market_df(*_t(spark, source_dir, "order_details", "order_headers"))


RUNNING_SALES_BY_MARKET_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
     m AS (SELECT h.market, CAST(date_trunc('month', h.order_date) AS DATE) AS month,
                  sum(CAST(l.sales AS DECIMAL(28,10))) AS s
           FROM l JOIN h ON l.order_id = h.order_id GROUP BY 1, 2)
SELECT market, month, CAST(s AS DOUBLE) AS sales,
       CAST(sum(s) OVER (PARTITION BY market ORDER BY month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_sales
FROM m
"""


def sales_cube_df(order_details: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers)
    cats = product_attributes(products).select("product_id", "category")
    j = j.join(cats, "product_id", "left")
    return j.cube("market", "category", "order_priority").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
    ).select("market", "category", "order_priority", "level", "lines", "sales", "profit")


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, profit and lines over every grouping of market, category and priority.

    ``level`` adds 4 when market is rolled up, 2 for category and 1 for
    priority, so a stored null is told apart from a subtotal.
    """
    return sales_cube_df(*_t(spark, source_dir, "order_details", "order_headers", "products"))


SALES_CUBE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
     p AS (SELECT product_id, min(category) AS category FROM products
           WHERE product_id IS NOT NULL GROUP BY product_id),
     j AS (SELECT h.market, p.category, h.order_priority, l.sales, l.profit
           FROM l JOIN h ON l.order_id = h.order_id LEFT JOIN p ON l.product_id = p.product_id)
SELECT market, category, order_priority,
       CAST(grouping(market, category, order_priority) AS INTEGER) AS level,
       count(*) AS lines,
       CAST(sum(CAST(sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
       CAST(sum(CAST(profit AS DECIMAL(28,10))) AS DOUBLE) AS profit
FROM j GROUP BY CUBE (market, category, order_priority)
"""


def yoy_growth_by_category_df(order_details: DataFrame, order_headers: DataFrame, products: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers)
    cats = product_attributes(products).select("product_id", "category")
    j = j.join(cats, "product_id", "inner")
    yearly = j.groupBy("category", F.year("order_date").alias("year")).agg(
        F.sum(F.col("sales").cast(MONEY_DECIMAL)).alias("__s")
    )
    prev = yearly.select(
        F.col("category"), (F.col("year") + 1).alias("year"), F.col("__s").alias("__p")
    )
    out = null_safe_join(yearly, prev, ["category", "year"], "left")
    return out.select(
        "category",
        F.col("year").cast("int").alias("year"),
        F.col("__s").cast("double").alias("sales"),
        F.col("__p").cast("double").alias("prev_sales"),
        F.when(F.col("__p") != 0, F.col("__s").cast("double") / F.col("__p").cast("double") - 1).alias("growth"),
    )


def yoy_growth_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales per product category with growth over the previous calendar year."""
    return yoy_growth_by_category_df(*_t(spark, source_dir, "order_details", "order_headers", "products"))


YOY_GROWTH_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
     p AS (SELECT product_id, min(category) AS category FROM products
           WHERE product_id IS NOT NULL GROUP BY product_id),
     y AS (SELECT p.category, CAST(year(h.order_date) AS INTEGER) AS year,
                  sum(CAST(l.sales AS DECIMAL(28,10))) AS s
           FROM l JOIN h ON l.order_id = h.order_id JOIN p ON l.product_id = p.product_id
           GROUP BY 1, 2)
SELECT a.category, a.year, CAST(a.s AS DOUBLE) AS sales, CAST(b.s AS DOUBLE) AS prev_sales,
       CASE WHEN b.s <> 0 THEN CAST(a.s / b.s AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
"""


# --------------------------------------------------------------------------- shipping cost at the shipment grain
def shipping_cost_by_region_df(shipping: DataFrame, order_headers: DataFrame) -> DataFrame:
    ids = order_headers.select("order_id").where(F.col("order_id").isNotNull())
    ships = shipping.distinct().where(F.col("order_id").isNotNull()).join(ids, "order_id", "left_semi")
    out = ships.groupBy("region", "ship_mode").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.countDistinct("order_id").alias("orders"),
        exact_sum("shipping_cost").alias("shipping_cost"),
        F.count("shipping_cost").alias("__costed"),
    )
    # The mean is taken from the exact sum, so it does not depend on summation order.
    return out.select(
        "region", "ship_mode", "shipments", "orders", "shipping_cost",
        (F.col("shipping_cost") / F.col("__costed")).alias("avg_cost"),
    )


def shipping_cost_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, orders and shipping cost per destination region and ship mode.

    Cost is counted once per shipment: the order-line fact repeats a
    shipment's cost on each of its lines, so summing it there overcounts.
    """
    return shipping_cost_by_region_df(*_t(spark, source_dir, "shipping", "order_headers"))


SHIPPING_COST_BY_REGION_SQL = """
SELECT region, ship_mode, count(*) AS shipments, count(DISTINCT order_id) AS orders,
       CAST(sum(CAST(shipping_cost AS DECIMAL(28,10))) AS DOUBLE) AS shipping_cost,
       CAST(sum(CAST(shipping_cost AS DECIMAL(28,10))) AS DOUBLE) / count(shipping_cost) AS avg_cost
FROM (SELECT DISTINCT * FROM shipping)
WHERE order_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
GROUP BY region, ship_mode
"""


# --------------------------------------------------------------------------- sales by customer segment
def sales_by_segment_df(order_details: DataFrame, order_headers: DataFrame, customers: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers)
    segments = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("segment").alias("segment"))
    )
    j = j.join(segments, "customer_id", "left")
    return j.groupBy("segment").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("sales").alias("sales"),
        exact_sum("profit").alias("profit"),
    )


def sales_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, orders, lines, sales and profit per customer segment as stored.

    A customer's segment is the least among its customer rows; orders of
    unknown or missing customers form the null segment.
    """
    return sales_by_segment_df(*_t(spark, source_dir, "order_details", "order_headers", "customers"))


SALES_BY_SEGMENT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     h AS (SELECT DISTINCT * FROM order_headers WHERE order_id IS NOT NULL),
     c AS (SELECT customer_id, min(segment) AS segment FROM customers
           WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.segment, count(DISTINCT h.customer_id) AS customers, count(DISTINCT l.order_id) AS orders,
       count(*) AS lines,
       CAST(sum(CAST(l.sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
       CAST(sum(CAST(l.profit AS DECIMAL(28,10))) AS DOUBLE) AS profit
FROM l JOIN h ON l.order_id = h.order_id LEFT JOIN c ON h.customer_id = c.customer_id
GROUP BY c.segment
"""


def open_order_backlog_df(order_headers: DataFrame, shipping: DataFrame) -> DataFrame:
    placed = order_headers.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_date").alias("placed"))
    sent = shipping.groupBy("order_id").agg(F.min("ship_date").alias("sent"), F.lit(True).alias("has_shipment"))
    orders = placed.join(sent, "order_id", "left").where("has_shipment IS NULL OR sent IS NOT NULL")
    # greatest() skips nulls, so orders without a shipment need the condition.
    shipped = F.when(F.col("sent").isNotNull(), F.greatest("placed", "sent"))
    days = orders.select(F.posexplode(F.array("placed", shipped)).alias("step", "day")).groupBy("day").agg(
        F.count_if(F.col("step") == 0).alias("placed"), F.count_if(F.col("step") == 1).alias("shipped")
    )
    span = days.where("placed > 0").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = span.select(F.explode("days").alias("day"))
    # One row a day is left, so the running total needs no partitions.
    by_day = calendar.join(days, "day", "left").na.fill(0, ["placed", "shipped"])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.select("day", "placed", "shipped", F.sum(F.col("placed") - F.col("shipped")).over(so_far).alias("open"))


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, shipped and still waiting on every day from the first order to the last.

    An order counts once, from its earliest date to its earliest shipment. Orders
    whose shipments all lack a date are left out, as nobody knows how long they waited.
    """
    return open_order_backlog_df(
        read_source_table(spark, source_dir, "order_headers"), read_source_table(spark, source_dir, "shipping")
    )


OPEN_ORDER_BACKLOG_SQL = """
WITH s AS (SELECT order_id, min(ship_date) AS sent FROM shipping GROUP BY order_id),
     o AS (SELECT h.order_id, min(h.order_date) AS placed FROM order_headers h WHERE h.order_id IS NOT NULL GROUP BY h.order_id),
     j AS (SELECT o.placed, CASE WHEN s.sent IS NOT NULL THEN greatest(s.sent, o.placed) END AS shipped
           FROM o LEFT JOIN s USING (order_id) WHERE s.order_id IS NULL OR s.sent IS NOT NULL),
     d AS (SELECT CAST(unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY)) AS DATE) AS day FROM j)
SELECT day, (SELECT count(*) FROM j WHERE placed = day) AS placed,
       (SELECT count(*) FROM j WHERE shipped = day) AS shipped,
       (SELECT count(*) FROM j WHERE placed <= day AND (shipped IS NULL OR shipped > day)) AS open
FROM d
"""
