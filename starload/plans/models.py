"""Learned and statistical analyses: anomalies, segments, return risk, forecast, recommendations.

Models are trained with Spark ML on features built by DataFrame aggregates;
statistics such as medians use the distributed exact helpers, so no group is
ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.money import exact_sum
from starload.operators.joins import null_safe_join
from starload.operators.ranking import group_median
from starload.plans.baskets import basket_items
from starload.plans.common import SOURCE_AS_OF, lines_joined_to_headers, month_start, product_attributes
from starload.session import materialize
from starload.sources.operational import read_source_table


def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source_table(spark, source_dir, n) for n in names]


# --------------------------------------------------------------------------- profit anomalies
def profit_anomalies_df(order_details: DataFrame, products: DataFrame, threshold: float = 4.0) -> DataFrame:
    lines = order_details.distinct().where(F.col("profit").isNotNull() & (F.col("sales") > 0))
    subs = product_attributes(products).select("product_id", "sub_category")
    lines = lines.join(subs, "product_id", "inner").select(
        "row_id", "sub_category", "discount", (F.col("profit") / F.col("sales")).alias("margin")
    )
    lines = materialize(lines)
    group = ["sub_category", "discount"]
    med = group_median(lines, group, "margin", "median_margin")
    with_med = null_safe_join(lines, med, group)
    with_med = materialize(with_med.withColumn("__dev", F.abs(F.col("margin") - F.col("median_margin"))))
    mad = group_median(with_med, group, "__dev", "mad")
    scored = null_safe_join(with_med, mad, group).where(F.col("mad") > 0)
    scored = scored.withColumn("score", F.col("__dev") / (F.lit(1.4826) * F.col("mad")))
    return scored.where(F.col("score") > threshold).select(
        "row_id", "sub_category", "discount", "margin", "median_margin", "mad", "score"
    )


def profit_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose margin is more than 4 robust deviations (MAD) from their sub-category and discount."""
    return profit_anomalies_df(*_t(spark, source_dir, "order_details", "products"))


PROFIT_ANOMALIES_SQL = """
WITH p AS (SELECT product_id, min(sub_category) AS sub_category FROM products
           WHERE product_id IS NOT NULL GROUP BY product_id),
     l AS (SELECT d.row_id, p.sub_category, d.discount, d.profit / d.sales AS margin
           FROM (SELECT DISTINCT * FROM order_details) d JOIN p ON d.product_id = p.product_id
           WHERE d.profit IS NOT NULL AND d.sales > 0),
     m AS (SELECT sub_category, discount, median(margin) AS median_margin FROM l GROUP BY 1, 2),
     lm AS (SELECT l.*, m.median_margin, abs(l.margin - m.median_margin) AS dev
            FROM l JOIN m ON l.sub_category IS NOT DISTINCT FROM m.sub_category AND l.discount = m.discount),
     d AS (SELECT sub_category, discount, median(dev) AS mad FROM lm GROUP BY 1, 2)
SELECT lm.row_id, lm.sub_category, lm.discount, lm.margin, lm.median_margin, d.mad, lm.dev / (1.4826 * d.mad) AS score
FROM lm JOIN d ON lm.sub_category IS NOT DISTINCT FROM d.sub_category AND lm.discount = d.discount
WHERE d.mad > 0 AND lm.dev / (1.4826 * d.mad) > 4
"""


# --------------------------------------------------------------------------- customer segments
def customer_features(order_details: DataFrame, order_headers: DataFrame, as_of: str = SOURCE_AS_OF) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers).where(F.col("customer_id").isNotNull())
    return j.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).cast("int").alias("recency_days"),
        F.countDistinct("order_id").alias("frequency"),
        exact_sum("sales").alias("monetary"),
    )


def customer_kmeans_segments_df(order_details: DataFrame, order_headers: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = customer_features(order_details, order_headers).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("__r"),
        F.log1p(F.col("frequency").cast("double")).alias("__f"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary"), F.lit(0.0)), F.lit(0.0))).alias("__m"),
    )
    feats = materialize(feats)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="__x", predictionCol="segment", maxIter=50),
        ]
    )
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary"
    )


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five behaviour segments of ordering customers from k-means on scaled log recency, frequency and spend."""
    return customer_kmeans_segments_df(*_t(spark, source_dir, "order_details", "order_headers"))


# --------------------------------------------------------------------------- return prediction
def order_features(order_details: DataFrame, order_headers: DataFrame, shipping: DataFrame) -> DataFrame:
    """One row per order with a header and a shipment: features from its header, lines and shipments."""
    heads = order_headers.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.min("order_priority").alias("order_priority"),
        F.min("market").alias("market"),
        F.min("customer_id").alias("customer_id"),
    )
    ships = shipping.distinct().where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.min("ship_mode").alias("ship_mode"),
        F.min("region").alias("region"),
        F.avg("shipping_cost").alias("shipping_cost"),
        F.min("ship_date").alias("ship_date"),
    )
    lines = order_details.distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.avg("discount").alias("avg_discount"),
        F.max("discount").alias("max_discount"),
        F.sum("quantity").alias("quantity"),
        F.countDistinct("product_id").alias("products"),
    )
    o = heads.join(ships, "order_id", "inner").join(lines, "order_id", "left")
    return o.select(
        "order_id",
        "order_date",
        F.coalesce("order_priority", F.lit("?")).alias("order_priority"),
        F.coalesce(F.upper("market"), F.lit("?")).alias("market"),
        F.coalesce("ship_mode", F.lit("?")).alias("ship_mode"),
        F.coalesce("region", F.lit("?")).alias("region"),
        F.col("shipments").cast("double"),
        F.coalesce("shipping_cost", F.lit(0.0)).alias("shipping_cost"),
        F.coalesce(F.datediff("ship_date", "order_date"), F.lit(0)).cast("double").alias("lead_days"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.log1p(F.greatest(F.coalesce("sales", F.lit(0.0)), F.lit(0.0))).alias("log_sales"),
        F.coalesce("profit", F.lit(0.0)).alias("profit"),
        F.coalesce(F.try_divide("profit", "sales"), F.lit(0.0)).alias("margin"),
        F.coalesce("avg_discount", F.lit(0.0)).alias("avg_discount"),
        F.coalesce("max_discount", F.lit(0.0)).alias("max_discount"),
        F.coalesce("quantity", F.lit(0)).cast("double").alias("quantity"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        F.month("order_date").cast("double").alias("month"),
        F.dayofweek("order_date").cast("double").alias("weekday"),
    )


def return_prediction_df(
    order_details: DataFrame,
    order_headers: DataFrame,
    shipping: DataFrame,
    returned: DataFrame,
    split_day: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = order_features(order_details, order_headers, shipping)
    ret = returned.select("order_id").where(F.col("order_id").isNotNull()).distinct().withColumn("__r", F.lit(1))
    data = feats.join(ret, "order_id", "left").withColumn("label", F.coalesce(F.col("__r"), F.lit(0)).cast("int"))
    data = materialize(data)
    train = data.where(F.col("order_date") < F.lit(split_day))
    score = data.where((F.col("order_date") >= F.lit(split_day)) & (F.col("order_date") < F.lit(dt.date(split_day.year + 1, 1, 1))))
    cats = ["order_priority", "market", "ship_mode", "region"]
    nums = ["shipments", "shipping_cost", "lead_days", "lines", "log_sales", "profit", "margin", "avg_discount",
            "max_discount", "quantity", "products", "month", "weekday"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}__i" for c in cats], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}__i" for c in cats], outputCols=[f"{c}__v" for c in cats]))
    stages.append(VectorAssembler(inputCols=[f"{c}__v" for c in cats] + nums, outputCol="features"))
    stages.append(GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=5))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select(
        "order_id", "label", vector_to_array("probability")[1].alias("return_probability")
    )


def return_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return probability of each 2026 order, from a model trained on earlier orders' headers, lines and shipments."""
    return return_prediction_df(*_t(spark, source_dir, "order_details", "order_headers", "shipping", "returned"))


# --------------------------------------------------------------------------- sales forecast
def monthly_sales(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    j = lines_joined_to_headers(order_details, order_headers)
    return j.groupBy(month_start("order_date").alias("month")).agg(exact_sum("sales").alias("sales"))


def sales_forecast_df(
    order_details: DataFrame, order_headers: DataFrame, first: dt.date = dt.date(2026, 7, 1), months: int = 6
) -> DataFrame:
    """Seasonal forecast with trend: last year's same month times the recent year-over-year growth.

    Growth is the ratio of the six fitted months before ``first`` to the same
    six months a year earlier; only months before ``first`` are used.
    """
    m = monthly_sales(order_details, order_headers)
    fit = m.where(F.col("month") < F.lit(first))
    recent_from = F.add_months(F.lit(first), -6)
    now = fit.where(F.col("month") >= recent_from).agg(F.sum("sales")).scalar()
    then = fit.where(
        (F.col("month") >= F.add_months(recent_from, -12)) & (F.col("month") < F.add_months(F.lit(first), -12))
    ).agg(F.sum("sales")).scalar()
    target = m.sparkSession.range(months).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))
    last_year = fit.select(F.add_months("month", 12).alias("month"), F.col("sales").alias("__ly"))
    out = target.join(last_year, "month", "left")
    out = out.join(m.select("month", F.col("sales").alias("actual")), "month", "left")
    return out.select("month", (F.col("__ly") * now / then).alias("forecast"), "actual")


def sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of monthly sales for July-December 2026 from earlier months, with the actuals."""
    return sales_forecast_df(*_t(spark, source_dir, "order_details", "order_headers"))


# --------------------------------------------------------------------------- recommendations
def product_recommendations_df(
    order_details: DataFrame, order_headers: DataFrame, products: DataFrame | None = None, per_customer: int = 5
) -> DataFrame:
    """For each customer the best-sellers of their main category that they don't own, then those of all categories.

    The main category is the one that most of a customer's products are from;
    without ``products`` all are of one category. ``score`` is the number of
    customers who bought the product. Of the first owned + ``per_customer``
    products in any order enough are new to the customer, so nothing further
    down can matter, and everyone gets ``per_customer`` products where so many
    are left. The candidates grow with the purchases, not with customers times
    products.
    """
    heads = order_headers.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id").distinct()
    items = basket_items(order_details, order_headers)
    owned = materialize(items.join(heads, "order_id").select("customer_id", "product_id").distinct())
    sellers = owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("score"))
    if products is None:
        sellers = sellers.withColumn("category", F.lit(""))
    else:
        categories = product_attributes(products).select("product_id", "category")
        sellers = sellers.join(categories, "product_id", "left").fillna("", "category")
    sellers = materialize(sellers)

    kinds = owned.join(sellers, "product_id").groupBy("customer_id", "category").agg(F.count(F.lit(1)).alias("n"))
    customers = kinds.groupBy("customer_id").agg(
        F.sum("n").alias("owned"), F.max(F.struct("n", "category"))["category"].alias("category")
    )
    customers = materialize(customers.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("owned") + per_customer))))
    first = Window.partitionBy("category").orderBy(F.col("score").desc(), "product_id")
    near = customers.join(sellers.withColumn("place", F.row_number().over(first)), ["category", "place"])
    longest = customers.agg(F.max("place")).first()[0] or 0
    top = sellers.orderBy(F.col("score").desc(), "product_id").limit(longest)
    top = top.withColumn("place", F.row_number().over(Window.orderBy(F.col("score").desc(), "product_id")))
    popular = customers.select("customer_id", "place").join(top, "place")

    columns = ["customer_id", "product_id", "score"]
    cand = near.select(*columns, F.lit(0).alias("far")).unionByName(popular.select(*columns, F.lit(1).alias("far")))
    cand = cand.groupBy(columns).agg(F.min("far").alias("far")).join(owned, ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy("far", F.col("score").desc(), "product_id")
    ranked = cand.withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= per_customer).select("customer_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five products per customer that they have not bought, best-sellers of their main category first."""
    return product_recommendations_df(*_t(spark, source_dir, "order_details", "order_headers", "products"))
