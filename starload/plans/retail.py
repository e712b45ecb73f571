"""The retail star schema: four dimensions and an order-line fact.

Inputs are the six entities of the order system (customers, products,
orders, shipping, order_details, returned) with normalised column names.

* ``dim_customer``      every customer column, one row per non-null id.
* ``dim_product``       id, name, category, sub-category, one row per non-null id.
* ``dim_location``      distinct shipping destinations with a derived key.
* ``dim_order_profile`` observed (priority, market, ship mode) combinations
  of shipped orders with a derived key (a junk dimension).
* ``fact_orders``       one row per shipped line of a known order.

Exact repeated input rows count once. Surrogate keys are functions of the
member attributes, so the fact computes them instead of joining to the
dimensions, and keys stay the same across days and reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from starload.operators.dimensions import attach_key, flag_exists, natural_dimension, surrogate_dimension
from starload.operators.joins import null_safe_join

LOCATION_ATTRS = ["city", "state", "country", "region"]
PROFILE_ATTRS = ["order_priority", "market", "ship_mode"]

DIM_CUSTOMER_KEY = "customer_id"
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]
ORDER_LINE_COLUMNS = ["row_id", "order_id", "product_id", "sales", "quantity", "discount", "profit"]
SHIPPING_COLUMNS = ["order_id", "city", "state", "country", "region", "ship_mode", "ship_date", "shipping_cost"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_priority", "market"]
FACT_COLUMNS = [
    "row_id",
    "order_id",
    "product_id",
    "customer_id",
    "location_key",
    "profile_key",
    "ship_date",
    "order_date",
    "profit",
    "quantity",
    "sales",
    "discount",
    "shipping_cost",
    "returned",
]

# Declared schemas of the six entities in normalised names. They keep types
# stable from day to day and let an empty snapshot load as an empty table.
ENTITY_SCHEMAS: dict[str, StructType] = {
    "customers": StructType(
        [
            StructField("customer_id", StringType()),
            StructField("customer_name", StringType()),
            StructField("segment", StringType()),
            StructField("email", StringType()),
            StructField("signup_date", DateType()),
        ]
    ),
    "products": StructType(
        [
            StructField("product_id", StringType()),
            StructField("product_name", StringType()),
            StructField("category", StringType()),
            StructField("sub_category", StringType()),
            StructField("unit_price", DoubleType()),
        ]
    ),
    "orders": StructType(
        [
            StructField("order_id", StringType()),
            StructField("customer_id", StringType()),
            StructField("order_date", DateType()),
            StructField("order_priority", StringType()),
            StructField("market", StringType()),
        ]
    ),
    "shipping": StructType(
        [
            StructField("order_id", StringType()),
            StructField("city", StringType()),
            StructField("state", StringType()),
            StructField("country", StringType()),
            StructField("region", StringType()),
            StructField("ship_mode", StringType()),
            StructField("ship_date", DateType()),
            StructField("shipping_cost", DoubleType()),
        ]
    ),
    "order_details": StructType(
        [
            StructField("row_id", LongType()),
            StructField("order_id", StringType()),
            StructField("product_id", StringType()),
            StructField("sales", DoubleType()),
            StructField("quantity", LongType()),
            StructField("discount", DoubleType()),
            StructField("profit", DoubleType()),
        ]
    ),
    "returned": StructType(
        [
            StructField("order_id", StringType()),
            StructField("return_reason", StringType()),
            StructField("returned_at", StringType()),
        ]
    ),
}


def build_customer_dim(customers: DataFrame) -> DataFrame:
    """All customer columns, one row per non-null customer_id (extra columns pass through)."""
    return natural_dimension(customers, DIM_CUSTOMER_KEY)


def build_product_dim(products: DataFrame) -> DataFrame:
    """Id, name, category and sub-category, one row per non-null product_id."""
    return natural_dimension(products, "product_id", columns=DIM_PRODUCT_COLUMNS)


def build_location_dim(shipping: DataFrame) -> DataFrame:
    """Distinct (city, state, country, region) members with ``location_key``."""
    return surrogate_dimension(shipping, LOCATION_ATTRS, "location_key")


def build_order_profile_dim(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    """Observed (order_priority, market, ship_mode) of shipped orders, with ``profile_key``."""
    pairs = orders.select("order_id", "order_priority", "market").join(
        shipping.select("order_id", "ship_mode"), "order_id", "inner"
    )
    return surrogate_dimension(pairs, PROFILE_ATTRS, "profile_key")


def join_order_lines(order_details: DataFrame, shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines x distinct shipments x distinct headers sharing a non-null order_id.

    Lines without a shipment or a header drop out; an order shipped twice
    yields each of its lines twice. All three inputs are shuffled once on
    order_id, where repeats meet too, and joined without a further exchange.
    """
    known = F.col("order_id").isNotNull()
    lines, ships, heads = (
        df.select(*columns).where(known).repartition("order_id").distinct()
        for df, columns in ((order_details, ORDER_LINE_COLUMNS), (shipping, SHIPPING_COLUMNS), (orders, ORDER_COLUMNS))
    )
    return lines.join(ships, "order_id", "inner").join(heads, "order_id", "inner").select(
        *ORDER_LINE_COLUMNS,
        *[c for c in SHIPPING_COLUMNS if c != "order_id"],
        *[c for c in ORDER_COLUMNS if c != "order_id"],
    )


def flag_returned(lines: DataFrame, returned: DataFrame) -> DataFrame:
    """``returned`` = 1 when the line's order appears in ``returned``, else 0; row count unchanged."""
    return flag_exists(lines, returned, "order_id", "returned")


def build_order_fact(
    order_details: DataFrame,
    shipping: DataFrame,
    orders: DataFrame,
    returned: DataFrame,
    own_keys: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The order-line fact with surrogate keys, dates, measures and the returned flag.

    ``own_keys`` has, per key column, the few members whose key is not derived from their attributes.
    """
    lines = join_order_lines(order_details, shipping, orders)
    lines = flag_returned(lines, returned)
    lines = attach_key(lines, LOCATION_ATTRS, "location_key")
    lines = attach_key(lines, PROFILE_ATTRS, "profile_key")
    for key, members in (own_keys or {}).items():
        attrs = LOCATION_ATTRS if key == "location_key" else PROFILE_ATTRS
        lines = null_safe_join(lines, members.withColumnRenamed(key, "__own"), attrs, "left")
        lines = lines.withColumn(key, F.coalesce("__own", key)).drop("__own")
    return lines.select(*FACT_COLUMNS)


def build_star(entities: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five star tables from the six entities (keyed by entity name)."""
    return {
        "dim_customer": build_customer_dim(entities["customers"]),
        "dim_product": build_product_dim(entities["products"]),
        "dim_location": build_location_dim(entities["shipping"]),
        "dim_order_profile": build_order_profile_dim(entities["orders"], entities["shipping"]),
        "fact_orders": build_order_fact(
            entities["order_details"], entities["shipping"], entities["orders"], entities["returned"]
        ),
    }


def register_star(star: dict[str, DataFrame]) -> None:
    """Register the star tables as temporary views for Spark SQL."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)


# Sales by destination country and order priority, answered from the star.
STAR_SALES_SUMMARY_SPARK_SQL = """
SELECT l.country, p.order_priority,
       count(*) AS order_lines,
       sum(CASE WHEN f.returned = 1 THEN 1 ELSE 0 END) AS returned_lines,
       CAST(sum(CAST(f.sales AS DECIMAL(28,10))) AS DOUBLE) AS sales,
       CAST(sum(CAST(f.profit AS DECIMAL(28,10))) AS DOUBLE) AS profit
FROM fact_orders f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_order_profile p ON f.profile_key = p.profile_key
GROUP BY l.country, p.order_priority
"""
