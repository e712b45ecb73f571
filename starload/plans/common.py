"""Shared inputs of the analyses over the order system's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The day the source tables were read; recency is measured from it.
SOURCE_AS_OF = "2026-12-30"


def lines_joined_to_headers(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Distinct order lines joined to distinct order headers on equal, non-null order_id.

    Header columns other than order_id are prefixed with nothing; the line's
    columns keep their names. An order with two distinct header rows yields
    each of its lines twice.
    """
    lines = order_details.distinct()
    heads = order_headers.distinct().where(F.col("order_id").isNotNull())
    return lines.join(heads, "order_id", "inner")


def lines_with_known_order(order_details: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Distinct order lines whose order_id equals some non-null header order_id (a semi-join)."""
    ids = order_headers.select("order_id").where(F.col("order_id").isNotNull())
    return order_details.distinct().join(ids, "order_id", "left_semi")


def product_attributes(products: DataFrame) -> DataFrame:
    """One row per non-null product_id with its least category, sub-category and name."""
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("category").alias("category"),
            F.min("sub_category").alias("sub_category"),
            F.min("product_name").alias("product_name"),
        )
    )


def month_start(col: str) -> F.Column:
    return F.trunc(F.col(col), "month")
