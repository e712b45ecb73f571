"""Plan properties of the builders: no Cartesian product, no row-at-a-time Python, pushed scans."""

import pytest

from starload.plans import approx, models, quality, retail, sales, star
from starload.sources.operational import source_entities


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, sf):
    e = source_entities(spark, sf)
    s = retail.build_star(e)
    return {
        **s,
        "order_lines": retail.join_order_lines(e["order_details"], e["shipping"], e["orders"]),
        "sales_by_month_market": sales.sales_by_month_market(spark, sf),
        "customer_rfm_segments": sales.customer_rfm_segments(spark, sf),
        "load_audit": quality.load_audit(spark, sf),
        "star_sales_summary": star.star_sales_summary(spark, sf),
        "heavy_hitter_products": approx.heavy_hitter_products(spark, sf),
        "basket_size_distribution": sales.basket_size_distribution(spark, sf),
        "sales_forecast": models.sales_forecast(spark, sf),
    }


@pytest.mark.parametrize(
    "name",
    ["dim_customer", "dim_product", "dim_location", "dim_order_profile", "fact_orders", "order_lines",
     "sales_by_month_market", "customer_rfm_segments", "load_audit", "star_sales_summary",
     "heavy_hitter_products", "basket_size_distribution", "sales_forecast"],
)
def test_no_cartesian_product_or_python_udf(built, name):
    plan = _plan(built[name])
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan


def test_projection_is_pruned_at_the_scan(spark, sf):
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{sf}/order_details.parquet").where(F.col("discount") > 0.5).select("row_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(discount), GreaterThan(discount,0.5)]" in plan
    assert "ReadSchema: struct<row_id:bigint,discount:double>" in plan


def test_fact_computes_keys_without_joining_dimensions(built):
    plan = _plan(built["fact_orders"])
    assert plan.count("Join") == 3  # lines x shipments, x headers, and the returns lookup
