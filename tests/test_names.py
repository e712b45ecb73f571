import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.functions.names import normalize_name
from starload.operators.cleaning import ColumnNameError, normalize_columns, normalized_names


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("Order ID", "order_id"),
        ("Sub-Category", "sub_category"),
        ("__Ship.Cost ($)", "ship_cost"),
        ("a__b", "a_b"),
        ("OrderID", "orderid"),
        ("Région", "r_gion"),
        ("2024 Sales", "2024_sales"),
    ],
)
def test_rule_examples(raw, clean):
    assert normalize_name(raw) == clean


def test_empty_name_is_refused():
    with pytest.raises(ColumnNameError, match="empty"):
        normalized_names(["ok", "%"], "t")


def test_colliding_names_are_refused():
    with pytest.raises(ColumnNameError, match="both normalise"):
        normalized_names(["A B", "a-b"], "t")


@given(st.text(max_size=30))
def test_rule_is_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once


def test_dotted_names_rename_positionally(spark):
    df = spark.createDataFrame([(1, 2)], "`Ship.Cost` int, `Order ID` int")
    assert normalize_columns(df).columns == ["ship_cost", "order_id"]


def test_spark_expression_matches_python_rule(spark):
    from pyspark.sql import functions as F

    from starload.functions.names import normalized_name_expr

    names = ["Order ID", "Sub-Category", "__Ship.Cost ($)", "Région", "2024 Sales", "a__b"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalized_name_expr(F.col("n"))).collect()]
    assert got == [normalize_name(n) for n in names]
