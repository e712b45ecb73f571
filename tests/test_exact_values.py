"""Values and sizes at which a sum, a key, a rank or an envelope could lose something."""

import math
import random
import statistics

import pytest

from starload.functions.money import exact_sum
from starload.operators.components import connected_components
from starload.plans import models, snapshots
from starload.sources.landing import envelope_records, typed_columns


def test_money_sums_of_very_large_and_small_values(spark):
    df = spark.createDataFrame([(1e12,), (1e12,), *[(1e-7,)] * 10], "v double")
    assert df.where("v > 1").agg(exact_sum("v")).first()[0] == 2e12
    assert df.where("v < 1").agg(exact_sum("v")).first()[0] == 1e-6


def test_components_of_a_long_chain(spark):
    chain = list(range(150))
    random.Random(1).shuffle(chain)
    edges = spark.createDataFrame([*zip(chain, chain[1:], strict=False), (200, 201), (None, 5)], "src long, dst long")
    labels = {r.vertex: r.label for r in connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(range(150), 0), 200: 200, 201: 200}


@pytest.mark.parametrize("value, fails", [("2", False), ("2.0", False), ('"2"', False), ("2.7", True), ('"2.7"', True), ('"x"', True)])
def test_whole_numbers_are_never_cut(spark, value, fails):
    bodies = spark.createDataFrame([(f'{{"data": [{{"N": {value}}}]}}',)], "body string")
    schema = spark.createDataFrame([], "n long").schema
    read = typed_columns(envelope_records(bodies), schema)
    if fails:
        with pytest.raises(Exception):
            read.collect()
    else:
        assert read.collect()[0].n == 2


def test_members_found_only_in_the_landing_area_keep_their_attributes(spark):
    schema = "city string, state string, country string, region string"
    source = spark.createDataFrame([("a", None, "x", "r"), ("b", "s", "x", "r")], schema)
    landed = spark.createDataFrame([("a", None, "x", "r"), ("c", None, "y", "r")], schema)
    rows = snapshots.surrogate_key_df(source, landed).collect()
    assert {(r.city, r.state, r.country, r.in_source, r.in_landing) for r in rows} == {
        ("a", None, "x", True, True),
        ("b", "s", "x", True, False),
        ("c", None, "y", False, True),
    }
    assert len({r.location_key for r in rows}) == 3


def test_every_customer_gets_five_new_products(spark):
    draw = random.Random(2)
    orders = [(f"O{i}", f"C{i % 40}") for i in range(120)]
    lines = [(o, "P0" if draw.random() < 0.4 else f"P{draw.randrange(30)}") for o, _ in orders for _ in range(draw.randint(1, 4))]
    lines += [("alone", "P29")] + [("all", f"P{i}") for i in range(28)]
    orders += [("alone", "single"), ("all", "glutton")]
    details = spark.createDataFrame(lines, "order_id string, product_id string")
    got = models.product_recommendations_df(details, spark.createDataFrame(orders, "order_id string, customer_id string")).collect()
    owner, owned = dict(orders), {}
    for o, p in lines:
        owned.setdefault(owner[o], set()).add(p)
    every = {p for _, p in lines}
    for customer, have in owned.items():
        own = sorted((r.rank, r.product_id) for r in got if r.customer_id == customer)
        assert [k for k, _ in own] == list(range(1, min(5, len(every - have)) + 1))
        assert not {p for _, p in own} & have and len({p for _, p in own}) == len(own)


def test_recommendations_rank_the_whole_category(spark):
    draw = random.Random(4)
    kinds = {f"P{i:02}": "ab"[i % 2] for i in range(80)}
    owned = {f"C{c}": set(draw.sample(sorted(kinds), draw.randint(1, 60))) for c in range(30)}
    owned["C30"] = {p for p in kinds if kinds[p] == "a"} - {"P00", "P02"}
    details = spark.createDataFrame([(c, p) for c, own in owned.items() for p in sorted(own)], "order_id string, product_id string")
    headers = spark.createDataFrame([(c, c) for c in owned], "order_id string, customer_id string")
    products = spark.createDataFrame([(p, k, None, None) for p, k in kinds.items()], "product_id string, category string, sub_category string, product_name string")
    got = models.product_recommendations_df(details, headers, products).collect()
    buyers = {p: n for p in kinds if (n := sum(p in own for own in owned.values()))}
    for customer, own in owned.items():
        main = max("ab", key=lambda k: (sum(kinds[p] == k for p in own), k))
        best = sorted(buyers.keys() - own, key=lambda p: (kinds[p] != main, -buyers[p], p))[:5]
        assert [(r.product_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.customer_id == customer] == [(p, buyers[p]) for p in best]
