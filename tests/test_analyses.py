"""Queries without a fixed answer, checked against exact versions, brute force or quality bounds."""

import math
import os
from collections import Counter
from itertools import combinations

import pandas as pd

from starload.operators.components import connected_components
from starload.plans import approx, baskets, models


def test_distinct_customer_estimates_within_five_percent(spark, sf, duck):
    got = {(r[0], str(r[1])): r[2] for r in approx.approx_distinct_customers(spark, sf).collect()}
    exact = duck.execute(
        "SELECT market, CAST(date_trunc('month', order_date) AS DATE) AS m, count(DISTINCT customer_id) "
        "FROM order_headers WHERE customer_id IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for market, month, n in exact:
        assert abs(got[(market, str(month))] - n) <= 0.05 * n


def test_sales_quantiles_within_rank_tolerance(spark, sf, duck):
    got = {r["category"]: r for r in approx.approx_sales_quantiles(spark, sf).collect()}
    lines = duck.execute(
        "WITH p AS (SELECT product_id, min(category) c FROM products WHERE product_id IS NOT NULL GROUP BY 1) "
        "SELECT p.c, d.sales FROM (SELECT DISTINCT * FROM order_details) d LEFT JOIN p USING (product_id)"
    ).df()
    for cat, grp in lines.groupby(lines["c"].fillna("<null>")):
        values = sorted(grp["sales"])
        n = len(values)
        row = got[None if cat == "<null>" else cat]
        assert row["lines"] == n
        for q, v in [(0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, sf, duck):
    got = {r[0]: r[1] for r in approx.heavy_hitter_products(spark, sf).collect()}
    counts = dict(duck.execute("SELECT product_id, count(*) FROM order_details WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    assert "PR-SRV-00000001" in got
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert p not in got


def test_stratified_sample_is_reproducible_and_within_bounds(spark, sf, duck):
    a = approx.stratified_line_sample(spark, sf)
    assert sorted(a.collect(), key=str) == sorted(approx.stratified_line_sample(spark, sf).collect(), key=str)
    kept = Counter(r["market"] for r in a.collect())
    pop = duck.execute(
        "SELECT h.market, count(*) FROM (SELECT DISTINCT * FROM order_details) d "
        "JOIN (SELECT DISTINCT * FROM order_headers) h USING (order_id) GROUP BY 1"
    ).fetchall()
    for market, n in pop:
        assert abs(kept.get(market, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def _baskets(spark, sf):
    items = baskets.basket_items(
        spark.read.parquet(f"{sf}/order_details.parquet"), spark.read.parquet(f"{sf}/order_headers.parquet")
    ).collect()
    out = {}
    for o, p in items:
        out.setdefault(o, set()).add(p)
    return list(out.values())


def test_frequent_itemsets_against_brute_force(spark, sf):
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(spark, sf).collect()}
    bs = _baskets(spark, sf)
    min_count = math.ceil(0.001 * len(bs))
    counts = Counter()
    for b in bs:
        for k in (1, 2, 3):
            for c in combinations(sorted(b), k):
                counts[c] += 1
    expected = {c: n for c, n in counts.items() if n >= min_count}
    assert {k: v for k, v in got.items() if len(k) <= 3} == expected
    for items, n in got.items():
        for sub in combinations(items, len(items) - 1):
            if sub:
                assert got[sub] >= n


def test_components_against_union_find(spark, sf):
    pairs = [(r[0], r[1]) for r in baskets.product_pair_counts(spark, sf).select("product_a", "product_b").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), []).append(v)
    got = {r["product_id"]: (r["component"], r["size"]) for r in baskets.co_purchase_components(spark, sf).collect()}
    assert len(got) == len(parent)
    for root, vs in members.items():
        for v in vs:
            assert got[v] == (min(vs), len(vs))


def test_components_on_a_small_graph(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("d", "c")], "src string, dst string")
    labels = {r["vertex"]: r["label"] for r in connected_components(edges).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def _auc(labels, scores):
    r = pd.Series(scores).rank().values
    y = pd.Series(labels).values
    n1 = y.sum()
    n0 = len(y) - n1
    return (r[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_return_prediction_auc_at_scale(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    p = models.return_prediction(spark, sf).toPandas()
    assert p["return_probability"].between(0, 1).all()
    assert p["order_id"].is_unique
    assert _auc(p["label"], p["return_probability"]) >= 0.60


def test_sales_forecast_error_at_scale(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.1")
    f = models.sales_forecast(spark, sf).toPandas()
    assert len(f) == 6
    assert ((f["forecast"] - f["actual"]).abs() / f["actual"]).mean() <= 0.15


def test_kmeans_gives_five_segments(spark, sf):
    seg = models.customer_kmeans_segments(spark, sf).toPandas()
    assert seg["customer_id"].is_unique and seg["segment"].nunique() == 5


def test_recommendations_exclude_bought_products(spark, sf, duck):
    rec = models.product_recommendations(spark, sf).toPandas()
    assert rec.groupby("customer_id").size().max() <= 5
    bought = set(
        duck.execute(
            "SELECT DISTINCT h.customer_id, d.product_id FROM order_details d JOIN order_headers h USING (order_id)"
        ).fetchall()
    )
    assert not any((c, p) in bought for c, p in zip(rec["customer_id"], rec["product_id"]))


def test_schema_drift_report_against_python_json(spark, sf, duck):
    import json
    import re
    from collections import defaultdict

    from starload.plans.raw_files import schema_drift_report

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", dict: "object", list: "array"}[type(v)]

    runs = defaultdict(list)
    for path, body in duck.execute("SELECT path, body FROM landing_files").fetchall():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("data"), list):
            continue
        ent, y, m, d, name = re.search(r"raw_data/([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)/([^/]+)$", path).groups()
        runs[(ent, f"{y}-{m}-{d}", name[len(ent) + 1 : len(ent) + 7])].extend(doc["data"])
    expected = Counter()
    for key, recs in runs.items():
        fields = {k for r in recs for k in r}
        for r in recs:
            for f in fields:
                expected[key + (f, kind(r[f]) if f in r else "absent")] += 1
    got = Counter(
        {
            (r["entity"], str(r["snapshot_day"]), r["snapshot_time"], r["field"], r["kind"]): r["records"]
            for r in schema_drift_report(spark, sf).collect()
        }
    )
    assert got == expected
