"""Whitening against exact and plain numpy arithmetic on small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitening string"


def vectors(n=60, width=5, seed=3):
    mixed = np.random.default_rng(seed).normal(size=(n, width)) @ np.diag([3.0, 2, 1, 0.5, 0.2][:width])
    return mixed.astype(np.float32).tolist()


def on_grid(vector):
    return tuple(math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector)


def odd_rows():
    """Invented vectors: one shared by a third of the rows, and rows that can't be used."""
    rows = [(i, v) for i, v in enumerate(vectors())]
    rows += [(100 + i, rows[0][1]) for i in range(30)] + [(7, rows[7][1]), (None, rows[8][1])]
    unusable = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    return rows, [(900 + i, v) for i, v in enumerate(unusable)]


@pytest.mark.parametrize("weigh_by_rows", [False, True])
def test_rows_get_the_whitened_components_of_their_vector(spark, weigh_by_rows):
    good, unusable = odd_rows()
    table = spark.createDataFrame([(*r, "extra", "old") for r in good + unusable], SCHEMA).repartition(3)
    result, model = whitening.whiten(table, weigh_by_rows=weigh_by_rows, components=4)
    assert result.columns == ["vec_id", "embedding", "x", "whitening"]
    got = result.collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in good) and {r.x for r in got} == {"extra"}

    every = [on_grid(v) for _, v in good]
    fitted = np.array(every if weigh_by_rows else sorted(set(every)), np.int64)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - sums / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1][:4], axes[:, ::-1][:, :4]
    assert (model.n, model.sums) == (n, sums.tolist())
    assert np.allclose(model.explained, variances / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert model.identity_error < 1e-9
    signs = np.sign((axes * model.axes).sum(0))
    for r in got:
        x = np.array(on_grid(r.embedding))
        assert r.whitening.deviation == sum(int(d) ** 2 for d in n * x - sums)
        assert np.allclose(r.whitening.whitened, (x - sums / n) @ axes / np.sqrt(variances) * signs, atol=1e-8)


def test_large_entries_keep_exact_sums(spark):
    rows = [(1, [1e9, 0.5]), (2, [-1e9, 0.25]), (3, [3e8, 0.0])]
    model = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))[1]
    assert model.sums == [sum(math.floor(64 * v[k]) + 1_000_000 for _, v in rows) for k in range(2)]
    far = whitening.Whitening(3, [2**62, 5], np.eye(2), np.ones(2), np.ones(2))
    differences = far.differences(np.array([[2**61, 1]]))
    assert differences.tolist() == [[3 * 2**61 - 2**62, -2]]
    assert whitening._squares(differences).tolist() == [(3 * 2**61 - 2**62) ** 2 + 4]


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    result, model = whitening.whiten(same)
    assert [tuple(r.whitening) for r in result.collect()] == [([], 0)] * 5 and model.explained.tolist() == []
    result, model = whitening.whiten(same.where("false"))
    assert result.collect() == [] and model is None and result.columns == ["vec_id", "embedding", "whitening"]


def test_components_of_a_folder(spark, tmp_path):
    rows = [(i, v, "a") for i, v in enumerate(vectors())] + [(99, None, "a")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    got = whitening.embedding_components(spark, str(tmp_path))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert got.count() == 60 * 5 and {r.component for r in got.select("component").distinct().collect()} == {1, 2, 3, 4, 5}
    first = got.where("component = 1").agg(F.avg("whitened"), F.var_pop("whitened"), F.min("explained")).first()
    assert abs(first[0]) < 1e-9 and abs(first[1] - 1) < 1e-9 and first[2] > 0.5
