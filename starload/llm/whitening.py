"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are put on a whole-number grid, so that vectors that are equal there can be
grouped and counted. The covariance is fitted to the distinct vectors, each with
its number of rows or with one as weight, and each distinct vector is whitened
once. A join gives every row the result of its vector. Sums on the grid are exact.

Only matrices of the vectors' width, squared, reach the driver. A vector that very
many rows share is joined by broadcast, so these rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import free_name, table
from starload.session import stored

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16
# A vector counts as frequent from this share of all rows, so there are at most so many.
FREQUENT = 1000


def on_grid(vector: Column, grid: int = GRID, offset: int = OFFSET) -> Column:
    """A vector's entries as whole numbers: ``floor(grid * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(F.lit(grid) * c.cast("double")).cast("long") + F.lit(offset))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite)), F.lit(False))


@dataclass
class Whitening:
    """What was fitted: the weights' sum ``n``, ``sums`` per dimension, and the components in columns of ``axes``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def differences(self, vectors: np.ndarray) -> np.ndarray:
        """Exactly ``n * x - sums`` for every vector x, as Python's whole numbers if 64 bits might not do."""
        largest = max(int(np.abs(vectors).max(initial=0)) * self.n, max(map(abs, self.sums)))
        kind = np.int64 if largest < 2**61 else object
        return vectors.astype(kind) * self.n - np.array(self.sums, kind)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _squares(differences: np.ndarray) -> np.ndarray:
    """The exact sum of squares of every row."""
    largest = int(np.abs(differences).max(initial=0))
    if largest**2 * max(differences.shape[1], 1) >= 2**63:
        differences = differences.astype(object)
    return (differences * differences).sum(axis=1)


def second_moments(vectors: DataFrame, centred, width: int, n: int) -> np.ndarray:
    """The weighted mean of the outer products of ``centred(batch)`` over all rows.

    Every task multiplies its rows with one another and passes on one matrix; Spark adds these up.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                z = centred(batch)
                total += (z * batch.column("weight").to_numpy()[:, None]).T @ z
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    products = vectors.mapInArrow(multiply, "products array<double>").select(F.posexplode("products").alias("at", "product"))
    rows = products.groupBy("at").agg(F.sum("product").alias("product")).collect()
    out = np.zeros(width * width)
    for at, product in rows:
        out[at] = product
    return out.reshape(width, width) / n


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to distinct vectors ``x`` of equal width with ``weight``; None if there are none."""
    entries = vectors.select(F.posexplode("x").alias("at", "entry"), "weight")
    sums = entries.groupBy("at").agg(F.sum(F.col("entry") * F.col("weight")), F.sum("weight")).orderBy("at").collect()
    if not sums:
        return None
    width, n = len(sums), sums[0][2]
    model = Whitening(n, [r[1] for r in sums], np.zeros((width, 0)), np.zeros(0), np.zeros(0))

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return model.differences(_matrix(batch.column("x"))).astype(np.float64) / n

    covariance = second_moments(vectors, centred, width, n)
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, axes = variances[::-1], axes[:, ::-1]
    # A direction in which the vectors don't differ has no scale to divide by.
    varied = variances > width * np.finfo(float).eps * max(variances[0], 0)
    chosen = np.flatnonzero(varied)[:components]
    model.axes, model.variances = axes[:, chosen], variances[chosen]
    model.explained = variances[chosen] / np.trace(covariance)
    return model


def whiten_distinct(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``deviation`` and the array ``whitened`` to distinct vectors ``x``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                differences = model.differences(_matrix(batch.column("x")))
                whitened = differences.astype(np.float64) / model.n @ model.axes / np.sqrt(model.variances)
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * whitened.shape[1]
                lists = pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))
                deviation = pa.array(map(Decimal, _squares(differences).tolist()), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, deviation, lists], [*batch.schema.names, "deviation", "whitened"]
                )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(apply, f"{fields}, deviation decimal(38,0), whitened array<double>")


def whiten(
    rows: DataFrame,
    vector: str = "embedding",
    into: str = "whitening",
    weigh_by_rows: bool = False,
    components: int = COMPONENTS,
) -> tuple[DataFrame, Whitening | None]:
    """Add the struct ``into`` to every row: ``whitened`` (one value per component) and ``deviation``.

    ``deviation`` is the exact sum of ``(n * x - sums)**2`` over the dimensions.
    Rows without a vector or with a null or non-finite entry are left out, as are
    those of another width than most distinct vectors have. Each distinct vector
    counts once in the fit, or once per row with ``weigh_by_rows``. Components without any variance are not returned, so
    equal vectors alone give an empty array. Without usable rows there is no model.
    """
    spark = rows.sparkSession
    x = free_name(rows, "x")
    usable = rows.where(is_finite(F.col(f"`{vector}`"))).withColumn(x, on_grid(F.col(f"`{vector}`")))
    usable = usable.select(*(F.col(f"`{c}`") for c in usable.columns if c.lower() != into.lower()))
    weight = F.count("*") if weigh_by_rows else F.lit(1).cast("long")
    distinct = usable.groupBy(F.col(x).alias("x")).agg(F.count("*").alias("n_rows"), weight.alias("weight"))
    distinct = stored(distinct.where(F.size("x") > 0), "vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"), F.sum("n_rows").alias("n_rows"))
    width = widths.orderBy(F.desc("n"), F.desc("width")).first()
    if width is None:
        result = "struct<whitened: array<double>, deviation: decimal(38,0)>"
        return usable.where("false").drop(x).withColumn(into, F.lit(None).cast(result)), None
    distinct = distinct.where(F.size("x") == width.width)
    model = fit(distinct, components)
    whitened = stored(whiten_distinct(distinct, model), "whitened")
    covariance = second_moments(whitened, lambda batch: _matrix(batch.column("whitened")), model.axes.shape[1], model.n)
    model.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))

    results = whitened.select(F.col("x").alias(x), "n_rows", F.struct("whitened", "deviation").alias(into))
    is_frequent = F.col("n_rows") * FREQUENT >= width.n_rows
    frequent, rare = results.where(is_frequent).drop("n_rows"), results.where(~is_frequent).drop("n_rows")
    others = usable.join(F.broadcast(frequent.select(x)), x, "left_anti")
    joined = usable.join(F.broadcast(frequent), x).unionByName(others.join(rare, x))
    return joined.drop(x), model


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding, one row each, with the share of the variance that each explains."""
    rows, model = whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    explained = [] if model is None else model.explained.tolist()
    return rows.select("vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(0 if model is None else model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(0.0 if model is None else model.identity_error).alias("identity_error"),
    )
