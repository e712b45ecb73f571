"""A quality classifier that reads the bytes of whole documents.

A small convolutional network in numpy. Every byte has a learned embedding;
learned filters look at chunks of 16 bytes that begin every 4 bytes, so that
they overlap and cover the whole text. Each filter keeps its strongest response
in the document, and these maxima are combined into one probability. Memory
depends on the block of texts at hand, not on the corpus.

The network is trained on the driver on a bounded sample of labelled texts
(``SAMPLE_DOCS`` texts of at most ``SAMPLE_TEXT_BYTES``); every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.frames import table
from starload.llm.tokens import Texts, blocks, read_texts

STEP = 4
STEPS_PER_CHUNK = 4
EMBEDDING = 6
FILTERS = 16
SAMPLE_DOCS = 3000
SAMPLE_TEXT_BYTES = 32_768
TRAINING_STEPS = 600
BATCH_DOCS = 50
THRESHOLD = 0.7


@dataclass
class Padded:
    """Texts laid out in steps of ``STEP`` bytes, each followed by enough zeros for its last chunk."""

    data: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Padded:
        sizes = np.diff(texts.offsets)
        steps = -(-sizes // STEP) + STEPS_PER_CHUNK - 1
        first = np.concatenate([[0], np.cumsum(steps)])
        data = np.zeros(first[-1] * STEP, np.uint8)
        for start, size, at in zip(texts.offsets.tolist(), sizes.tolist(), (first * STEP).tolist(), strict=False):
            data[at : at + size] = texts.data[start : start + size]
        return cls(data, first)


class ByteNetwork:
    """Embedding, filters (by step within the chunk), their biases, and the output weights."""

    def __init__(self, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.weights = {
            "embedding": draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            "filters": draw.normal(0, 0.15, (STEP * EMBEDDING, STEPS_PER_CHUNK, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "output": draw.normal(0, 0.3, FILTERS + 1).astype(np.float32),
        }

    def responses(self, texts: Padded) -> np.ndarray:
        """Every filter's response to every chunk; 0 where a chunk would reach into the next text."""
        w = self.weights
        steps = w["embedding"][texts.data].reshape(-1, STEP * EMBEDDING)
        parts = (steps @ w["filters"].reshape(STEP * EMBEDDING, -1)).reshape(-1, STEPS_PER_CHUNK, FILTERS)
        out = np.zeros((len(steps), FILTERS), np.float32)
        n = len(steps) - STEPS_PER_CHUNK + 1
        if n > 0:
            out[:n] = w["bias"]
            for k in range(STEPS_PER_CHUNK):
                out[:n] += parts[k : k + n, k]
        np.maximum(out, 0, out=out)
        for k in range(1, STEPS_PER_CHUNK):
            out[texts.first[1:] - k] = 0
        return out

    def combine(self, strongest: np.ndarray) -> np.ndarray:
        output = self.weights["output"]
        return 1 / (1 + np.exp(-(np.log1p(strongest) @ output[:-1] + output[-1]).astype(np.float64)))

    def score(self, texts: Texts) -> np.ndarray:
        """The probability of label 1 for every text."""
        padded = Padded.of(texts)
        return self.combine(np.maximum.reduceat(self.responses(padded), padded.first[:-1]))

    def gradients(self, texts: Padded, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; only each filter's strongest chunk in a text takes part."""
        w, n = self.weights, len(labels)
        responses = self.responses(texts)
        ends = texts.first.tolist()
        best = np.stack([responses[a:b].argmax(0) + a for a, b in zip(ends, ends[1:], strict=False)])
        strongest = responses[best, np.arange(FILTERS)]
        error = ((self.combine(strongest) - labels) / n).astype(np.float32)
        pooled = np.log1p(strongest)
        back = error[:, None] * w["output"][:-1] / (1 + strongest) * (strongest > 0)
        places = np.minimum(best[..., None] * STEP + np.arange(STEP * STEPS_PER_CHUNK), len(texts.data) - 1)
        chunk_bytes = texts.data[places]
        seen = w["embedding"][chunk_bytes]
        filters = np.einsum("df,dfpe->pef", back, seen).reshape(STEPS_PER_CHUNK, STEP * EMBEDDING, FILTERS)
        by_place = w["filters"].transpose(1, 0, 2).reshape(STEP * STEPS_PER_CHUNK, EMBEDDING, FILTERS)
        embedding = np.zeros_like(w["embedding"])
        np.add.at(embedding, chunk_bytes, np.einsum("df,pef->dfpe", back, by_place))
        return {
            "embedding": embedding,
            "filters": filters.transpose(1, 0, 2),
            "bias": back.sum(0),
            "output": np.append(error @ pooled, error.sum()),
        }

    def fit(self, texts: Texts, labels: np.ndarray, steps: int = TRAINING_STEPS, rate: float = 0.01, seed: int = 2) -> None:
        """Adam over shuffled batches, with a falling learning rate."""
        draw, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        per_round = -(-len(labels) // BATCH_DOCS)
        total = -(-steps // per_round) * per_round
        while step < total:
            order = draw.permutation(len(labels))
            for rows in np.array_split(order, -(-len(order) // BATCH_DOCS)):
                step += 1
                pieces = [texts.data[texts.offsets[r] : texts.offsets[r + 1]] for r in rows]
                some = Texts(np.concatenate(pieces), np.concatenate([[0], np.cumsum([len(p) for p in pieces])]))
                for k, g in self.gradients(Padded.of(some), labels[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    size = rate * (1 - step / (total + 1)) * (mean[k] / (1 - 0.9**step))
                    self.weights[k] -= (size / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label") -> ByteNetwork:
    """Fit a network on the texts of the first ``SAMPLE_DOCS`` labelled keys in the order of their hash.

    Of these, empty texts, texts longer than ``SAMPLE_TEXT_BYTES`` and null
    labels are left out. Without any rows the network is untrained.
    """
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where("label is not null")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("key"), "label").limit(SAMPLE_DOCS))
    texts = docs.where(F.octet_length(text).between(1, SAMPLE_TEXT_BYTES)).select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = texts.join(chosen, "key").toArrow().combine_chunks().sort_by([("key", "ascending"), ("text", "ascending")])
    network = ByteNetwork()
    if sample.num_rows:
        sample = sample.combine_chunks()
        network.fit(read_texts(sample.column("text").chunk(0)), sample.column("label").to_numpy())
    return network


def score(docs: DataFrame, network: ByteNetwork, text: str = "text", into: str = "score") -> DataFrame:
    """Replace the column ``text`` by ``into``, the probability of label 1; null counts as empty."""
    others = [c for c in docs.columns if c not in (text, into)]
    docs = docs.select(*(F.col(f"`{c}`") for c in others), text)
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField(into, T.DoubleType())])
    names = schema.names
    network = docs.sparkSession.sparkContext.broadcast(network)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(network.value.score(texts))], names)

    return docs.mapInArrow(apply, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    network = train(docs, labels)
    return score(docs, network).select(
        "doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
