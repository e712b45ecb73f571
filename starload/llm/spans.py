"""Cutting byte ranges out of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.frames import free_name
from starload.llm.tokens import Texts, blocks

REMOVED = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept_sha256", T.StringType()),
    ]
)


def text_key(text: str) -> Column:
    """128 bits that stand for a text; null and empty texts have the same."""
    text = F.coalesce(F.col(text), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def row_key(key: str, text: str) -> Column:
    """128 bits that stand for a row's key and text."""
    key, text = F.col(f"`{key}`"), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return F.struct(F.xxhash64(key, text).alias("a"), F.xxhash64(F.lit(1), key, text).alias("b"))


def without_spans(texts: Texts, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Remaining bytes and their offsets, with removed bytes and maximal removed runs of every text.

    ``column`` has a list of (start, end) per text, which may overlap; null is an empty list.
    """
    counts = np.asarray(column.value_lengths().fill_null(0))
    ranges = column.flatten()
    base = np.repeat(texts.offsets[:-1], counts)
    n = len(texts.data)
    change = np.bincount(base + np.asarray(ranges.field(0)), minlength=n + 1).astype(np.int64)
    change -= np.bincount(base + np.asarray(ranges.field(1)), minlength=n + 1)
    gone = np.cumsum(change[:n]) > 0
    total = np.concatenate([[0], np.cumsum(gone)])[texts.offsets]
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[heads] = gone[heads]
    runs = np.concatenate([[0], np.cumsum(begins)])[texts.offsets]
    return texts.data[~gone], texts.offsets - total, np.diff(total), np.diff(runs)


def cut_spans(docs: DataFrame, spans: DataFrame, key: str, text: str = "text", into: str = "cut") -> DataFrame:
    """Remove the byte ranges in ``spans`` from every text and add the struct ``REMOVED`` as ``into``.

    ``spans`` has the column ``doc``, like the column ``key`` of ``docs``, and an
    array ``ranges`` of (start, end) structs for each document that loses something.
    A column named ``into`` is replaced.
    """
    import hashlib

    ranges = free_name(docs, "ranges")
    spans = spans.select(F.col("doc").alias("_doc"), F.col("ranges").alias(ranges))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != key and c.lower() != into.lower()]
    joined = docs.join(spans, F.col(key) == F.col("_doc"), "left").select(*columns, ranges)
    schema = T.StructType([*joined.schema.fields[:-1], T.StructField(into, REMOVED)])
    names = schema.names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, text):
                data, offsets, removed, runs = without_spans(texts, part.column(ranges))
                kept = pa.StringArray.from_buffers(
                    len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
                )
                ends = offsets.tolist()
                digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:], strict=False)]
                fields = [kept, *(pa.array(x.astype(np.int64)) for x in (np.diff(texts.offsets), removed, runs)), pa.array(digests)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.StructArray.from_arrays(fields, REMOVED.names)], names
                )

    return joined.mapInArrow(cut, schema)
