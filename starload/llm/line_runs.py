"""Removing runs of lines that an earlier document, or an earlier part of the same one, has already.

A document is a sequence of line ids. Prefix doubling names the runs of 1, 2, 4,
8, ... lines that begin at every line: the name of a run is a hash of the names
of its halves, so it is the same wherever the run occurs and no ranks have to be
exchanged between the rounds. Two overlapping runs of such a length name a run
of any length. Suffixes that share a name are an interval of the suffix array
over all documents with that common prefix; its first member is kept, and the
lines that the later ones cover are deleted.

Only the shortest runs with enough words are compared, those from every line
onwards and up to every line. Together they cover every longer repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import free_name, table
from starload.llm.spans import cut_spans, text_key
from starload.llm.tokens import SPACED, Texts, blocks, find_words, mix
from starload.session import stored

MIN_RUN_WORDS = 10

# Lines are what new-line characters separate; byte 255 is in no UTF-8 text and stands in for NUL.
LINES = np.arange(256, dtype=np.uint8)
LINES[[0, 10]] = 255, 0

_ODD = np.uint64(0xBF58476D1CE4E5B9)


def repeated_run_names(texts: Texts, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, text number and byte range of the shortest runs of lines with at least ``min_words`` words."""
    lines = find_words(texts, LINES)
    n = len(lines.hashes)
    words_before = np.searchsorted(find_words(texts, SPACED).start, np.append(lines.start, len(texts.data)))
    bounds = np.concatenate([[0], np.cumsum(lines.counts(len(texts)))])
    from_line = np.arange(n)
    to_end = np.searchsorted(words_before, words_before[:-1] + min_words, "left")
    to_line = np.arange(1, n + 1)
    from_start = np.searchsorted(words_before, words_before[1:] - min_words, "right") - 1
    # Lines without words before a run's first word don't belong to it.
    fits = to_end <= bounds[lines.text + 1]
    fits_back = from_start >= bounds[lines.text]
    runs = np.unique(
        np.concatenate(
            [np.stack([from_line, to_end], 1)[fits], np.stack([from_start, to_line], 1)[fits_back]]
        ).reshape(-1, 2),
        axis=0,
    )
    first, end = runs[:, 0], runs[:, 1]
    length = end - first
    names = np.zeros(len(runs), np.uint64)
    level, width = lines.hashes, 1
    while len(runs) and width <= length.max():
        chosen = (length >= width) & (length < 2 * width)
        tail = level[end[chosen] - width]
        names[chosen] = mix(level[first[chosen]] * _ODD + tail + length[chosen].astype(np.uint64))
        if len(level) <= width:
            break
        level, width = mix(level[:-width] * _ODD + level[width:]), 2 * width
    return names, lines.text[first], lines.start[first], lines.end[end - 1]


def repeated_lines(docs: DataFrame, key: str, text: str, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``doc`` (the value of ``key``) and ``ranges``, the bytes of lines in later copies of a repeated run.

    Copies are ordered by ``key``, then by place in the text. Each range includes the line break after it.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                names, doc, start, end = repeated_run_names(texts, min_words)
                size = np.diff(texts.offsets)
                start, end = start - texts.offsets[doc], end - texts.offsets[doc]
                end = np.minimum(end + 1, size[doc])
                columns = [names.view(np.int64), start, end]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(doc)), *map(pa.array, columns)], ["doc", "name", "start", "stop"]
                )

    source = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    schema = source.select("doc", *(F.lit(0).cast("long").alias(c) for c in ("name", "start", "stop"))).schema
    found = stored(source.mapInArrow(runs, schema), "line-runs")
    copies = found.groupBy("name").agg(F.count("*").alias("n"), F.min(F.struct("doc", "start")).alias("first"))
    later = found.join(copies.where("n > 1"), "name").where(F.struct("doc", "start") > F.col("first"))
    return later.groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))


def cut_repeated_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "cut") -> DataFrame:
    """Add the struct ``into`` with each text as it is without later copies, and how much was removed.

    A run counts when it has at least ``MIN_RUN_WORDS`` words; blank lines are
    neither compared nor needed. Rows that agree in key and text are one
    document, so that repeated rows stay alike. Null texts count as empty.
    """
    place = free_name(docs, "place")
    docs = docs.withColumn(place, F.struct(F.col(f"`{key}`").alias("key"), text_key(text).alias("text")))
    return cut_spans(docs, repeated_lines(docs, place, text), place, text, into)


def documents_without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with shortened texts, less the documents of which no word is left."""
    into = free_name(docs, "cut")
    cut = cut_repeated_lines(docs, text, key, into)
    emptied = (F.col(into)["n_removed"] > 0) & ~F.col(into)["text"].rlike(r"[^\x20\x09-\x0D]")
    shortened = F.when(F.col(into)["n_removed"] > 0, F.col(into)["text"]).otherwise(F.col(f"`{text}`"))
    return cut.where(~emptied).select(*(shortened.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    cut = cut_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.text", "cut.n_bytes", "cut.n_removed", "cut.n_spans")
