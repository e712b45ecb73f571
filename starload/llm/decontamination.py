"""Finding benchmark passages in training documents with suffix arrays.

Every block of documents is a shard with a suffix array of its own: the places
where a benchmark window could begin, sorted by the words that follow. All
benchmark suffixes are binary-searched in it, and neighbouring hits are joined
into the longest verbatim matches with their locations. Documents are never
shuffled, and no shard depends on another.

The benchmark is sent to all tasks in blocks of bounded size; a larger
benchmark means more passes over the documents, not larger tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.frames import free_name, table
from starload.llm.tokens import ALPHANUMERIC, blocks, find_words, read_texts

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 16_000_000
SHARD_BYTES = 8_000_000

MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_word", T.LongType()),
        T.StructField("doc_word", T.LongType()),
        T.StructField("n_words", T.LongType()),
    ]
)


class TestSuffixes:
    """Windows of benchmark items, ready to be searched in suffix arrays.

    A window is ``width`` consecutive words of an item, or the whole item if it
    has fewer. Words are numbered from 1 in the order of their hashes.
    """

    def __init__(self, items: pa.Table, width: int):
        items = items.combine_chunks()
        texts = read_texts(_one_chunk(items.column("text")))
        words = find_words(texts, ALPHANUMERIC)
        self.width = width
        self.ids = np.array(["" if i is None else i for i in items.column("item_id").to_pylist()], object)
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        counts = words.counts(len(texts))
        first_word = np.concatenate([[0], np.cumsum(counts)])
        lengths = np.minimum(counts, width)
        n_windows = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(texts)), n_windows)
        self.offset = np.arange(n_windows.sum()) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        self.length = lengths[self.item]
        numbers = numbers.astype(np.int64) + 1
        self.low = _keys(numbers, first_word[self.item] + self.offset, self.length, width, 0)
        self.high = _keys(numbers, first_word[self.item] + self.offset, self.length, width, 2**32 - 1)
        self.shortest = int(self.length.min(initial=width))


def _one_chunk(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _keys(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, beyond: int) -> np.ndarray:
    """The next ``width`` words from each start as byte strings in word order, padded after ``lengths`` words."""
    out = np.full((len(starts), width), beyond, ">u4")
    for k in range(width):
        there = lengths > k
        out[there, k] = numbers[starts[there] + k]
    return out.view(f"S{4 * width}").ravel()


def _search(shard, tests: TestSuffixes) -> tuple[np.ndarray, pa.Array]:
    """Words per text and its longest matches, as a list of ``MATCH`` per text."""
    n_texts = len(shard)
    words = find_words(shard, ALPHANUMERIC)
    n_words = words.counts(n_texts)
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    found = np.zeros((0, 5), np.int64)
    if len(words.hashes) and len(tests.low):
        place = np.minimum(np.searchsorted(tests.vocabulary, words.hashes), len(tests.vocabulary) - 1)
        known = tests.vocabulary[place] == words.hashes
        # A window can only begin where enough benchmark words follow in the same text.
        stops = np.where(known, len(known), np.arange(len(known)))
        stops = np.minimum(np.minimum.accumulate(stops[::-1])[::-1], first_word[words.text + 1])
        run = stops - np.arange(len(known))
        suffixes = np.flatnonzero(run >= tests.shortest)
        keys = _keys(place + 1, suffixes, np.minimum(run[suffixes], tests.width), tests.width, 0)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
        times = high - low
        window = np.repeat(np.arange(len(low)), times)
        at = suffixes[np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)]
        doc = words.text[at]
        at = at - first_word[doc]
        item, offset, length = tests.item[window], tests.offset[window], tests.length[window]
        # Hits of following windows at following words are parts of one longer match.
        order = np.lexsort((at, at - offset, item, doc))
        hits = np.stack([doc, item, at, offset, length], 1)[order]
        step = np.diff(hits, axis=0)
        new = np.concatenate([[True], (step[:, 0] != 0) | (step[:, 1] != 0) | (step[:, 2] != 1) | (step[:, 3] != 1)])
        heads = np.flatnonzero(new[: len(hits)])
        found = hits[heads]
        found[:, 4] += np.diff(np.append(heads, len(hits))) - 1
    ends = np.searchsorted(found[:, 0], np.arange(n_texts + 1), "left").astype(np.int32)
    ids = pa.array(tests.ids[found[:, 1]] if len(found) else [], pa.string())
    fields = [ids, pa.array(found[:, 3]), pa.array(found[:, 2]), pa.array(found[:, 4])]
    return n_words, pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, [f.name for f in MATCH]))


def _searcher(tests, text: str, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard in blocks(batch, text, SHARD_BYTES):
                n_words, matches = _search(shard, tests.value)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n_words.astype(np.int64)), matches], names)

    return search


def _test_blocks(benchmark: DataFrame, item_id: str, text: str, width: int) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of about ``BENCHMARK_BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / BENCHMARK_BLOCK_BYTES))
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k) if n > 1 else items
        yield TestSuffixes(part.toArrow(), width)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WINDOW_WORDS,
    into: str = "overlap",
) -> DataFrame:
    """Add a struct column ``into`` with what every whole text shares with the benchmark.

    ``n_words``; ``matches``, the longest verbatim matches of at least one
    window (item, first word in item and document, number of words); ``n_hit``,
    document words inside matches; ``items``, the distinct ids of matching items
    in string order. Null and empty texts have no words and match nothing, items
    without words match nothing, items without an id share the empty one. Every
    row and all other columns are kept; a column named ``into`` is replaced.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()))
    columns, found = docs.columns, []
    for tests in _test_blocks(benchmark, item_id, item_text, width):
        n_words, matches = free_name(docs, "n_words"), free_name(docs, "matches")
        found.append((n_words, matches))
        schema = T.StructType([*docs.schema, T.StructField(n_words, T.LongType()), T.StructField(matches, T.ArrayType(MATCH))])
        tests = docs.sparkSession.sparkContext.broadcast(tests)
        docs = docs.mapInArrow(_searcher(tests, text, schema.names), schema)
    matches = F.array_sort(
        F.concat(*(F.col(m) for _, m in found)), lambda a, b: F.signum(a["doc_word"] - b["doc_word"]).cast("int")
    )
    docs = docs.select(*columns, F.col(found[0][0]).alias("_n_words"), matches.alias("_matches"))
    # Matches come in document order; each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "_matches",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, m: F.struct(
            (s["n"] + F.greatest(F.lit(0), m["doc_word"] + m["n_words"] - F.greatest(m["doc_word"], s["end"]))).alias("n"),
            F.greatest(s["end"], m["doc_word"] + m["n_words"]).alias("end"),
        ),
        lambda s: s["n"],
    )
    items = F.array_sort(F.array_distinct(F.transform("_matches", lambda m: m["item_id"])))
    overlap = F.struct(
        F.col("_n_words").alias("n_words"), F.col("_matches").alias("matches"), covered.alias("n_hit"), items.alias("items")
    )
    return docs.select(*columns, overlap.alias(into))


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with the columns of ``docs``."""
    overlap = free_name(docs, "overlap")
    found = find_matches(docs, benchmark, text, into=overlap)
    return found.where(F.col(overlap)["n_hit"] == 0).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found in it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_matches(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )
