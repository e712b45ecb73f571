"""Removing long byte strings that occur more than once, within and across documents.

A byte goes when a string of 400 bytes that covers it also starts anywhere else.
Not all suffixes are sorted, only those at anchors: the anchor of a 400-byte
window is the place of its smallest hashed 32-byte string, so equal windows have
their anchors at the same place. Following windows mostly share one.

1. Every run of windows with one anchor is a row of hashes. Runs that occur twice
   as a whole are settled by counting, however many copies there are.
2. What is left lies where copies begin to differ. The text around those anchors
   is brought together by the anchor's 32 bytes and sorted in both directions:
   by multikey sorting to a shallow depth, then by blind tries for groups with
   longer common prefixes. Neighbours in the two orders have the longest common
   extensions, which tell exactly which windows occur again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import free_name, table
from starload.llm.spans import cut_spans, row_key
from starload.llm.tokens import Texts, blocks, hash_ranges
from starload.session import stored

STRING_BYTES = 400
ANCHOR_BYTES = 32
# How far beyond the anchor's bytes, and before it, a window can reach.
REACH = STRING_BYTES - ANCHOR_BYTES
SHALLOW_BYTES = 32
# No byte of UTF-8 text; stands for what lies beyond a document.
OUTSIDE = 255
GROUPED_ROWS = 20_000

_PLACE_BITS = np.uint64(31)


def anchor_runs(texts: Texts) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, anchor, first and last window start, and two hashes.

    The first hash is of the anchor's bytes, the second of all bytes of the run.
    """
    data, n = texts.data, len(texts.data) - ANCHOR_BYTES + 1
    starts = np.arange(max(0, len(data) - STRING_BYTES + 1))
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[: len(starts)]
    inside = starts + STRING_BYTES <= ends
    if not inside.any():
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    places = np.arange(n)
    hashes = hash_ranges(data, places, places + ANCHOR_BYTES)
    least = (hashes >> _PLACE_BITS) << _PLACE_BITS | places.astype(np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    anchor = (least & np.uint64((1 << 31) - 1)).astype(np.int64)
    starts, anchor = starts[inside], anchor[: len(inside)][inside]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(text) != 0)]))
    low, high, anchor, text = starts[new], starts[np.append(new[1:], len(starts)) - 1], anchor[new], text[new]
    whole = hash_ranges(data, low, high + STRING_BYTES) + (anchor - low).astype(np.uint64)
    base = texts.offsets[text]
    return text, anchor - base, low - base, high - base, hashes[anchor].view(np.int64), whole.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in blocks(batch, "text"):
            text, *columns = anchor_runs(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(text)), *map(pa.array, columns)],
                ["doc", "anchor", "low", "high", "bytes", "whole"],
            )


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text before (backwards) and after each anchor's bytes, padded at the document's ends."""
    pad = np.full(REACH, OUTSIDE, np.uint8)
    for batch in batches:
        for part, texts in blocks(batch, "text"):
            wanted = part.column("anchors")
            text = np.repeat(np.arange(len(texts)), np.asarray(wanted.value_lengths()))
            fields = wanted.flatten()
            before, after = [], []
            for t, at in zip(text.tolist(), fields.field("anchor").to_pylist(), strict=True):
                own = texts.data[texts.offsets[t] : texts.offsets[t + 1]]
                before.append(np.concatenate([own[max(0, at - REACH) : at][::-1], pad])[:REACH].tobytes())
                after.append(np.concatenate([own[at + ANCHOR_BYTES : at + STRING_BYTES], pad])[:REACH].tobytes())
            columns = [fields.field(c) for c in ("bytes", "anchor", "low", "high", "n")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(text)), *columns, pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                ["doc", "bytes", "anchor", "low", "high", "n", "before", "after"],
            )


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """The order of equally long strings. Inner nodes know only where strings branch, not what they have in common."""
    root: list | int = 0
    same: dict[int, list[int]] = {0: [0]}
    for k, new in enumerate(strings[1:], 1):
        node = root
        while isinstance(node, list):
            child = node[1].get(new[node[0]])
            node = next(iter(node[1].values())) if child is None else child
        old = strings[node]
        if old == new:
            same[node].append(k)
            continue
        low, high = 0, len(new)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if old[low:middle] == new[low:middle] else (low, middle)
        depth = low
        same[k] = [k]
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][new[node[0]]]
        if isinstance(node, list) and node[0] == depth:
            node[1][new[depth]] = k
        else:
            split = [depth, {old[depth]: node, new[depth]: k}]
            if above is not None:
                above[1][new[above[0]]] = split
            else:
                root = split
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            stack += [node[1][c] for c in sorted(node[1], reverse=True)]
        else:
            order += same[node]
    return order


def deep_shallow_order(group: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Rows of the byte matrix ``strings`` in order within each group."""
    words = np.ascontiguousarray(strings[:, :SHALLOW_BYTES]).view(">u8")
    order = np.lexsort([*words.T[::-1], group])
    words, group = words[order], group[order]
    new = np.concatenate([[True], (np.diff(group) != 0) | (words[1:] != words[:-1]).any(1), [True]])
    bounds = np.flatnonzero(new)
    for a, b in zip(bounds[:-1][np.diff(bounds) > 1].tolist(), bounds[1:][np.diff(bounds) > 1].tolist(), strict=True):
        rows = order[a:b]
        order[a:b] = rows[blind_trie_order([strings[r, SHALLOW_BYTES:].tobytes() for r in rows])]
    return order


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of two byte matrices."""
    differs = a != b
    return np.where(differs.any(1), differs.argmax(1), a.shape[1])


def repeated_windows(
    group: np.ndarray, before: np.ndarray, after: np.ndarray, most_before: np.ndarray, least_before: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which windows around anchors occur again around another anchor of the same group.

    A window is given by how many of its bytes lie before the anchor; each row
    asks for ``least_before`` to ``most_before``. Returns row, least and most.
    """
    n = len(group)
    length_before, length_after = ((x != OUTSIDE).sum(1) for x in (before, after))
    # The longest extension backwards that any other member shares, from its neighbours in backward order.
    order = deep_shallow_order(group, before)
    shared = common_prefix(before[order[:-1]], before[order[1:]])
    shared = np.minimum(shared, np.minimum(length_before[order[:-1]], length_before[order[1:]]))
    shared = np.where(group[order[:-1]] == group[order[1:]], shared, 0)
    longest = np.zeros(n, np.int64)
    longest[order] = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
    # In forward order, go away from each member as long as a longer extension backwards can be found.
    order = deep_shallow_order(group, after)
    next_to = common_prefix(after[order[:-1]], after[order[1:]])
    found = []
    for step in (1, -1):
        at, best = np.arange(n), np.full(n, -1)
        ahead, reach = at.copy(), np.full(n, REACH)
        while len(at):
            ahead = ahead + step
            fits = (ahead >= 0) & (ahead < n)
            at, best, ahead, reach = at[fits], best[fits], ahead[fits], reach[fits]
            reach = np.minimum(reach, next_to[np.minimum(ahead, ahead - step)])
            mine, other = order[at], order[ahead]
            shared_after = np.minimum(reach, np.minimum(length_after[mine], length_after[other]))
            fits = (group[mine] == group[other]) & (reach >= REACH - most_before[mine])
            at, best, ahead, reach, mine, other, shared_after = (
                x[fits] for x in (at, best, ahead, reach, mine, other, shared_after)
            )
            back = common_prefix(before[mine], before[other])
            back = np.minimum(back, np.minimum(length_before[mine], length_before[other]))
            least = np.maximum(REACH - shared_after, least_before[mine])
            most = np.minimum(back, most_before[mine])
            hit = least <= most
            found.append(np.stack([mine[hit], least[hit], most[hit]]))
            best = np.maximum(best, back)
            more = best < np.minimum(longest[mine], most_before[mine])
            at, best, ahead, reach = at[more], best[more], ahead[more], reach[more]
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, np.int64),) * 3


def joined_ranges(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The union of each row's ranges, as ranges that don't touch."""
    if not len(row):
        return row, start, stop
    order = np.lexsort((start, row))
    row, start, stop = row[order], start[order], stop[order]
    # Rows are laid out one after the other, so that one running maximum serves them all.
    base = row * (int(stop.max()) + 2)
    reached = np.maximum.accumulate(base + stop)
    first = np.flatnonzero(np.concatenate([[True], base[1:] + start[1:] > reached[:-1]]))
    last = np.append(first[1:], len(row)) - 1
    return row[first], start[first], reached[last] - base[last]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of repeated windows; rows arrive sorted by the anchor's bytes."""

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        group, anchor, low, high, n = (rows.column(c).to_numpy() for c in ("bytes", "anchor", "low", "high", "n"))
        before, after = (
            np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, REACH) for c in ("before", "after")
        )
        row, least, most = repeated_windows(group, before, after, anchor - low, anchor - high)
        alone = n[row] == 1
        row, least, most = row[alone], least[alone], most[alone]
        row, start, stop = joined_ranges(row, anchor[row] - most, anchor[row] - least + STRING_BYTES)
        docs = rows.column("doc").take(pa.array(row)).combine_chunks()
        docs = docs.chunk(0) if isinstance(docs, pa.ChunkedArray) else docs
        return pa.record_batch([docs, pa.array(start), pa.array(stop)], ["doc", "start", "stop"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(b) for b in held) >= GROUPED_ROWS:
            rows = pa.Table.from_batches(held)
            keys = rows.column("bytes").to_numpy()
            end = int(np.searchsorted(keys, keys[-1]))
            if end:
                yield ranges(rows.slice(0, end))
                held = rows.slice(end).to_batches()
    if sum(len(b) for b in held):
        yield ranges(pa.Table.from_batches(held))


def repeated_strings(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc`` (the value of ``key``) and ``ranges``, the bytes that repeated strings cover, which may overlap."""
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    numbers = {c: F.lit(0).cast("long") for c in ("anchor", "low", "high", "bytes", "whole")}
    runs = stored(texts.mapInArrow(_runs, texts.select("doc", *(v.alias(c) for c, v in numbers.items())).schema), "runs")
    # Most anchors are found once; only the others go on.
    again = runs.groupBy("bytes").agg(F.count("*").alias("times")).where("times > 1").select("bytes")
    runs = stored(runs.join(again, "bytes", "left_semi"), "repeated-runs")
    kinds = runs.groupBy("bytes", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "anchor", "low", "high")).alias("first")
    )
    kinds = stored(kinds, "run-kinds")
    settled = runs.join(kinds.where("n > 1").select("bytes", "whole"), ["bytes", "whole"], "left_semi")
    settled = settled.select("doc", F.col("low").alias("start"), (F.col("high") + STRING_BYTES).alias("stop"))
    open_anchors = kinds.groupBy("bytes").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    open_anchors = open_anchors.where("kinds > 1 and least = 1").select("bytes")
    wanted = kinds.join(open_anchors, "bytes").select("first.doc", F.struct("bytes", "first.anchor", "first.low", "first.high", "n").alias("a"))
    wanted = wanted.groupBy("doc").agg(F.collect_list("a").alias("anchors"))
    # Rows that are equal in key and text bring the same contexts; one of each is enough.
    around = texts.join(wanted, "doc").select("doc", "text", "anchors")
    schema = runs.select("doc", "bytes", "anchor", "low", "high", F.lit(0).cast("long").alias("n"), *(F.lit(b"").alias(c) for c in ("before", "after"))).schema
    around = around.mapInArrow(_contexts, schema).repartition("bytes").sortWithinPartitions("bytes")
    found = around.mapInArrow(_compare, settled.schema)
    return settled.unionByName(found).groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))


def cut_repeated_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "cut") -> DataFrame:
    """Add the struct ``into``: each text without repeated strings, its size, removed bytes and runs, and a digest.

    All copies lose the string, the first one too. Null texts count as empty. A
    string may be cut inside a character, so the remaining bytes need not be valid UTF-8.
    """
    place = free_name(docs, "place")
    docs = docs.withColumn(place, row_key(key, text))
    return cut_spans(docs, repeated_strings(docs, place, text), place, text, into)


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs elsewhere, and a digest of the rest."""
    cut = cut_repeated_strings(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
