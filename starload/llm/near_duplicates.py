"""Groups of near-duplicate documents by a Jaccard join over word shingles.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The join is exact, but uses relations between sets
to skip most of the work:

* Documents with equal sets are one node.
* Sets are sorted by one global order, common shingles last. Linked sets share a
  shingle in the first quarter, so only that part is indexed.
* First every set is compared with the leaders of its groups: the sets that share
  one of its least shingles elect the one with the most common shingles, which in
  a group of near copies is the least edited. What that leaves apart is compared
  with other members, chosen by hash. These links join nearly all of a group.
* Then the index lists are read in blocks of one component each. A block skips
  itself: what is connected already has the answer of its neighbours and is not
  compared again. Between blocks, a pair skips the lists in which the shingle comes
  too late in one of its sets. Pairs are compared if their sizes and the shingles
  they share allow the similarity, the most similar ones first: where these link,
  the answers of the rest follow.

Whether two sets link is always decided by counting their whole intersection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import free_name, small_side, table
from starload.llm.tokens import SPACED, Texts, blocks, find_words, mix, windows
from starload.operators.components import connected_components
from starload.session import briefly_stored, stored

SHINGLE_WORDS = 5
# Two sets link when 100 * shared >= PERCENT * union.
PERCENT = 75
# How many of its least shingles put a set into a group with a leader.
LEADER_GROUPS = 6
# How often sets still apart from their groups are compared with one other member of each.
PARTNER_ROUNDS = 3
# How often only the best open pair of every set is compared, before all that are left.
BEST_FIRST_ROUNDS = 1
# How many early shingles a pair has to share, if the indexed parts reach far enough to tell.
EARLY_SHARED = 2
# Cells that count how common shingles are; only the global order depends on them.
CELL_BITS = 18
BROADCAST_NODES = 1_000_000
PAIRS_AT_ONCE = 2_000_000


def shingle_sets(texts: Texts, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in ascending order, and where each text's begin.

    A text of fewer words has its whole sequence as one shingle, a text without
    words none. With ``levels``, the order puts shingles of common cells last.
    """
    words = find_words(texts, SPACED)
    counts = words.counts(len(texts))
    first = np.concatenate([[0], np.cumsum(counts)])
    whole = np.flatnonzero(words.text[SHINGLE_WORDS - 1 :] == words.text[: max(0, len(words.text) - SHINGLE_WORDS + 1)])
    found, text = [windows(words.hashes, SHINGLE_WORDS)[whole]], [words.text[whole]]
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        found.append(windows(words.hashes, n)[first[short]] if len(short) else np.zeros(0, np.uint64))
        text.append(short)
    shingles, text = np.concatenate(found), np.concatenate(text)
    if levels is None:
        shingles >>= np.uint64(1)
    else:
        level = levels[shingles >> np.uint64(64 - CELL_BITS)].astype(np.uint64)
        shingles = level << np.uint64(60) | shingles >> np.uint64(4)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new].view(np.int64), np.searchsorted(text[new], np.arange(len(texts) + 1))


def _row_key(key: str, text: str) -> Column:
    """128 bits that stand for a row's key and text."""
    key, text = F.col(f"`{key}`"), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return F.struct(F.xxhash64(key, text).alias("a"), F.xxhash64(F.lit(1), key, text).alias("b"))


def common_levels(texts: DataFrame) -> np.ndarray:
    """For every cell of the hash space, 0 if its shingles are about as common as others, up to 7 if much more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, part in blocks(batch, "text"):
                shingles = shingle_sets(part)[0].view(np.uint64)
                cells += np.bincount((shingles >> np.uint64(63 - CELL_BITS)).astype(np.int64), minlength=len(cells))
        used = np.flatnonzero(cells)
        for k in range(0, len(used), 50_000):
            piece = used[k : k + 50_000]
            yield pa.record_batch([pa.array(piece), pa.array(cells[piece])], ["cell", "n"])

    counts = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(1 << CELL_BITS)
    cells[counts.column("cell").to_numpy()] = counts.column("n").to_numpy()
    # How far a cell is above the usual, in robust standard deviations.
    usual = np.median(cells)
    excess = (cells - usual) / (1.4826 * np.median(np.abs(cells - usual)) + 1)
    return np.clip(np.log2(np.maximum(excess, 1)) - 1, 0, 7).astype(np.uint8)


def set_nodes(texts: DataFrame) -> DataFrame:
    """``row``, ``doc``, set size ``n`` and ``node`` of every text; equal sets are the same node, empty ones have none."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, some in blocks(batch, "text"):
                shingles, first = shingle_sets(some)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles.view(np.uint64)))])
                size = np.diff(first)
                node = mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)).view(np.int64)
                columns = [*part.columns[:2], pa.array(size), pa.array(node, mask=size == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc", "n", "node"])

    schema = texts.select("row", "doc", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("node")).schema
    for field in schema:
        field.nullable = True
    return texts.mapInArrow(nodes, schema)


def _of_nodes(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts of the rows in ``nodes``, with the other columns of ``nodes``."""
    return texts.select("row", "text").join(small_side(nodes, BROADCAST_NODES), "row").drop("row")


def fronts(texts: DataFrame, nodes: DataFrame, levels: np.ndarray | None, most: int | None = None) -> DataFrame:
    """The shingles in the indexed first part of every set (or the first ``most``): ``shingle``, ``node``, ``n``, ``component``, ``place``."""
    levels = texts.sparkSession.sparkContext.broadcast(levels)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, some in blocks(batch, "text"):
                shingles, first = shingle_sets(some, levels.value)
                size = np.diff(first)
                length = size - (PERCENT * size + 99) // 100 + 1
                length = np.minimum(length, size if most is None else most)
                text = np.repeat(np.arange(len(some)), length)
                place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                others = [part.column(c).take(pa.array(text)) for c in ("node", "component")]
                columns = [pa.array(shingles[first[text] + place]), others[0], pa.array(size[text]), others[1], pa.array(place)]
                yield pa.record_batch(columns, names)

    names = ["shingle", "node", "n", "component", "place"]
    return _of_nodes(texts, nodes).mapInArrow(index, "shingle long, node long, n long, component long, place long")


def linked(texts: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (``src``, ``dst``) whose whole sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, some in blocks(batch, "text"):
                shingles, first = shingle_sets(some)
                lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.array(shingles))
                yield pa.record_batch([part.column("node"), lists], ["node", "shingles"])

    with briefly_stored(pairs, "pairs") as pairs:
        wanted = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        chosen = _of_nodes(texts, stored(nodes.select("row", "node").join(wanted, "node"), "nodes"))
        # The sets take more room than the texts.
        with briefly_stored(chosen.mapInArrow(sets, "node long, shingles array<long>"), "sets") as found:
            a = found.select(F.col("node").alias("src"), F.col("shingles").alias("a"))
            b = found.select(F.col("node").alias("dst"), F.col("shingles").alias("b"))
            both = pairs.join(a, "src").join(b, "dst").select("src", "dst", F.size("a").alias("n"), F.size("b").alias("m"), F.size(F.array_intersect("a", "b")).alias("shared"))
            return stored(both.where(f"100 * shared >= {PERCENT} * (n + m - shared)").select("src", "dst").distinct(), "links")


def _between_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes from different components for each early shingle they share; rows arrive sorted by shingle and component.

    ``needed`` is how many such rows a similar pair has at least. If two sets share
    k shingles, the first n - k + j of one and m - k + j of the other share j.
    """
    names = ["src", "dst", "size", "needed"]
    held = np.zeros((0, 5), np.int64)
    for last, batch in _with_end(batches):
        if batch is not None:
            held = np.concatenate([held, np.stack([np.asarray(c) for c in batch.columns], 1)])
        # The last shingle may go on in the next batch.
        end = len(held) if last else np.searchsorted(held[:, 0], held[-1, 0]) if len(held) else 0
        rows, held = held[:end], held[end:]
        if not len(rows):
            continue
        list_end = np.searchsorted(rows[:, 0], rows[:, 0], "right")
        change = np.append(np.flatnonzero((np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 3]) != 0)) + 1, len(rows))
        block_end = change[np.searchsorted(change, np.arange(len(rows)), "right")]
        partners = list_end - block_end
        total = np.cumsum(partners)
        start = 0
        while start < len(rows):
            stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
            times = partners[start:stop]
            left = np.repeat(np.arange(start, stop), times)
            right = np.arange(times.sum()) + np.repeat(block_end[start:stop] - (np.cumsum(times) - times), times)
            n, m = rows[left, 2], rows[right, 2]
            size, both = np.maximum(n, m), -(-PERCENT * (n + m) // (100 + PERCENT))
            needed = np.minimum(EARLY_SHARED, both + 1 + -PERCENT * size // 100)
            fits = 100 * np.minimum(n, m) >= PERCENT * size
            fits &= (rows[left, 4] < n - both + needed) & (rows[right, 4] < m - both + needed)
            a, b = rows[left[fits], 1], rows[right[fits], 1]
            columns = np.minimum(a, b), np.maximum(a, b), size[fits], needed[fits]
            yield pa.record_batch([pa.array(x) for x in columns], names)
            start = stop


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch | None]]:
    for batch in batches:
        yield False, batch
    yield True, None


def pairs_between_components(postings: DataFrame) -> DataFrame:
    """Pairs of nodes in different components that share enough early shingles to be similar."""
    ordered = postings.repartition("shingle").sortWithinPartitions("shingle", "component")
    pairs = ordered.mapInArrow(_between_blocks, "src long, dst long, size long, needed long")
    shared = pairs.groupBy("src", "dst", "size", "needed").agg(F.count("*").alias("shared"))
    return shared.where("shared >= needed").select("src", "dst", (F.col("shared") / F.col("size")).alias("likeness"))


def leader_pairs(heads: DataFrame) -> DataFrame:
    """Each node with the leader of every group of nodes that share a shingle in ``heads``."""
    fame = heads.groupBy("node").agg(F.sum("n").alias("fame"))
    leaders = heads.join(fame, "node").groupBy("shingle").agg(F.max(F.struct("fame", "node"))["node"].alias("dst"))
    return heads.join(leaders, "shingle").where("node != dst").select(F.col("node").alias("src"), "dst").distinct()


def partner_pairs(heads: DataFrame, seed: int) -> DataFrame:
    """Each node with one member of every group, chosen by a hash that ``seed`` changes."""
    chance = F.xxhash64("node", "shingle", F.lit(seed))
    partners = heads.groupBy("shingle").agg(F.max_by("node", chance).alias("dst"))
    return heads.join(partners, "shingle").where("node != dst").select(F.col("node").alias("src"), "dst").distinct()


def between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that lie in different components."""
    a = labels.select(F.col("vertex").alias("src"), F.col("label").alias("a"))
    b = labels.select(F.col("vertex").alias("dst"), F.col("label").alias("b"))
    joined = pairs.join(a, "src", "left").join(b, "dst", "left")
    return joined.where(F.coalesce("a", "src") != F.coalesce("b", "dst")).select(*pairs.columns)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One line per row of ``docs``: ``row``, ``doc``, set size ``n``, ``label`` and ``component``.

    Rows that can reach each other by links are a group and share a ``label``.
    ``component`` names it by its least ``doc``. Null, empty and blank texts have
    an empty set, no label, and are alone. Rows without a key take part in links,
    but never name a group.
    """
    texts = docs.select(_row_key(key, text).alias("row"), F.col(f"`{key}`").alias("doc"), F.col(f"`{text}`").alias("text"))
    members = stored(set_nodes(texts), "members")
    nodes = members.where("node is not null").groupBy("node").agg(F.min("row").alias("row"))
    nodes = stored(nodes.withColumn("component", F.col("node")), "nodes")
    levels = common_levels(texts)
    heads = stored(fronts(texts, nodes, None, LEADER_GROUPS).select("shingle", "node"), "heads")
    common = heads.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    heads = stored(heads.join(common, "shingle"), "heads")
    links = linked(texts, nodes, leader_pairs(heads))
    labels = connected_components(links)
    for seed in range(PARTNER_ROUNDS):
        links = links.unionByName(linked(texts, nodes, between(partner_pairs(heads, seed), labels)))
        labels = connected_components(links)
    joined = nodes.drop("component").join(labels, F.col("node") == F.col("vertex"), "left")
    joined = stored(joined.select("node", "row", F.coalesce("label", "node").alias("component")), "nodes")
    pairs = stored(pairs_between_components(fronts(texts, joined, levels)), "open-pairs")
    for _ in range(BEST_FIRST_ROUNDS):
        best = pairs.groupBy("src").agg(F.max_by("dst", "likeness").alias("dst"))
        best = best.unionByName(pairs.groupBy("dst").agg(F.max_by("src", "likeness").alias("src"))).distinct()
        links = links.unionByName(linked(texts, nodes, best))
        labels = connected_components(links)
        pairs = stored(between(pairs.join(best, ["src", "dst"], "anti"), labels), "open-pairs")
    links = links.unionByName(linked(texts, nodes, pairs.select("src", "dst")))
    labels = connected_components(links)
    grouped = members.join(labels, F.col("node") == F.col("vertex"), "left").withColumn("label", F.coalesce("label", "node"))
    names = grouped.where("label is not null").groupBy("label").agg(F.min("doc").alias("least"))
    return grouped.join(names, "label", "left").select("row", "doc", "n", "label", F.coalesce("least", "doc").alias("component"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` less all but one of every group of near duplicates, with the columns of ``docs``."""
    groups = stored(near_duplicate_groups(docs, key, text), "groups")
    first = groups.where("n > 0").groupBy("label").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "row"))["row"].alias("row"))
    kept = first.select("row").unionByName(groups.where("n = 0").select("row"))
    place = free_name(docs, "row")
    repeated = not groups.groupBy("row").count().where("count > 1").isEmpty()
    kept = small_side(kept.distinct().withColumnRenamed("row", "_row"), BROADCAST_NODES)
    result = docs.withColumn(place, _row_key(key, text)).join(kept, F.col(place) == F.col("_row"), "semi")
    result = result.dropDuplicates([place]) if repeated else result
    return result.select(*(F.col(f"`{c}`") for c in docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
