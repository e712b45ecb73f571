"""Scoring texts with a language model over bytes, by context-tree weighting.

A byte is eight binary decisions, and each decision has a tree of contexts: no
preceding bytes, the last one, the last two, the last three. Every node predicts
with a Krichevsky-Trofimov estimate from all training bytes seen there; the
weighting of a node against its children follows from how well each described
the training bytes. Mixed along the path, they give the code length of a byte.

The counts come from all training texts, and every context has a node of its own.
The model sent to the scoring tasks is bounded: it has the ``MAX_CONTEXTS`` most
frequent three-byte contexts. Bytes after rarer ones are joined to the table of
those contexts.

As a base line every text also gets an add-one unigram score over words. Counts
of the most frequent words travel with the model; only the rarer words of a text
are joined to the table of all counts, so no frequent key is ever joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.frames import table
from starload.llm.tokens import SPACED, Texts, blocks, find_words
from starload.session import stored

MAX_CONTEXTS = 1 << 14
FREQUENT_WORDS = 1 << 17

# Byte 255 is in no UTF-8 text: three of them separate texts, and the first ends the text before.
MARK = 255
WORD, GRAM = 0, 1
# The key of the token that ends every text.
END_OF_TEXT = 0


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, with the three bytes before it, as 32-bit numbers.

    Also returns where each text begins among them.
    """
    sizes = np.diff(texts.offsets)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    data = np.full(first[-1] + 2 * len(texts) + 3, MARK, np.uint32)
    starts = 3 + first[:-1] + 2 * np.arange(len(texts))
    inside = np.zeros(len(data), bool)
    for a, n, at in zip(texts.offsets.tolist(), sizes.tolist(), starts.tolist(), strict=False):
        data[at : at + n] = texts.data[a : a + n]
        inside[at : at + n + 1] = True
    packed = data[3:] | data[2:-1] << np.uint32(8) | data[1:-2] << np.uint32(16) | data[:-3] << np.uint32(24)
    return packed[inside[3:]], first[:-1]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def count_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often every word and every four bytes occur in all texts: ``kind``, ``key`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {WORD: [], GRAM: []}
        for batch in batches:
            for part, texts in blocks(batch, text):
                found[GRAM].append(np.unique(grams(texts)[0].astype(np.int64), return_counts=True))
                words = find_words(texts, SPACED).hashes.view(np.int64)
                found[WORD] += [np.unique(words, return_counts=True), (np.array([END_OF_TEXT]), np.array([len(part)]))]
            for kind, parts in found.items():
                if len(parts) > 16:
                    found[kind] = [_merged(parts)]
        for kind, parts in found.items():
            if parts:
                keys, n = _merged(parts)
                for k in range(0, len(keys), 50_000):
                    piece = slice(k, k + 50_000)
                    kinds = np.full(len(keys[piece]), kind, np.int32)
                    yield pa.record_batch([pa.array(x) for x in (kinds, keys[piece], n[piece])], ["kind", "key", "n"])

    counts = docs.select(text).mapInArrow(count, "kind int, key long, n long")
    return counts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _code(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting the argument up by five."""
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))
    x = x + 5
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _halves(counts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each node at a byte's ``bit`` was followed by zero and by one."""
    halves = counts.reshape(len(counts), 2 << bit, -1).sum(2)
    return halves[:, ::2], halves[:, 1::2]


def _next_bytes(counts: np.ndarray, above: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """The log10 probability of every next byte after contexts with these counts.

    ``above`` has for each two-byte context and node what the shorter contexts
    add to the probability of a one, and the share of the longest context's estimate.
    """
    log10 = np.zeros(counts.shape, np.float32)
    for bit in range(8):
        zeros, ones = _halves(counts, bit)
        given, share = above[:, :, 1 << bit : 2 << bit]
        one = given[parent] + share[parent] * (ones + 0.5) / (zeros + ones + 1)
        both = np.stack([np.log10(1 - one), np.log10(one)], 2).reshape(len(one), -1)
        log10 += np.repeat(both, 256 // both.shape[1], 1).astype(np.float32)
    return log10


@dataclass
class ContextTree:
    """``row`` of each three-byte context, and each row's log10 probability of every next byte.

    Rarer contexts have row -1.
    """

    row: np.ndarray
    log10: np.ndarray

    @classmethod
    def build(
        cls, deep: tuple[np.ndarray, np.ndarray], short: tuple[np.ndarray, np.ndarray], rare: np.ndarray, codes: tuple[np.ndarray, np.ndarray]
    ) -> tuple[ContextTree, np.ndarray, np.ndarray]:
        """From counts of four bytes below chosen contexts, and of all three bytes (the last is the predicted one).

        ``rare`` has the other contexts and ``codes`` the sums of ``rare_codes``. Also returns
        all two-byte contexts and the mixtures above, for ``_next_bytes``.
        """
        contexts3, at3 = np.unique(deep[0] >> 8, return_inverse=True)
        contexts2, at2 = np.unique(short[0] >> 8, return_inverse=True)
        n3, n2 = len(contexts3), len(contexts2)
        # Rows: chosen three-byte contexts, those never seen below each two-byte context, and those below each byte.
        counts = np.zeros((n3 + n2 + 256, 256))
        counts[at3, deep[0] & 255] = deep[1]
        level2 = np.zeros((n2 + 256, 256))
        level2[at2, short[0] & 255] = short[1]
        ups = (
            np.concatenate([np.searchsorted(contexts2, contexts3 & 0xFFFF), np.arange(n2 + 256)]),
            np.concatenate([contexts2 & 255, np.arange(256)]).astype(np.int64),
            np.zeros(256, np.int64),
        )
        level1 = np.zeros((256, 256))
        np.add.at(level1, ups[1], level2)
        rarer = np.zeros((n2 + 256, 256))
        rarer[np.searchsorted(contexts2, codes[0] >> 8), codes[0] & 255] = codes[1]
        above = np.zeros((2, n2 + 256, 256))
        for bit in range(8):
            halves = [_halves(x, bit) for x in (counts, level2, level1, level1.sum(0)[None])]
            own = [_code(a, b) for a, b in halves]
            best, stay = own[0], []
            for up, here, more in zip(ups, own[1:], (rarer[:, 1 << bit : 2 << bit], 0, 0), strict=True):
                below = np.zeros_like(here)
                np.add.at(below, up, best)
                below += more
                stay.append(1 / (1 + np.exp(np.clip(below - here, -700, 700))))
                best = np.logaddexp(here, below) - np.log(2)
            # From the longest context up: each node's own estimate against the mixture below it.
            given, share, node = 0.0, 1.0, np.arange(n2 + 256)
            for up, weight, (zeros, ones) in zip((node, *ups[1:]), stay, halves[1:], strict=True):
                node = up[node]
                estimate = (ones[node] + 0.5) / (zeros[node] + ones[node] + 1)
                given = weight[node] * estimate + (1 - weight[node]) * given
                share = (1 - weight[node]) * share
            above[:, :, 1 << bit : 2 << bit] = given, share
        two = (n3 + n2 + (np.arange(65536) & 255)).astype(np.int32)
        two[contexts2] = n3 + np.arange(n2)
        row = np.tile(two, 256)
        row[contexts3] = np.arange(n3)
        row[rare] = -1
        return cls(row, _next_bytes(counts, above, ups[0])), contexts2, above

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The log10 probability of every text with its end, leaving out bytes after rarer contexts.

        Those bytes follow, with the three before them, and the number of the text of each.
        """
        packed, first = grams(texts)
        row = self.row[packed >> np.uint32(8)]
        logs = self.log10[row, packed & np.uint32(255)]
        rare = np.flatnonzero(row < 0)
        logs[rare] = 0
        return np.add.reduceat(logs, first, dtype=float), packed[rare], np.searchsorted(first, rare, "right") - 1


def _context_counts(grams: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts, and how often each byte followed them."""
    flat = grams.flatten()
    keys = flat.field("key").to_numpy()
    contexts, at = np.unique(keys >> 8, return_inverse=True)
    counts = np.zeros((len(contexts), 256))
    counts[at, keys & 255] = flat.field("n").to_numpy()
    return contexts, counts


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for k in range(0, batch.num_rows, 2048):
            yield _context_counts(batch.column("grams").slice(k, 2048))


def rare_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How well contexts described the training bytes, summed by their last two bytes and the node within the next byte."""
    for contexts, counts in _pieces(batches):
        nodes, codes = [], []
        for bit in range(8):
            zeros, ones = _halves(counts, bit)
            at, node = np.nonzero(zeros + ones)
            nodes.append((contexts[at] & 0xFFFF) << 8 | (1 << bit) + node)
            codes.append(_code(zeros[at, node], ones[at, node]))
        nodes, place = np.unique(np.concatenate(nodes), return_inverse=True)
        yield pa.record_batch([pa.array(nodes), pa.array(np.bincount(place, np.concatenate(codes)))], ["node", "code"])


def fit_contexts(counts: DataFrame, max_contexts: int = MAX_CONTEXTS) -> tuple[ContextTree, DataFrame | None]:
    """The context tree from the counts of ``count_corpus``, and the contexts that it leaves out.

    These have the log10 probability of every next byte in ``logs``. None are left out if there are at most ``max_contexts``.
    """
    spark = counts.sparkSession
    deep = counts.where(F.col("kind") == GRAM).select("key", "n")
    # A context has at most 256 next bytes.
    contexts = deep.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("n"), F.collect_list(F.struct("key", "n")).alias("grams"))
    contexts = stored(contexts, "contexts")
    largest = contexts.select("context", "n").orderBy(F.desc("n"), "context").limit(max_contexts + 1).toArrow()
    short = deep.groupBy(F.col("key").bitwiseAND(0xFFFFFF).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    short = short.column("key").to_numpy(), short.column("n").to_numpy()
    rare, codes = np.zeros(0, np.int64), (np.zeros(0, np.int64), np.zeros(0))
    chosen, others = contexts, None
    if largest.num_rows > max_contexts:
        context, n = (largest.column(c)[max_contexts].as_py() for c in ("context", "n"))
        is_rare = (F.col("n") < n) | ((F.col("n") == n) & (F.col("context") >= context))
        chosen, others = contexts.where(~is_rare), contexts.where(is_rare)
        rare = others.select("context").toArrow().column("context").to_numpy()
        sums = others.select("grams").mapInArrow(rare_codes, "node long, code double").groupBy("node").agg(F.sum("code").alias("code")).toArrow()
        codes = sums.column("node").to_numpy(), sums.column("code").to_numpy()
    grams_of = chosen.select(F.explode("grams").alias("gram")).select("gram.*").toArrow()
    deep = grams_of.column("key").to_numpy(), grams_of.column("n").to_numpy()
    tree, contexts2, above = ContextTree.build(deep, short, rare, codes)
    if others is None:
        return tree, None
    model = spark.sparkContext.broadcast((contexts2, above))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts2, above = model.value
        for contexts, counts in _pieces(batches):
            logs = _next_bytes(counts, above, np.searchsorted(contexts2, contexts & 0xFFFF))
            ends = np.arange(0, logs.size + 1, 256, dtype=np.int32)
            yield pa.record_batch([pa.array(contexts), pa.ListArray.from_arrays(ends, pa.array(logs.ravel()))], ["context", "logs"])

    return tree, others.select("grams").mapInArrow(predict, "context long, logs array<float>")


def fit_tree(counts: DataFrame, max_contexts: int = MAX_CONTEXTS) -> ContextTree:
    """The part of ``fit_contexts`` that travels to the scoring tasks."""
    return fit_contexts(counts, max_contexts)[0]


def score_texts(docs: DataFrame, counts: DataFrame, text: str = "text", max_contexts: int = MAX_CONTEXTS) -> DataFrame:
    """Replace the column ``text`` by the scores of every text; null counts as empty.

    ``n_tokens`` words and one end; ``n_known`` of them in training;
    ``train_tokens``; ``base_score`` and ``score``, log10 probabilities of the
    text under the unigram model and the context tree. ``counts`` is read
    several times, so it should be a stored table. ``max_contexts`` travel with the
    model; it bounds memory and does not change a score.
    """
    spark = docs.sparkSession
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    keys, n = frequent.column("key").to_numpy(), frequent.column("n").to_numpy()
    order = np.argsort(keys)
    keys, logs = np.append(keys[order], np.iinfo(np.int64).max), np.append(np.log10(n[order] + 1.0), 0)
    end = float(np.log10(1 + (words.where(F.col("key") == END_OF_TEXT).agg(F.sum("n")).first()[0] or 0)))
    tree, rare_contexts = fit_contexts(counts, max_contexts)
    model = spark.sparkContext.broadcast((tree, keys, logs))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    docs = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), text)
    schema = T.StructType([docs.schema[0]]).add("place", "long").add("n_tokens", "long").add("n_known", "long")
    schema = schema.add("logs", "double").add("score", "double").add("rare", T.ArrayType(T.LongType())).add("grams", T.ArrayType(T.LongType()))
    names = schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, keys, logs = model.value
        place = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part, texts in blocks(batch, text):
                found = find_words(texts, SPACED)
                hashes = found.hashes.view(np.int64)
                at = np.searchsorted(keys[:-1], hashes)
                known = keys[at] == hashes
                n_words, n_rare = found.counts(len(texts)), np.bincount(found.text[~known], minlength=len(texts))
                sums = np.bincount(found.text[known], logs[at[known]], len(texts)) + end
                ends = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
                scores, packed, owner = tree.score(texts)
                columns = [np.arange(place, place + len(texts)), n_words + 1, n_words - n_rare + (end > 0), sums, scores]
                rare = pa.ListArray.from_arrays(ends, pa.array(hashes[~known]))
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
                others = pa.ListArray.from_arrays(ends, pa.array(packed.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns), rare, others], names)
                place += len(texts)

    scored = stored(docs.mapInArrow(apply, schema), "byte-model")
    rare = scored.select("place", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("place").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    score = F.col("score")
    if rare_contexts is not None:
        after = scored.select("place", F.explode("grams").alias("gram")).join(rare_contexts, F.shiftright("gram", 8) == F.col("context"))
        log = F.element_at("logs", (F.col("gram").bitwiseAND(255) + 1).cast("int")).cast("double")
        rare = rare.join(after.groupBy("place").agg(F.sum(log).alias("more_score")), "place", "full")
        score = (score + F.coalesce("more_score", F.lit(0.0))).alias("score")
    scored = scored.drop("rare", "grams").join(rare, "place", "left")
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.select(
        *(F.col("row")[c].alias(c) for c in scored.schema["row"].dataType.names[1:]),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        score,
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document under models of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, stored(count_corpus(docs.where(~F.col("held_out"))), "corpus-counts"))
