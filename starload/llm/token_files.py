"""Token ids of a corpus as Parquet files that can be read in part.

A folder of token files holds one row per document: its id, its place among all
ids, the number of its ids and the ids as a list, with chosen columns of the
documents beside them. Rows lie in the order of the document ids.

* Ids are dictionary encoded, so a page has them in as few bits as the vocabulary
  needs. Places and document ids rise steadily and are stored as deltas.
* Row groups and pages have set sizes, and Parquet's page indexes say what each
  page spans. Reading a few documents, a range of places or the lengths alone
  therefore touches only some pages of some columns.

Texts are cut at white space, and each distinct word is encoded once for as long as
the worker remembers it. This needs a tokenizer that drops white space, ignores the
case of letters and has no token of both letters and marks. Words of a long text are
handled block by block.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from starload.llm.frames import table
from starload.llm.tokens import BLOCK_BYTES, SPACED, Texts, blocks
from starload.session import shared_work_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
# Words that a worker remembers, and their greatest length.
KNOWN_WORDS = 700_000
KNOWN_WORD_CHARS = 100
MARKS = ".,;:!?"


class WordEncoder:
    """Ids of texts under a tokenizer that works on words between white space."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, bytes] = {}

    def spell(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers; marks after a letter are encoded apart from it."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        known = self.known
        spelled = [known.get(w) for w in words]
        stems = {k: words[k].rstrip(MARKS) for k, ids in enumerate(spelled) if ids is None}
        stems = {k: stem if stem[-1:].isalpha() else words[k] for k, stem in stems.items()}
        ends = {k: words[k][len(stem) :] for k, stem in stems.items()}
        new = list({*stems.values(), *ends.values()} - known.keys())
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update((w, array("i", e.ids).tobytes()) for w, e in zip(new, found, strict=True))
        for k, stem in stems.items():
            spelled[k] = known[stem] + known[ends[k]]
        for w in new:
            if len(w) > KNOWN_WORD_CHARS:
                del known[w]
        return spelled

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        ids, lengths = [], np.zeros(len(texts), np.int64)
        for part, owner in _parts(texts):
            words = pc.ascii_split_whitespace(part)
            first_words = words.offsets.to_numpy()
            words = words.flatten().dictionary_encode()
            # Control tokens, which have a bar, are recognised in lower case only.
            as_written = pc.match_substring(words.dictionary, "|")
            spellings = pc.if_else(as_written, words.dictionary, pc.ascii_lower(words.dictionary))
            spelled = self.spell(spellings.to_numpy(zero_copy_only=False).tolist())
            ends = np.cumsum([0, *map(len, spelled)]) // 4
            spelled = pa.array(np.frombuffer(b"".join(spelled), np.int32))
            found = pa.ListArray.from_arrays(ends.astype(np.int32), spelled).take(words.indices)
            ids.append(found.values.to_numpy())
            np.add.at(lengths, owner, np.diff(found.offsets.to_numpy()[first_words]))
        return np.concatenate([np.zeros(0, np.int32), *ids]), lengths


def _parts(texts: Texts) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts as string arrays of bounded size; a longer text is cut after white space, never inside a word."""
    if len(texts.data) <= BLOCK_BYTES:
        cuts, owner, step = texts.offsets, np.arange(len(texts)), max(len(texts), 1)
    else:
        spaces = np.flatnonzero(SPACED[texts.data] == 0) + 1
        wanted = np.searchsorted(spaces, np.arange(BLOCK_BYTES, len(texts.data), BLOCK_BYTES))
        cuts = np.union1d(texts.offsets, spaces[wanted[wanted < len(spaces)]])
        owner, step = np.searchsorted(texts.offsets, cuts[:-1], "right") - 1, 1
    for k in range(0, len(cuts) - 1, step):
        some = cuts[k : k + step + 1]
        offsets = pa.py_buffer((some - some[0]).astype(np.int32))
        data = pa.py_buffer(np.ascontiguousarray(texts.data[some[0] : some[-1]]))
        yield pa.StringArray.from_buffers(len(some) - 1, offsets, data), owner[k : k + step]


@cache
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder per worker process, kept between tasks with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    key: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = (),
    end_id: int = END_ID,
) -> None:
    """Encode every text and write the ids, each document's ended by ``end_id``, into the new folder ``path``.

    A null or empty text has only the end id. Documents without a key come
    first, and those that share one lie side by side in the order of a hash of
    their texts. Columns named in ``metadata`` are kept in the struct ``meta``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    meta = [F.struct(*(F.col(f"`{c}`") for c in metadata)).alias("meta")] if metadata else []
    rows = docs.select(F.col(f"`{key}`").alias("key"), *meta, F.col(f"`{text}`").cast("string").alias("text"))
    # The row number only deals out rows that are equal in all else.
    order = ["key", "text_hash", "row"]
    rows = rows.withColumns({"text_hash": F.xxhash64("text"), "row": F.monotonically_increasing_id()})
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "key", F.spark_partition_id().alias("part"), *(["meta"] if metadata else []), "text"
    )
    fields = [
        *ordered.schema.fields[:-1],
        T.StructField("place", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ]
    names = [f.name for f in fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(tokenizer.value), 0
        for batch in batches:
            for part, texts in blocks(batch, "text"):
                found, lengths = encoder.encode(texts)
                ends = np.cumsum(lengths + 1)
                ids = np.full(ends[-1], end_id, np.int32)
                inside = np.ones(len(ids), bool)
                inside[ends - 1] = False
                ids[inside] = found
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids))
                columns = [*part.columns[:-1], pa.array(before + ends - lengths - 1), pa.array(lengths + 1), lists]
                yield pa.RecordBatch.from_arrays(columns, names)
                before += int(ends[-1])

    rising = {f"parquet.enable.dictionary#{c}": "false" for c in ("key", "place")}
    sizes = {"parquet.block.size": str(ROW_GROUP_BYTES), "parquet.page.size": str(PAGE_BYTES)}
    encoded = ordered.mapInArrow(encode, T.StructType(fields))
    encoded.write.options(**{"parquet.writer.version": "v2", **rising, **sizes}).parquet(f"{path}/documents")
    _write_index(docs.sparkSession, path)


def _write_index(spark: SparkSession, path: str) -> None:
    """Write where each part begins among all ids: one row per task that wrote documents."""
    totals = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part")
    rows, first = [], 0
    for part, n in totals.toLocalIterator():
        rows.append((part, first, first + n))
        first += n
    index = spark.createDataFrame(rows, "part int, first_place long, end_place long")
    index.coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents: key, start (ids of all documents before it), n_tokens, ids, and meta where it was kept.

    Only the selected columns are read, and of these only pages that may pass a filter on ``key``.
    """
    parts = F.broadcast(spark.read.parquet(f"{path}/parts").drop("end_place"))
    docs = spark.read.parquet(f"{path}/documents").join(parts, "part")
    meta = [c for c in docs.columns if c == "meta"]
    return docs.select("key", (F.col("first_place") + F.col("place")).alias("start"), "n_tokens", "ids", *meta)


def read_places(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The ids at the places from ``start`` up to ``end`` among all ids, as one row per document that has some.

    Returns key, start and ids. Parts and pages wholly outside are not read.
    """
    parts = spark.read.parquet(f"{path}/parts").where((F.col("first_place") < end) & (F.col("end_place") > start))
    reached = parts.agg(F.min("part"), F.max("part"), F.max("first_place")).first()
    docs = spark.read.parquet(f"{path}/documents").where(F.col("part").between(reached[0], reached[1]))
    if reached[0] is not None:
        docs = docs.where((F.col("part") < reached[1]) | (F.col("place") < end - reached[2]))
    docs = docs.join(F.broadcast(parts), "part").withColumn("first", F.col("first_place") + F.col("place"))
    skipped = F.greatest(F.lit(start) - F.col("first"), F.lit(0)).cast("int")
    kept = F.least(F.lit(end) - F.col("first"), F.col("n_tokens")).cast("int") - skipped
    docs = docs.where((F.col("first") < end) & (F.col("first") + F.col("n_tokens") > start))
    return docs.select("key", (F.col("first") + skipped).alias("start"), F.slice("ids", skipped + 1, kept).alias("ids"))


def with_checksums(tokens: DataFrame, ids: str = "ids", into: str = "ids_crc32") -> DataFrame:
    """Replace a list of ids by the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [F.col(f"`{c}`") for c in tokens.columns if c not in (ids, into)]
    tokens = tokens.select(*kept, F.col(f"`{ids}`"))
    schema = T.StructType([*tokens.schema.fields[:-1], T.StructField(into, T.LongType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.columns[-1]
            values, ends = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], schema.names)

    return tokens.mapInArrow(apply, schema)


def default_tokenizer() -> str:
    """The file ``TOKENIZER`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents and read back place, length and checksum of each one's ids."""
    path = shared_work_dir(spark, "token-files")
    docs = table(spark, folder, "documents")
    write_token_files(docs, path, tokenizer_file or default_tokenizer(), metadata=["lang", "source"])
    tokens = read_token_files(spark, path).withColumnRenamed("key", "doc_id").drop("meta")
    return with_checksums(tokens).select("doc_id", "start", "n_tokens", "ids_crc32")
