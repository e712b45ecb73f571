"""Web pages to WARC archives and back, as a table of payload chunks.

A payload longer than one chunk becomes several rows of record id, chunk number
and bytes, and each row one record of the archive: the first segment and its
continuation records, as the WARC standard has it. Every chunk carries the
digest of the payload up to its end, so writer and reader hold one chunk of a
payload at a time, however long it is.

Archives are written and read by Spark's text source, on any file system that
Spark knows, with its commit protocol and file splitting. The reader splits at
the version line that begins each record; the writer ends a chunk inside any
such line of a payload, so that no chunk contains one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.frames import small_side, table
from starload.session import shared_work_dir

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
BROADCAST_PAYLOADS = 100_000

VERSION = "WARC/1.1"
# The 32 digits that conv() writes, and those of base32.
BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(hexadecimal: Column) -> Column:
    """A SHA-1 digest in base32, from its 40 hexadecimal digits: each five make four."""
    groups = [F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), *BASE32)


def _cuts(payload: memoryview, chunk_bytes: int) -> list[int]:
    """Where chunks end: after at most ``chunk_bytes``, and inside each version line."""
    inside = (m.start() + 5 for m in re.finditer(VERSION.encode(), payload))
    ends = []
    start = 0
    for stop in (*inside, len(payload)):
        ends += [*range(start + chunk_bytes, stop, chunk_bytes), stop]
        start = stop
    return ends


def _records(row: dict, payload: memoryview, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The archive records of one capture, without the blank lines that end them."""
    name = f"<urn:record:{quote(row['id'] or '', safe='')}>"
    uri = quote(row["url"] or "", safe="%/:=&?~#+!$,;'@()*[]").replace(VERSION, "WARC/1%2E1")
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['n_bytes']}\r\n\r\n"
    ).encode()
    common = f"WARC-Target-URI: {uri}\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:{row['digest']}\r\n"
    if row["refers_to"] is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        to = f"<urn:record:{quote(row['refers_to'], safe='')}>"
        head = f"WARC-Type: revisit\r\nWARC-Record-ID: {name}\r\n{common}WARC-Profile: {profile}\r\nWARC-Refers-To: {to}\r\n"
        yield f"{VERSION}\r\n{head}Content-Length: {len(http)}\r\n\r\n".encode() + http
        return
    ends = _cuts(payload, chunk_bytes)
    head = f"WARC-Type: response\r\nWARC-Record-ID: {name}\r\n{common}"
    if len(ends) == 1:
        yield f"{VERSION}\r\n{head}Content-Length: {len(http) + len(payload)}\r\n\r\n".encode() + http + payload
        return
    capture, running, start = uuid.uuid4().hex, hashlib.sha1(), 0
    for k, end in enumerate(ends, 1):
        block = payload[start:end]
        running.update(block)
        if k > 1:
            part = f"<urn:uuid:{uuid.uuid4()}>"
            head = f"WARC-Type: continuation\r\nWARC-Record-ID: {part}\r\nWARC-Segment-Origin-ID: {name}\r\nWARC-Date: {date}\r\n"
        if k == len(ends):
            head += f"WARC-Segment-Total-Length: {len(http) + len(payload)}\r\n"
        head += f"WARC-Segment-Number: {k}\r\nCapture-ID: {capture}\r\nRunning-Digest: {running.hexdigest()}\r\n"
        first = http if k == 1 else b""
        yield f"{VERSION}\r\n{head}Content-Length: {len(first) + len(block)}\r\n\r\n".encode() + first + block
        start = end


def write_archives(
    pages: DataFrame,
    path: str,
    record_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write every page as a capture into archives in the new folder ``path``.

    Among equal payloads of at least ``min_revisit_bytes`` the one with the
    largest id is written as response, the others as revisits that refer to it.
    A null payload is empty. Repeated rows are repeated captures; a page without
    an id is always a response.
    """
    content = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col(f"`{record_id}`").alias("id"), F.col(f"`{url}`").cast("string").alias("url"), content.alias("payload")
    ).withColumns({"sha1": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")})
    repeated = (
        captures.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    captures = captures.join(small_side(repeated, BROADCAST_PAYLOADS), "sha1", "left")
    revisit = (F.col("n_bytes") >= min_revisit_bytes) & (F.col("id") < F.col("original"))
    captures = captures.select(
        F.col("id").cast("string").alias("id"),
        "url",
        "n_bytes",
        base32_sha1(F.col("sha1")).alias("digest"),
        F.when(revisit, F.col("original").cast("string")).alias("refers_to"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns("payload").to_pylist()
            out, size = [], 0
            for row, content in zip(rows, batch.column("payload"), strict=True):
                for record in _records(row, memoryview(content.as_buffer()), date, chunk_bytes):
                    out.append(record)
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.record_batch([pa.array(out, pa.binary())], ["record"])
                        out, size = [], 0
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    records = captures.mapInArrow(encode, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of all archives in ``path``: one row per record of an archive.

    ``record_id``, ``url``, ``record_type``, ``refers_to`` and ``payload_digest`` are null in continuations;
    ``payload_bytes`` is the length that the page was served with; ``capture``, ``chunk`` and ``running_digest``
    belong to payloads of several chunks and are null in others.
    """
    lines = spark.read.option("lineSep", f"{VERSION}\r\n").text(path).where("value != ''")
    lines = lines.select("value", F.substring_index("value", "\r\n\r\n", 1).alias("head"))

    def field(name: str, pattern: str = "([^\r\n]*)") -> Column:
        found = F.regexp_extract("head", f"(?:^|\n){name}: {pattern}", 1)
        return F.when(found != "", found)

    def name(header: str) -> Column:
        return F.url_decode(field(header, "<urn:record:([^>\r\n]*)>"))

    block = F.expr("substring(cast(value as binary), octet_length(head) + 5, n)")
    chunks = lines.select("value", "head", field("Content-Length").cast("int").alias("n"), field("WARC-Type").alias("kind"))
    chunks = chunks.select("head", "kind", block.alias("block"))
    http = F.when(F.col("kind") != "continuation", F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1))
    chunks = chunks.select("head", "kind", "block", http.alias("http"))
    return chunks.select(
        name("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("url"),
        F.when(F.col("kind") != "continuation", F.col("kind")).alias("record_type"),
        name("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(\\w+)").alias("payload_digest"),
        F.regexp_extract("http", "Content-Length: (\\d+)", 1).try_cast("long").alias("payload_bytes"),
        field("Capture-ID").alias("capture"),
        field("WARC-Segment-Number").cast("int").alias("chunk"),
        field("Running-Digest").alias("running_digest"),
        F.expr("if(http is null, block, substring(block, octet_length(http) + 5))").alias("payload"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each capture whose chunks arrive in order; checks every running digest."""
    current, sha1, size = None, None, 0
    names = ["capture", "n_bytes", "sha1"]
    for batch in batches:
        out = []
        columns = (batch.column(c) for c in ("capture", "running_digest", "payload"))
        for capture, running, payload in zip(*columns, strict=True):
            if capture.as_py() != current:
                if sha1:
                    out.append((current, size, sha1.hexdigest()))
                current, sha1, size = capture.as_py(), hashlib.sha1(), 0
            block = payload.as_buffer()
            sha1.update(block)
            size += len(block)
            if sha1.hexdigest() != running.as_py():
                raise ValueError(f"capture {current}: a chunk is damaged or missing")
        yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)] if out else _NO_DIGESTS, names)
    if sha1:
        yield pa.record_batch([pa.array([current]), pa.array([size]), pa.array([sha1.hexdigest()])], names)


_NO_DIGESTS = [pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.string())]


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in ``path``, with length and digest computed from the stored payload.

    A revisit stores no payload; its length and digest are those recorded with it.
    """
    chunks = read_chunks(spark, path)
    columns = ["record_id", "url", "record_type", "refers_to"]
    stored = F.col("record_type") == "response"
    short = chunks.where("capture is null").select(
        *columns,
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, base32_sha1(F.sha1("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )
    long = chunks.where("capture is not null")
    ordered = (
        long.select("capture", "chunk", "running_digest", "payload")
        .repartition("capture")
        .sortWithinPartitions("capture", "chunk")
    )
    digests = ordered.mapInArrow(_digests, "capture string, n_bytes long, sha1 string")
    long = long.where("chunk = 1").select("capture", *columns).join(digests, "capture")
    long = long.select(*columns, F.col("n_bytes").alias("payload_bytes"), base32_sha1(F.col("sha1")).alias("payload_digest"))
    return short.unionByName(long)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into archives and report every capture as it is read back."""
    path = shared_work_dir(spark, "warc")
    write_archives(table(spark, folder, "pages"), path)
    return read_captures(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
