"""Words of whole Arrow batches of texts, found and hashed with numpy.

Texts are read as UTF-8 bytes. A byte table says which bytes belong to words
and what A-Z turn into, so that no text is split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; only a single longer text takes more.
BLOCK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def byte_table(separators: str) -> np.ndarray:
    """For every byte: 0 for ``separators``, else the byte with A-Z in lower case.

    Only ASCII characters can be separators; all bytes of other characters are word bytes.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255  # in no UTF-8 text, so it can stand in for NUL
    table[[ord(c) for c in separators]] = 0
    return table


# Words between ASCII white space.
SPACED = byte_table(" \t\n\x0b\x0c\r")
# Words of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


@dataclass
class Texts:
    """Consecutive texts as one byte array; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def read_texts(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; null is the empty text."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows whose texts have at most ``max_bytes`` together, or are a single text."""
    offsets = read_texts(batch.column(column)).offsets
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        part = batch.slice(start, end - start)
        yield part, read_texts(part.column(column))
        start = end


@dataclass
class Words:
    """Words of several texts in order: hash, text number and byte range of each."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def counts(self, n_texts: int) -> np.ndarray:
        return np.bincount(self.text, minlength=n_texts)


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for k, base in enumerate((_BASE, inverse)):
            factors = np.full(n, base)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range; equal bytes have equal hashes anywhere."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def find_words(texts: Texts, table: np.ndarray) -> Words:
    """All words of the texts in the sense of a byte table; no word spans two texts."""
    data = table[texts.data]
    inside = data != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(texts.offsets))
    heads, tails = texts.offsets[filled], texts.offsets[filled + 1] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = hash_ranges(data, start, end)
    return Words(hashes, np.searchsorted(texts.offsets, start, "right") - 1, start, end)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _BASE
        out += hashes[k : k + n]
    return mix(out)
