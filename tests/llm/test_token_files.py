"""Token files against the tokenizer itself, and reads of parts of them."""

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus import SCHEMA, odd_docs, odd_rows
from starload.llm import token_files
from starload.llm.tokens import read_texts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_files.default_tokenizer())


def library_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]


def test_files_hold_the_ids_of_every_text_in_order(spark, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs(spark), path, token_files.default_tokenizer(), metadata=["source", "kept"])
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    place = 0
    for r in got:
        assert (r.start, r.n_tokens) == (place, len(r.ids))
        place += r.n_tokens
    keys = [r.key for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    expected = sorted((str(k), library_ids(tokenizer, t), str(s)) for k, t, _, s, _ in odd_rows())
    assert sorted((str(r.key), r.ids, str(r.meta.source)) for r in got) == expected
    assert {r.meta.kept for r in got} == {"extra"}


def test_long_texts_are_cut_only_at_white_space(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 50)
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 20)
    # Invented texts with words longer than a block, all kinds of white space and control tokens.
    texts = ["It's " * 40 + "w" * 120 + " end\x0bof\x85line wide ", "", "x" * 130, "<|endoftext|> Σας é ́a", " \n" * 60]
    encoder = token_files.WordEncoder(tokenizer.to_str())
    for some in ([t] for t in texts):
        ids, lengths = encoder.encode(read_texts(pa.array(some)))
        assert ids.tolist() == [i for t in some for i in library_ids(tokenizer, t)[:-1]]
        assert lengths.tolist() == [len(library_ids(tokenizer, t)) - 1 for t in some]


def test_a_range_of_places_crosses_documents(spark, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_docs(spark), path, token_files.default_tokenizer())
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    every = [i for r in rows for i in r.ids]
    for start, end in [(0, 5), (150, 900), (len(every) - 3, len(every) + 10), (7, 7), (len(every), len(every) + 5)]:
        got = token_files.read_places(spark, path, start, end).orderBy("start").collect()
        assert [i for r in got for i in r.ids] == every[start:end]


def test_encodings_and_page_indexes(spark, tmp_path):
    path = str(tmp_path / "tokens")
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("some words"), "id").alias("text"))
    token_files.write_token_files(docs.coalesce(1), path, token_files.default_tokenizer())
    files = [pq.ParquetFile(f).metadata for f in glob.glob(os.path.join(path, "documents", "*.parquet"))]
    groups = [m.row_group(g) for m in files for g in range(m.num_row_groups)]
    columns = {g.column(c).path_in_schema: g.column(c) for g in groups for c in range(g.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["key"].encodings and "DELTA_BINARY_PACKED" in columns["place"].encodings
    assert columns["ids.list.element"].has_dictionary_page
    assert all(c.has_offset_index and c.has_column_index for n, c in columns.items() if n != "ids.list.element")


def test_documents_of_a_folder(spark, tokenizer, tmp_path):
    rows = [(3, "Three words here", "en", "a", 0), (1, None, "en", "a", 0), (2, "It's 42!", None, None, 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = token_files.document_token_files(spark, str(tmp_path))
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows):
        ids = library_ids(tokenizer, text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got.collect())) == expected


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), path, token_files.default_tokenizer())
    assert token_files.read_token_files(spark, path).count() == 0
    assert token_files.read_places(spark, path, 0, 10).count() == 0
