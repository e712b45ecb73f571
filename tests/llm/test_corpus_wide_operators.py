"""Operators that compare documents with each other, against brute force on small corpora."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpus import SCHEMA, WORD, odd_docs, odd_rows, sentences, words
from starload.llm import line_runs, near_duplicates, suffix_dedup
from starload.session import checkpoint_root
from starload.sources import fs


def shingles(text):
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def groups(texts):
    """The least key reachable by links, by comparing all pairs."""
    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in texts}


def near_copies():
    """Invented documents around the similarity limit: chains of edits and one large group."""
    draw, texts = random.Random(3), {}
    for family in range(6):
        text = " ".join(sentences(family, 8)).split()
        for _ in range(12):
            texts[len(texts)] = " ".join(text)
            for _ in range(draw.randint(0, 3)):
                text[draw.randrange(len(text))] = f"new{draw.randrange(1000)}"
    star = " ".join(sentences(99, 8)).split()
    for _ in range(60):
        own = list(star)
        for _ in range(draw.randint(0, 4)):
            own[draw.randrange(len(own))] = f"other{draw.randrange(1000)}"
        texts[len(texts)] = " ".join(own)
    return texts


def test_near_duplicate_groups_lose_no_link(spark):
    texts = near_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc: (r.n, r.component) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == groups(texts)


def test_near_duplicates_keep_no_copy_of_the_compared_sets(spark):
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-1]))], "doc_id long, text string")
    before = set(fs.list_dir_names(spark, checkpoint_root(spark)))
    assert [r.component for r in near_duplicates.near_duplicate_groups(docs).collect()] == [1, 1]
    left = set(fs.list_dir_names(spark, checkpoint_root(spark))) - before
    assert left and not [name for name in left if name.startswith(("starload-sets", "starload-pairs"))]


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_docs(spark)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == len(odd_rows())
    expected = groups({i: t for i, t, *_ in odd_rows() if i is not None})
    assert {r.doc: (r.n, r.component) for r in found if r.doc is not None} == expected
    assert [r.component for r in found if r.doc is None] == [expected[4][1]]
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids == Counter({c for _, c in expected.values()})
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_text_stays_of_every_group_whatever_its_keys(spark):
    apart = [" ".join(sentences(k, 4)) for k in range(6)]
    rows = [(None, apart[0]), (None, apart[1]), (None, apart[2] + " end"), (None, apart[2]), (7, apart[3]), (7, apart[4]), (8, apart[5]), (None, apart[5])]
    kept = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r.doc_id, r.text.removesuffix(" end")) for r in kept)
    assert got == Counter([(None, apart[0]), (None, apart[1]), (None, apart[2]), (7, apart[3]), (7, apart[4]), (8, apart[5])])


def later_copies(texts, least=10):
    """Numbers of the non-blank lines inside any run of enough words that an earlier place has."""
    lines = {k: [x for x in (t or "").split("\n") if x] for k, t in texts.items()}
    places = defaultdict(list)
    for k, own in lines.items():
        for i in range(len(own)):
            n = 0
            for j in range(i, min(len(own), i + 60)):
                n += len(WORD.findall(own[j]))
                if n >= least:
                    places[tuple(own[i : j + 1])].append((k, i))
    gone = defaultdict(set)
    for run, found in places.items():
        for k, i in found:
            if (k, i) > min(found):
                gone[k] |= set(range(i, i + len(run)))
    return {k: [x for i, x in enumerate(own) if i not in gone[k]] for k, own in lines.items()}


def test_later_copies_of_line_runs_are_deleted(spark):
    draw = random.Random(5)
    short = [" ".join(f"w{draw.randrange(6)}" for _ in range(draw.randint(1, 5))) for _ in range(12)]
    texts = {k: "\n".join(draw.choices([*short, "", "  "], k=draw.randint(0, 30))) for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: [x for x in r.cut.text.split("\n") if x] for r in line_runs.cut_repeated_lines(docs).collect()}
    assert got == later_copies(texts)


def test_line_runs_of_odd_rows(spark):
    docs = odd_docs(spark)
    cut = line_runs.cut_repeated_lines(docs).collect()
    assert len(cut) == len(odd_rows())
    assert all(r.cut.n_removed == 0 for r in cut if r.doc_id in (6, 7, 8, 9, 18))
    repeated = [r.cut for r in cut if r.doc_id == 1]
    assert len(repeated) == 2 and repeated[0] == repeated[1]
    shorter = line_runs.documents_without_repeats(docs)
    assert shorter.columns == docs.columns
    assert {6, 7, 8, 9, 18} <= {r.doc_id for r in shorter.collect()}
    assert line_runs.documents_without_repeats(docs.limit(0)).count() == 0


def without_repeated_strings(texts, size=suffix_dedup.STRING_BYTES):
    starts = defaultdict(list)
    for k, text in enumerate(texts):
        for i in range(len(text) - size + 1):
            starts[text[i : i + size]].append((k, i))
    gone = [bytearray(len(t)) for t in texts]
    for found in starts.values():
        if len(found) > 1:
            for k, i in found:
                gone[k][i : i + size] = b"\1" * size
    out = []
    for text, mask in zip(texts, gone, strict=True):
        runs = sum(1 for i, m in enumerate(mask) if m and not (i and mask[i - 1]))
        kept = bytes(c for c, m in zip(text, mask, strict=True) if not m)
        out.append((len(text), sum(mask), runs, hashlib.sha256(kept).hexdigest()))
    return out


def spliced():
    """Invented texts from a few long passages cut at any place, so that repeats begin and end anywhere."""
    draw = random.Random(8)
    passages = [" ".join(sentences(k, 20)) for k in range(5)]
    rows = []
    for k in range(50):
        parts = []
        for _ in range(draw.randint(1, 4)):
            p = draw.choice(passages)
            a = draw.randrange(len(p) - 500)
            parts += [p[a : a + draw.randint(100, 900)], f" own{k} " * draw.randint(0, 2)]
        rows.append((k, "".join(parts)))
    return rows


@pytest.mark.parametrize("make", [spliced, lambda: [r[:2] for r in odd_rows()]])
def test_repeated_strings_are_removed_exactly(spark, make):
    rows = make()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = suffix_dedup.cut_repeated_strings(docs).collect()
    expected = without_repeated_strings([(t or "").encode() for _, t in rows])
    assert Counter((r.doc_id, r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans, r.cut.kept_sha256) for r in got) == Counter(
        (k, *e) for (k, _), e in zip(rows, expected, strict=True)
    )


def test_suffix_dedup_keeps_columns_and_empty_tables(spark):
    docs = odd_docs(spark)
    assert set(docs.columns) == set(suffix_dedup.cut_repeated_strings(docs).columns)
    assert suffix_dedup.cut_repeated_strings(docs.limit(0)).count() == 0


def test_deep_shallow_order_sorts_within_groups():
    draw = np.random.default_rng(1)
    strings = draw.integers(0, 2, (300, 64), dtype=np.uint8)
    strings[:200, :40] = 1
    strings[100:120] = strings[0]
    group = draw.integers(0, 3, 300)
    order = suffix_dedup.deep_shallow_order(group, strings)
    ordered = [(group[i], strings[i].tobytes()) for i in order]
    assert ordered == sorted(ordered) and sorted(order) == list(range(300))


def test_rows_without_schema_surprises(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    assert near_duplicates.one_of_each_group(docs).schema.names == docs.schema.names
