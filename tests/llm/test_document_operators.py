"""Operators that judge or score one document at a time, against plain Python on small corpora."""

import math
from collections import Counter

import numpy as np
import pytest

from corpus import SCHEMA, WORD, lower, odd_docs, odd_rows, sentences, words
from starload.llm import byte_classifier, byte_model, decontamination, host_rules


def measures(text):
    text = text or ""
    found = WORD.findall(text)
    grams = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    times = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_match_plain_python(spark):
    docs = odd_docs(spark)
    measured = host_rules.measure(docs)
    assert measured.columns == [*(c for c in docs.columns if c != "rules"), "rules"]
    got = Counter((r.doc_id, *r.rules) for r in measured.collect())
    assert got == Counter((r[0], *measures(r[1])) for r in odd_rows())


def test_documents_of_a_bad_host_are_rejected(spark):
    good, bad = " ".join(sentences(1, 10)), "too short"
    rows = [(i, good, "en", "fine", 0) for i in range(40)] + [(100 + i, bad if i else good, "en", "poor", 0) for i in range(40)]
    rows += [(200, good, "en", None, 0), (201, bad, "en", "fine", 0)]
    kept = {r.doc_id for r in host_rules.passing_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {*range(40), 200}


def test_one_failure_does_not_condemn_a_small_host(spark):
    good = " ".join(sentences(1, 10))
    rows = [(i, good, "en", f"h{i % 20}", 0) for i in range(400)] + [(900, "short", "en", "new", 0), (901, good, "en", "new", 0)]
    kept = {r.doc_id for r in host_rules.passing_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert 901 in kept and 900 not in kept


def contamination(text, windows):
    found = decontamination_words(text)
    hit, items = set(), set()
    for n in {len(w) for w in windows}:
        for i in range(len(found) - n + 1):
            if owners := windows.get(tuple(found[i : i + n])):
                hit |= set(range(i, i + n))
                items |= owners
    return len(found), len(hit), sorted(items)


def decontamination_words(text):
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in lower(text)).split(" ")


@pytest.mark.parametrize("block", [decontamination.BENCHMARK_BLOCK_BYTES, 300])
def test_benchmark_matches_are_complete(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block)
    shared = " ".join(sentences(2, 6)).split()
    items = [("a", " ".join(shared[5:30])), ("b", "Two, words!"), ("c", None), ("d", "... !"), ("b", " ".join(shared[40:52])), ("e", "absent " * 12)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        found = [w for w in decontamination_words(text) if w]
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    docs = odd_docs(spark)
    found = decontamination.find_matches(docs, benchmark)
    assert found.columns == [*(c for c in docs.columns if c != "overlap"), "overlap"]
    rows = found.collect()
    assert len(rows) == len(odd_rows())
    for r in rows:
        own = " ".join(w for w in decontamination_words(r.text) if w)
        n, hit, owners = contamination(own, windows) if own else (0, 0, [])
        assert (r.overlap.n_words, r.overlap.n_hit, r.overlap.items) == (n, hit, owners)
    clean = decontamination.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(r.overlap.n_hit == 0 for r in rows)


def test_longest_match_and_its_place(spark):
    text = "before it one two three four five six seven eight nine ten eleven twelve after"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    item = "Start one two three four five six seven eight nine ten eleven twelve"
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    (row,) = decontamination.find_matches(docs, benchmark).collect()
    assert [tuple(m) for m in row.overlap.matches] == [("q", 1, 2, 12)]


def test_classifier_learns_from_junk_later_in_the_text(spark):
    rows = []
    for i in range(300):
        text = " ".join(sentences(i, 30))
        junk = i % 3 == 0
        rows.append((i, text[: len(text) // 2] + text[len(text) // 2 :].replace(" ", "## " if junk else " "), 0 if junk else 1))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, label int")
    network = byte_classifier.train(docs.where("doc_id < 200"), labels.where("doc_id < 200"))
    got = {r.doc_id: r.score for r in byte_classifier.score(docs, network).collect()}
    assert np.mean([(got[i] >= 0.5) == label for i, _, label in rows if i >= 200]) > 0.95


def test_classifier_scores_odd_rows_and_empty_tables(spark):
    docs = odd_docs(spark)
    network = byte_classifier.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    scored = byte_classifier.score(docs, network)
    assert scored.columns == [c for c in docs.columns if c not in ("text", "score")] + ["score"]
    rows = scored.collect()
    assert len(rows) == len(odd_rows()) and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (6, 7, 18)}) == 1
    assert byte_classifier.score(docs.limit(0), network).collect() == []


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(byte_model, "FREQUENT_WORDS", 5)
    docs = spark.createDataFrame([r[:2] for r in odd_rows()], "doc_id long, text string").repartition(3)
    train = docs.where("doc_id % 2 = 1")
    counts = Counter()
    for i, text, *_ in odd_rows():
        if i is not None and i % 2:
            counts.update([*words(text), None])
    total = sum(counts.values())
    got = byte_model.score_texts(docs, byte_model.count_corpus(train).persist()).collect()
    expected = Counter()
    for i, text, *_ in odd_rows():
        tokens = [*words(text), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        expected[i, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 for r in got)
    known = {r.doc_id: r.score for r in got}
    assert known[1] > known[2]


def test_context_tree_is_a_distribution_and_learns(spark):
    docs = spark.createDataFrame([(" ".join(sentences(i, 20)),) for i in range(20)], "text string")
    tree = byte_model.fit_tree(byte_model.count_corpus(docs), max_contexts=50)
    assert np.allclose((10 ** tree.log10.astype(float)).sum(1), 1, atol=1e-5)
    empty = byte_model.fit_tree(byte_model.count_corpus(docs.limit(0)))
    assert np.allclose(10 ** empty.log10.astype(float), 1 / 256)


def test_rare_contexts_count_in_full(spark):
    docs = spark.createDataFrame([r[:2] for r in odd_rows()], "doc_id long, text string").where("doc_id IS NOT NULL")
    counts = byte_model.count_corpus(docs.where("doc_id % 2 = 1")).persist()
    whole = {r.doc_id: r.score for r in byte_model.score_texts(docs, counts).collect()}
    for most in (0, 40):
        got = {r.doc_id: r.score for r in byte_model.score_texts(docs, counts, max_contexts=most).collect()}
        assert got.keys() == whole.keys()
        assert np.allclose([got[i] for i in whole], list(whole.values()), rtol=1e-5)
