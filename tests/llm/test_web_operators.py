"""WARC archives and url verdicts, against plain Python on small tables."""

import base64
import hashlib
from collections import Counter, defaultdict

import pytest

from starload.llm import url_filter, warc
from starload.session import shared_work_dir

PAGES = "page_id long, url string, html string, record string"


def page_rows():
    """Invented pages: equal, empty, null and long payloads, and bytes that look like an archive's own."""
    nested = "before\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc WARC/1.1"
    rows = [(1, "http://a.example/é x", "same"), (2, None, "same"), (3, "http://b.example/WARC/1.1", None), (4, "x", "")]
    rows += [(5, "u\r\nInjected: yes", nested), (6, "u", nested), (7, "u", "é" * 5000), (8, "u", "\r\n\r\n"), (9, "u", "WARC/1.1")]
    return [(*r, "extra") for r in [*rows, rows[0]]]


@pytest.mark.parametrize("chunk", [warc.CHUNK_BYTES, 7, 1000])
@pytest.mark.parametrize("split", ["128m", "300b"])
def test_archives_read_back_exactly(spark, chunk, split):
    path = shared_work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(page_rows(), PAGES).repartition(2), path, chunk_bytes=chunk)
    largest = defaultdict(int)
    for i, _, html, _ in page_rows():
        largest[html or ""] = max(i, largest[html or ""])
    expected = Counter()
    for i, _, html, _ in page_rows():
        content, last = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
        expected[str(i), len(content), digest, *(("response", None) if i == last else ("revisit", str(last)))] += 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        rows = warc.read_captures(spark, path).collect()
        payloads = {r.record_id: r.payload for r in warc.read_chunks(spark, path).collect() if r.record_type == "response"}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    got = Counter((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    assert got == expected
    if chunk == warc.CHUNK_BYTES:
        assert payloads["7"].decode() == "é" * 5000


def test_empty_table_of_pages(spark):
    path = shared_work_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.read_captures(spark, path).count() == 0


def test_listed_rules_fit_hosts_subdomains_and_path_starts(spark):
    cases = {
        "http://EXAMPLE.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/de/?q=/en/": ("a.example.net", "/de/", "net/", "block"),
        "x://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "x://b.example.com/de/1#top": ("b.example.com", "/de/1", "example.com/de/", "block"),
        "x://some.net": ("some.net", "", None, "allow"),
        "x://some.org/fr/a://b.net/": ("some.org", "/fr/a://b.net/", "org/fr/", "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "x://?a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(urls.unionAll(urls)).distinct().collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(urls.limit(0)).count() == 0


def test_templates_learn_from_listed_urls(spark):
    rows = [(i, f"x://shop.test/item/{i}/{'buy' if i % 2 else 'about'}") for i in range(200)]
    rows += [(1000 + i, f"x://shop.test/news/{i}") for i in range(50)]
    rules = [(f"shop.test/item/{i}/buy", "block") for i in range(1, 60, 2)] + [(f"shop.test/item/{i}/about", "allow") for i in range(0, 60, 2)]
    urls = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(urls, rules=rules).collect()}
    assert {got[i] for i in range(61, 200, 2)} == {"block"}
    assert {got[i] for i in [*range(60, 200, 2), *range(1000, 1050)]} == {"allow"}


def test_urls_without_labelled_relatives_are_allowed(spark):
    rows = [(i, f"x://bad.test/{i}") for i in range(90)] + [(100 + i, f"x://new.test/page/{i}") for i in range(30)]
    rows += [(200, "x://new.test"), (201, "x://bad.test.other/")]
    urls = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(urls, rules=[("bad.test/", "block")]).collect()}
    assert got == {i: "block" if i < 100 else "allow" for i, _ in rows}


def test_branches_far_down_are_judged_apart(spark):
    rows = [(i, f"x://shop.test/a/b/c/d/{i}/{'buy' if i % 2 else 'about'}") for i in range(200)]
    rules = [(f"shop.test/a/b/c/d/{i}/{'buy' if i % 2 else 'about'}", "block" if i % 2 else "allow") for i in range(60)]
    urls = spark.createDataFrame([*rows, (900, "x://shop.test/a/b/c/" + "e/" * 500)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(urls, rules=rules).collect()}
    assert got == {i: "block" if i % 2 else "allow" for i in [*range(200), 900]}
