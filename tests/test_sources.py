import json

import pytest

from starload.sources.http import fetch_documents, read_http_json


def test_http_json_source_reads_all_records_and_fails_on_bad_documents(spark, tmp_path):
    # Documents below are made up for the test; file:// URLs stand in for HTTP.
    docs = [
        {"data": [{"Row ID": 1, "Sales": 2.5, "Order ID": "O1"}, {"Row ID": 2, "Order ID": "O1"}]},
        {"data": []},
        {"data": [{"Row ID": 3, "Sales": "4.25", "Order ID": "O2"}]},
    ]
    urls = []
    for i, d in enumerate(docs):
        p = tmp_path / f"doc {i}.json"
        p.write_text(json.dumps(d))
        urls.append("file://" + str(p).replace(" ", "%20"))
    rows = read_http_json(spark, urls).collect()
    assert sorted(r["row_id"] for r in rows) == [1, 2, 3]
    assert {r["row_id"]: r["order_id"] for r in rows} == {1: "O1", 2: "O1", 3: "O2"}
    bad = tmp_path / "bad.json"
    bad.write_text('{"detail": "error"}')
    with pytest.raises(Exception, match="bad.json"):
        read_http_json(spark, urls + ["file://" + str(bad)]).collect()
    with pytest.raises(Exception, match="missing.json"):
        read_http_json(spark, ["file://" + str(tmp_path / "missing.json")]).collect()


def test_a_task_fetches_several_documents(spark, tmp_path):
    for i in range(100):
        (tmp_path / f"{i}.json").write_text(f"body {i}")
    urls = [f"file://{tmp_path}/{i}.json" for i in range(100)]
    docs = fetch_documents(spark, urls)
    assert docs.rdd.getNumPartitions() < 50
    assert sorted(map(tuple, docs.collect())) == sorted((u, f"body {i}") for i, u in enumerate(urls))
    assert fetch_documents(spark, urls[:3]).rdd.getNumPartitions() == 3
