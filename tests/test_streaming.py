"""Streams driven to completion with availableNow triggers, stopped and restarted from their checkpoints."""

import datetime as dt
import json
import os
from starload.streaming.customers import current_customers, start_customer_upsert


def _land(root, name, body, landed):
    folder = os.path.join(root, "year=2026", "month=12", "day=29")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write(body)
    ts = landed.timestamp()
    os.utime(path, (ts, ts))


def test_customer_upsert_latest_landed_record_wins(spark, tmp_path):
    root = str(tmp_path / "raw_data" / "customers")
    table, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    t = lambda h: dt.datetime(2026, 12, 29, h, 0, tzinfo=dt.timezone.utc)
    # Customer records below are made up for the test.
    first = {"data": [{"Customer ID": "C1", "Customer Name": "Ana", "Segment": "Consumer"},
                      {"Customer ID": "C2", "Customer Name": "Bo"}]}
    later = {"data": [{"Customer ID": "C1", "Customer Name": "Ana Maria", "Segment": "Corporate"}]}
    _land(root, "customers_061500_0.json", json.dumps(first), t(6))
    start_customer_upsert(spark, root, table, ckpt).awaitTermination()
    _land(root, "customers_093000_0.json", json.dumps(later), t(9))
    _land(root, "customers_093000_1.json", '{"data": [{"Customer ID": "C3"', t(9))  # cut off, made up for the test
    start_customer_upsert(spark, root, table, ckpt).awaitTermination()
    got = {r["customer_id"]: (r["customer_name"], r["segment"]) for r in current_customers(spark, table).collect()}
    assert got == {"C1": ("Ana Maria", "Corporate"), "C2": ("Bo", None)}
    rejected = spark.read.parquet(table + "_rejected").collect()
    assert [r["problem"] for r in rejected] == ["malformed_json"]
