"""Responses landed as they are; the source is a folder of files, so no server is needed."""

import datetime as dt
import os

import pytest

from fixture_day import DAY1, write_day
from starload.plans.load import load_day
from starload.sources.responses import land_responses

RUN = dt.datetime(2024, 3, 5, 22, 30, tzinfo=dt.timezone.utc)


def files(root):
    return {os.path.relpath(os.path.join(d, f), root): os.path.join(d, f) for d, _, names in os.walk(root) for f in names}


def test_bodies_are_stored_byte_for_byte(spark, tmp_path):
    bodies = {"a.json": b'{"data": [1', "b b.json": b"\xff\x00 no text\r\n", "c.json": b"", "d.json": b'{"data": [1'}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    addresses = {"orders": [f"file://{tmp_path}/{n}".replace(" ", "%20") for n in bodies]}
    root = str(tmp_path / "landing")
    got = land_responses(spark, addresses, root, RUN).orderBy("path").collect()
    folder = "raw_data/orders/year=2024/month=03/day=05"
    assert [r.path for r in got] == [f"{folder}/orders_223000_{k:08d}.json" for k in range(4)]
    assert [r.bytes for r in got] == [len(b) for b in bodies.values()]
    assert [open(f"{root}/{r.path}", "rb").read() for r in got] == list(bodies.values())
    assert set(files(root)) == {r.path for r in got}
    with pytest.raises(FileExistsError):
        land_responses(spark, addresses, root, RUN)


def test_a_failed_address_fails_its_entity_after_the_others(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"data": []}')
    good, bad = f"file://{tmp_path}/good.json", f"file://{tmp_path}/missing.json"
    with pytest.raises(Exception, match="failed entities: orders .*missing.json.*; products") as error:
        land_responses(spark, {"orders": [bad, good], "products": [bad], "customers": [good]}, str(tmp_path / "landing"), RUN)
    assert "customers" not in str(error.value).split("failed entities", 1)[1].split("\n")[0]
    kept = sorted(os.path.basename(f) for f in files(str(tmp_path / "landing")))
    assert kept == ["customers_223000_00000000.json", "orders_223000_00000001.json"]


def test_landed_responses_load(spark, tmp_path):
    write_day(str(tmp_path / "source"), "2024-03-04", DAY1)
    addresses = {f.split("/")[1]: [f"file://{path}"] for f, path in files(str(tmp_path / "source")).items()}
    land_responses(spark, addresses, str(tmp_path / "landing"), RUN)
    counts = dict(map(tuple, load_day(spark, str(tmp_path / "landing"), str(tmp_path / "star"), "2024-03-05").collect()))
    assert counts["fact_orders"] == 3
