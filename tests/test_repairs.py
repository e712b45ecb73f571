"""Recovery of quarantined lines and stand-ins for missing members, on a hand-sized day and the sf0.01 tables."""

import json

import pytest
from pyspark.sql import functions as F

from fixture_day import DAY1, write_day
from starload.cli import main
from starload.plans import repairs
from starload.plans.changes import fact_changes
from starload.plans.load import load_day
from starload.sources.tables import read_table


def whole(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def shipped_twice(spark, tmp_path):
    """A star whose order O1 has two shipments, so that its lines 1 and 2 are in quarantine."""
    tables = json.loads(json.dumps(DAY1))
    tables["shipping"].append({**tables["shipping"][0], "City": "Nice", "Shipping Cost": 3.0})
    tables["order_details"].append({**tables["order_details"][2], "Row ID": None})
    write_day(str(tmp_path / "raw"), "2026-01-05", tables)
    return str(tmp_path / "raw"), str(tmp_path / "star")


def test_quarantined_lines_come_back_once(spark, shipped_twice):
    raw, star = shipped_twice
    load_day(spark, raw, star, "2026-01-05", record_changes=True)
    loaded, quarantine = read_table(spark, f"{star}/fact_orders"), read_table(spark, f"{star}/fact_quarantine")
    assert [r.row_id for r in loaded.collect()] == [3]
    recovered = repairs.recover_quarantined(spark, star, record_changes=True)
    assert sorted(r.row_id for r in recovered.collect()) == [1, 2]
    assert set(recovered.collect()) <= set(quarantine.collect())
    fact = read_table(spark, f"{star}/fact_orders")
    assert whole(fact) == whole(loaded.unionByName(recovered))
    assert [r.row_id for r in read_table(spark, f"{star}/fact_quarantine").collect()] == [None]
    assert sorted(r.row_id for r in fact_changes(spark, star, after=1).collect()) == [1, 2]
    assert repairs.recover_quarantined(spark, star).isEmpty()
    load_day(spark, raw, star, "2026-01-05")
    repairs.recover_quarantined(spark, star)
    assert whole(read_table(spark, f"{star}/fact_orders")) == whole(fact)


def test_a_stopped_recovery_loses_no_row(spark, shipped_twice, monkeypatch):
    raw, star = shipped_twice
    load_day(spark, raw, star, "2026-01-05")
    write = repairs.write_table

    def stop_at_quarantine(df, path, *more):
        if path.endswith("quarantine"):
            raise RuntimeError("stopped")
        return write(df, path, *more)

    monkeypatch.setattr(repairs, "write_table", stop_at_quarantine)
    with pytest.raises(RuntimeError, match="stopped"):
        repairs.recover_quarantined(spark, star)
    fact = whole(read_table(spark, f"{star}/fact_orders"))
    monkeypatch.undo()
    assert sorted(r.row_id for r in repairs.recover_quarantined(spark, star).collect()) == [1, 2]
    assert whole(read_table(spark, f"{star}/fact_orders")) == fact


def test_recovery_completes_the_fact(spark, sf, tmp_path):
    recovered = repairs.quarantine_recovery(spark, sf, str(tmp_path / "star"))
    assert not recovered.isEmpty()
    details, shipping, headers = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("order_details", "shipping", "order_headers"))
    expected = details.join(shipping, "order_id", "left_semi").join(headers, "order_id", "left_semi")
    ids = [r.row_id for r in read_table(spark, str(tmp_path / "star" / "fact_orders")).select("row_id").collect()]
    assert sorted(ids) == sorted(r.row_id for r in expected.select("row_id").where("row_id IS NOT NULL").distinct().collect())


def test_members_without_a_record_get_a_row_until_it_arrives(spark, tmp_path):
    raw, star = str(tmp_path / "raw"), str(tmp_path / "star")
    first = json.loads(json.dumps(DAY1))
    first["customers"] = [c for c in first["customers"] if c["Customer ID"] != "C2"]
    write_day(raw, "2026-01-05", first)
    second = json.loads(json.dumps(DAY1))
    second["customers"] = [c for c in second["customers"] if c["Customer ID"] == "C2"]
    second["order_details"] = [line for line in second["order_details"] if line["Product ID"] != "P9"]
    write_day(raw, "2026-01-06", second)
    load_day(spark, raw, star, "2026-01-05")
    repairs.add_inferred_members(spark, star)
    before = repairs.named_members(spark, star)
    load_day(spark, raw, star, "2026-01-06")
    repairs.add_inferred_members(spark, star)
    got = whole(repairs.arrivals(before, repairs.named_members(spark, star)))
    assert got == [
        ("customer", "C1", False, False),
        ("customer", "C2", True, False),
        ("product", "P1", False, False),
        ("product", "P2", False, False),
        ("product", "P9", True, True),
    ]
    fact = read_table(spark, f"{star}/fact_orders")
    for name, key in repairs.NAMED_MEMBERS.values():
        members = read_table(spark, f"{star}/{name}")
        assert fact.join(members, key).count() == fact.where(F.col(key).isNotNull()).count()
    stand_in = read_table(spark, f"{star}/dim_product").where("inferred").first().asDict()
    assert {k for k, v in stand_in.items() if v is not None} == {"product_id", "inferred"}


def test_load_from_the_command_line_with_repairs(spark, shipped_twice):
    raw, star = shipped_twice
    assert main(["load-day", raw, star, "2026-01-05", "--recover", "--stand-ins"]) == 0
    assert sorted(r.row_id for r in read_table(spark, f"{star}/fact_orders").collect()) == [1, 2, 3]
    assert [r.product_id for r in read_table(spark, f"{star}/dim_product").where("inferred").collect()] == ["P9"]
