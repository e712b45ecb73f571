"""Surrogate keys that clash: every member keeps a key of its own, also through loads."""

import pytest
from pyspark.sql import functions as F

from fixture_day import DAY1, day2, write_day
from starload.functions import keys
from starload.operators import dimensions
from starload.operators.registry import register_members
from starload.plans import load
from starload.plans.load import load_day, read_star

ATTRS = ["city", "country"]
SCHEMA = "city string, country string"
FIRST = [("Lyon", "F"), ("Nice", "F"), ("Bonn", "D"), (None, "F"), (None, None), ("Köln", None), ("Lyon", "F")]


def as_dict(register):
    return {(r.city, r.country): r.member_key for r in register.collect()}


def test_registered_keys_are_unique_and_stay(spark):
    proposed = F.coalesce(F.char_length("city"), F.lit(0))
    first = register_members(None, spark.createDataFrame(FIRST, SCHEMA), ATTRS, proposed)
    got = as_dict(first)
    assert len(got) == first.count() == 6 and len(set(got.values())) == 6
    assert sum(k == 4 for k in got.values()) == 1 and sum(k == 0 for k in got.values()) == 1
    later = spark.createDataFrame([("Lyon", "F"), ("Rome", "I"), ("Ulm", "D")], SCHEMA)
    second = as_dict(register_members(first, later, ATTRS, proposed))
    assert got.items() <= second.items() and len(set(second.values())) == 8 and second["Ulm", "D"] == 3
    assert as_dict(register_members(register_members(first, later, ATTRS, proposed), later, ATTRS, proposed)) == second


@pytest.fixture
def weak_keys(monkeypatch):
    """Members get one of two keys, so that they clash."""

    def weak(*attrs):
        return F.pmod(keys.surrogate_key(*attrs), F.lit(1))

    monkeypatch.setattr(dimensions, "surrogate_key", weak)
    monkeypatch.setattr(load, "surrogate_key", weak)


def test_clashing_members_load_and_keep_their_keys(spark, tmp_path, weak_keys):
    raw, star = str(tmp_path / "raw"), str(tmp_path / "star")
    write_day(raw, "2024-03-05", DAY1)
    write_day(raw, "2024-03-06", day2())
    seen = []
    for day in ("2024-03-05", "2024-03-06"):
        load_day(spark, raw, star, day)
        tables = read_star(spark, star)
        seen.append({r.city: r.location_key for r in tables["dim_location"].collect()})
        cities = tables["fact_orders"].join(tables["dim_location"], "location_key").select("row_id", "city").collect()
        assert {r.row_id: r.city for r in cities if r.row_id < 4} == {1: "Lyon", 2: "Lyon", 3: "Singapore"}
        profiles = tables["fact_orders"].join(tables["dim_order_profile"], "profile_key").select("row_id", "market").collect()
        assert {r.row_id: r.market for r in profiles if r.row_id < 4} == {1: "EU", 2: "EU", 3: "APAC"}
    assert seen[0] == seen[1] and len(set(seen[0].values())) == 2
