import datetime as dt
import os

import pytest

from fixture_day import DAY1, day2, write_day
from starload.plans import retail
from starload.plans.load import load_day, load_replay, read_star
from starload.sources.landing import SnapshotError, parse_day


@pytest.fixture()
def roots(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "star")


def test_day_one_builds_the_expected_star(spark, roots):
    raw, star = roots
    write_day(raw, "2024-03-05", DAY1)
    counts = {r[0]: r[1] for r in load_day(spark, raw, star, "2024-03-05").collect()}
    tables = read_star(spark, star)
    assert sorted(r[0] for r in tables["dim_customer"].select("customer_id").collect()) == ["C1", "C2"]
    assert sorted(r[0] for r in tables["dim_product"].select("product_id").collect()) == ["P1", "P2"]
    assert tables["dim_location"].count() == 2
    assert tables["dim_location"].where("state IS NULL").count() == 1
    profiles = {tuple(r) for r in tables["dim_order_profile"].select(*retail.PROFILE_ATTRS).collect()}
    assert profiles == {("High", "EU", "Air"), ("Low", "APAC", "Sea")}
    fact = {r["row_id"]: r for r in tables["fact_orders"].collect()}
    assert sorted(fact) == [1, 2, 3]
    assert fact[1]["returned"] == 1 and fact[2]["returned"] == 1 and fact[3]["returned"] == 0
    assert fact[2]["product_id"] == "P9"
    assert fact[3]["shipping_cost"] == 4.0
    assert counts["fact_quarantine"] == 0


def test_fact_keys_agree_with_dimensions(spark, roots):
    raw, star = roots
    write_day(raw, "2024-03-05", DAY1)
    load_day(spark, raw, star, "2024-03-05")
    t = read_star(spark, star)
    joined = t["fact_orders"].join(t["dim_location"], "location_key").join(t["dim_order_profile"], "profile_key")
    assert joined.count() == t["fact_orders"].count()


def test_second_day_updates_keeps_and_holds_keys(spark, roots):
    raw, star = roots
    write_day(raw, "2024-03-05", DAY1)
    load_day(spark, raw, star, "2024-03-05")
    keys_before = {tuple(r) for r in read_star(spark, star)["dim_location"].collect()}
    write_day(raw, "2024-03-06", day2())
    load_day(spark, raw, star, "2024-03-06")
    t = read_star(spark, star)
    assert t["dim_product"].where("product_id = 'P1'").first()["product_name"] == "Standing Desk"
    assert t["dim_customer"].where("customer_id = 'C2'").count() == 1
    fact = {r["row_id"]: r["returned"] for r in t["fact_orders"].collect()}
    assert fact == {1: 0, 2: 0, 3: 0, 6: 0}
    assert {tuple(r) for r in t["dim_location"].collect()} == keys_before


def test_replaying_a_day_changes_nothing(spark, roots):
    raw, star = roots
    write_day(raw, "2024-03-05", DAY1)
    report = load_replay(spark, raw, star, "2024-03-05").collect()
    assert all(r["rows_first"] == r["rows_second"] and r["changed_rows"] == 0 for r in report)


def test_latest_run_wins_and_repeated_runs_never_multiply_rows(spark, roots):
    raw, star = roots
    write_day(raw, "2024-03-05", DAY1, run="061500")
    later = dict(DAY1)
    later["products"] = [dict(p, **{"Product Name": "Renamed"}) for p in DAY1["products"]]
    write_day(raw, "2024-03-05", {"products": later["products"]}, run="093000")
    load_day(spark, raw, star, "2024-03-05")
    names = {r[0] for r in read_star(spark, star)["dim_product"].select("product_name").collect()}
    assert names == {"Renamed"}
    assert read_star(spark, star)["fact_orders"].count() == 3


def test_missing_and_invalid_entities_fail_before_writing(spark, roots):
    raw, star = roots
    partial = {k: v for k, v in DAY1.items() if k != "returned"}
    write_day(raw, "2024-03-05", partial)
    path = os.path.join(raw, "raw_data", "shipping", "year=2024", "month=03", "day=05", "shipping_061500_00000000.json")
    with open(path, "w", encoding="utf-8") as out:
        out.write('{"data": [{"Order ID": "O1", "Ci')  # a cut-off file, made up for the test
    with pytest.raises(SnapshotError) as err:
        load_day(spark, raw, star, "2024-03-05")
    assert "returned" in str(err.value) and "shipping" in str(err.value)
    assert read_star(spark, star) == {}


def test_empty_returns_load_with_the_declared_schema(spark, roots):
    raw, star = roots
    d = dict(DAY1)
    d["returned"] = []
    write_day(raw, "2024-03-05", d)
    load_day(spark, raw, star, "2024-03-05")
    assert {r["returned"] for r in read_star(spark, star)["fact_orders"].collect()} == {0}


def test_day_argument_parsing():
    assert parse_day("2026-1-5") == dt.date(2026, 1, 5)
    for bad in ["2026-13-01", "", None, "yesterday"]:
        with pytest.raises(ValueError):
            parse_day(bad)


def test_cli_exits_with_status_one_without_a_day():
    from starload.cli import main

    assert main(["load-day", "/raw", "/star"]) == 1
    assert main(["load-day", "/raw", "/star", "2026-13-01"]) == 1


def test_the_last_load_wins_even_for_an_older_day(spark, roots):
    raw, star = roots
    write_day(raw, "2024-03-05", DAY1)
    write_day(raw, "2024-03-06", day2())
    load_day(spark, raw, star, "2024-03-06")
    load_day(spark, raw, star, "2024-03-05")
    t = read_star(spark, star)
    assert t["dim_product"].where("product_id = 'P1'").first()["product_name"] == "Desk"
    assert {r["row_id"] for r in t["fact_orders"].collect()} == {1, 2, 3, 6}


def test_cli_stream_load_needs_its_folders():
    from starload.cli import main

    assert main(["stream-load", "/raw", "/star"]) == 1
    assert main(["unknown"]) == 1
