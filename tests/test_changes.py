"""Recorded changes of loads, the summary that follows them, and loads of large files."""

import pytest

from fixture_day import DAY1, day2, write_day
from starload.plans import retail
from starload.plans.changes import fact_changes, refresh_sales_summary, sales_summary
from starload.plans.load import load_day, read_star, same_tables
from starload.sources import landing


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Two days and the second again, with the summary after each load."""
    base = tmp_path_factory.mktemp("changes")
    raw, star = str(base / "landing"), str(base / "star")
    write_day(raw, "2024-03-05", DAY1)
    write_day(raw, "2024-03-06", day2())
    summaries = []
    for day in ("2024-03-05", "2024-03-06", "2024-03-06"):
        load_day(spark, raw, star, day, record_changes=True)
        refresh_sales_summary(spark, star)
        summaries.append(sorted(map(tuple, sales_summary(spark, star).collect())))
    return raw, star, summaries


def test_summary_follows_the_fact(spark, loaded):
    _, star, summaries = loaded
    retail.register_star(read_star(spark, star))
    counted = sorted(map(tuple, spark.sql(retail.STAR_SALES_SUMMARY_SPARK_SQL).collect()))
    assert [r[:-1] for r in summaries[2]] == counted
    assert summaries[1] == summaries[2]
    assert {r[0]: r[-1] for r in summaries[0]} == {"France": 1, "Singapore": 1}
    assert {r[0]: r[-1] for r in summaries[2]} == {"France": 2, "Singapore": 2}


def test_a_reload_on_an_earlier_version_records_what_disappears(spark, loaded, tmp_path):
    raw, _, _ = loaded
    star = str(tmp_path / "star")
    load_day(spark, raw, star, "2024-03-06", record_changes=True)
    load_day(spark, raw, star, "2024-03-05", record_changes=True, base={})
    assert [(r.row_id, r.change) for r in fact_changes(spark, star, after=1).where("row_id = 6").collect()] == [(6, "delete")]


def test_large_files_load_like_small_ones(spark, loaded, tmp_path, monkeypatch):
    raw, _, _ = loaded
    load_day(spark, raw, str(tmp_path / "small"), "2024-03-06")
    monkeypatch.setattr(landing, "WHOLE_FILE_BYTES", 100)
    load_day(spark, raw, str(tmp_path / "large"), "2024-03-06")
    assert all(r.same_as_clean for r in same_tables(spark, str(tmp_path / "large"), str(tmp_path / "small")).collect())
    write_day(raw, "2024-03-07", day2())
    with open(f"{raw}/raw_data/shipping/year=2024/month=03/day=07/shipping_061500_00000000.json", "a") as out:
        out.write("]")
    with pytest.raises(landing.SnapshotError, match="shipping_061500_00000000.json"):
        load_day(spark, raw, str(tmp_path / "large"), "2024-03-07")
