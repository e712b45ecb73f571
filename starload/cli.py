"""Command line for the batch jobs (run with ``spark-submit`` or ``python -m starload.cli``).

    python -m starload.cli load-day <raw_root> <table_root> <YYYY-MM-DD> [--changes] [--recover] [--stand-ins]
    python -m starload.cli extract <source> <raw_root> <run time, ISO with zone>
    python -m starload.cli extract-changes <source> <raw_root> <table_root> <base day> <run time, ISO with zone>
    python -m starload.cli publish <table_root> <database>
    python -m starload.cli old-versions <table_root> <versions to keep>
    python -m starload.cli stream-load <raw_root> <table_root> <checkpoint> [--once]

The source of an extraction is a folder of Parquet exports, a ``jdbc:`` address,
or an ``http(s)://`` address under which each entity's name gives its records.
``--changes`` records what the load changes in the fact and refreshes the sales summary.
``--recover`` brings quarantined lines into the fact, one row each; ``--stand-ins`` adds
customers and products that only the fact names to their dimensions.
``extract-changes`` lands only rows that changed since the base day's snapshot, and loads them.
``old-versions`` lists the folders that nothing needs any more; it removes none.

A missing or invalid day exits with status 1 before any Spark work starts.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys

USAGE = __doc__


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO)
    log = logging.getLogger("starload")
    if not args or args[0] not in {"load-day", "extract", "extract-changes", "stream-load", "publish", "old-versions"}:
        log.error("usage:%s", USAGE)
        return 1
    if args[0] == "load-day":
        if len(args) < 4:
            log.error("missing argument: load-day needs <raw_root> <table_root> <YYYY-MM-DD>")
            return 1
        from starload.sources.landing import parse_day

        try:
            day = parse_day(args[3])
        except ValueError as err:
            log.error("invalid day: %s", err)
            return 1
        from starload.plans.load import load_day
        from starload.session import build_session

        spark = build_session("starload-load-day")
        record = "--changes" in args[4:]
        for row in load_day(spark, args[1], args[2], day, record_changes=record).collect():
            log.info("%s: %d rows", row["table_name"], row["row_count"])
        if "--recover" in args[4:]:
            from starload.plans.repairs import recover_quarantined

            log.info("recovered: %d rows", recover_quarantined(spark, args[2], record).count())
        if "--stand-ins" in args[4:]:
            from starload.plans.repairs import add_inferred_members

            add_inferred_members(spark, args[2])
        if record:
            from starload.plans.changes import refresh_sales_summary

            refresh_sales_summary(spark, args[2])
        return 0
    if args[0] == "stream-load":
        if len(args) < 4:
            log.error("missing argument: stream-load needs <raw_root> <table_root> <checkpoint>")
            return 1
        from starload.session import build_session
        from starload.streaming.incremental import start_incremental_load

        spark = build_session("starload-stream-load")
        query = start_incremental_load(spark, args[1], args[2], args[3], available_now="--once" in args[4:])
        query.awaitTermination()
        return 0
    if args[0] in {"publish", "old-versions"}:
        if len(args) < 3:
            log.error("missing argument:%s", USAGE)
            return 1
        from starload.plans.load import STAR_TABLES, publish_star
        from starload.session import build_session
        from starload.sources.tables import superseded_versions

        spark = build_session(f"starload-{args[0]}")
        if args[0] == "publish":
            publish_star(spark, args[1], args[2])
            return 0
        for name in STAR_TABLES:
            for folder in superseded_versions(spark, f"{args[1].rstrip('/')}/{name}", int(args[2])):
                print(folder)
        return 0
    needed = 6 if args[0] == "extract-changes" else 4
    if len(args) < needed:
        log.error("missing argument:%s", USAGE)
        return 1
    run_at = dt.datetime.fromisoformat(args[needed - 1].replace("Z", "+00:00"))
    if run_at.tzinfo is None:
        log.error("the run time must carry a zone (UTC), e.g. 2026-12-30T22:30:00Z")
        return 1
    from starload.plans.extract import entity_reader, extract_all
    from starload.session import build_session

    spark = build_session(f"starload-{args[0]}")
    if args[0] == "extract-changes":
        from starload.plans.increments import extract_changes
        from starload.sources.landing import parse_day

        report = extract_changes(spark, entity_reader(spark, args[1]), args[2], args[3], parse_day(args[4]), run_at)
        for row in report.collect():
            log.info("%s: %d added, %d removed", row["entity"], row["added"], row["removed"])
        return 0
    _, report = extract_all(spark, entity_reader(spark, args[1]), args[2], run_at)
    for row in report.collect():
        log.info("%s: %s, %s records in %s files", row["entity"], row["status"], row["records"], row["files"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
