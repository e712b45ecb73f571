"""Extraction of what changed since the last landed snapshot, and the star brought up to date from it.

Each source table is compared with the landing area as a bag of whole rows. Only
the differences are landed, as dated envelope files under ``changes/`` in the
landing area, where loads of full snapshots don't look. A record there has the
row's columns and how many copies were added, or removed if below zero.

What the landing area holds is the base day's snapshot and all changes applied
since. A run is listed as applied after the star has its changes. The files of
a run that stopped before are never read: the next run finds the same
differences again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starload.operators.bags import COPIES, add_up, as_bag, bag_changes
from starload.plans.extract import extract_all
from starload.plans.load import load_entities
from starload.session import stored
from starload.sources.documents import file_records
from starload.sources.landing import literal_path, read_snapshot, run_folder, typed_columns
from starload.sources.operational import ENTITIES
from starload.sources.tables import read_table, write_table

FOLDER = "changes"
_APPLIED = "base_day date, run_at string"
# The column by which rows of an entity belong together in the star.
KEYS = {"customers": "customer_id", "products": "product_id"} | dict.fromkeys(
    ["orders", "shipping", "order_details", "returned"], "order_id"
)


def landed_rows(
    spark: SparkSession, raw_root: str, entity: str, schema: StructType, base_day: dt.date, runs: list[dt.datetime]
) -> DataFrame:
    """An entity as the landing area has it: the base day's latest snapshot with the changes of ``runs``, as a bag."""
    base = as_bag(read_snapshot(spark, raw_root, entity, base_day, schema))
    if not runs:
        return base
    folders = [literal_path(run_folder(f"{raw_root.rstrip('/')}/{FOLDER}", entity, run)) for run in runs]
    records, _, _ = file_records(spark, folders)
    changes = typed_columns(records.where("record IS NOT NULL"), StructType([*schema.fields]).add(COPIES, LongType()))
    return add_up(base.unionByName(changes))


def _rows_of(landed: DataFrame, changes: DataFrame, key: str, touched: DataFrame) -> DataFrame:
    """The distinct rows that the source now has for the ``touched`` keys."""
    now = add_up(landed.join(touched, key, "left_semi").unionByName(changes))
    return now.where(F.col(COPIES) > 0).drop(COPIES)


def extract_changes(
    spark: SparkSession,
    read: Callable[[str], DataFrame],
    raw_root: str,
    table_root: str,
    base_day: dt.date,
    run_at: dt.datetime,
) -> DataFrame:
    """Land the rows that changed since the last run and update the star under ``table_root`` from them.

    ``read(entity)`` gives the source as it is; the star must hold the base
    day. Members and orders with a changed row are built again from all their
    rows, the others stay as they are. If an entity fails, nothing is
    loaded; a new attempt takes a new ``run_at``. The lines of a row_id
    belong to one order. Returns per entity the records landed before,
    those added and removed, and the table's.
    """
    applied_path = f"{raw_root.rstrip('/')}/{FOLDER}/applied"
    applied = read_table(spark, applied_path)
    applied = spark.createDataFrame([], _APPLIED) if applied is None else applied
    runs = [dt.datetime.fromisoformat(r.run_at) for r in applied.where(F.col("base_day") == F.lit(base_day)).collect()]
    landed, changes = {}, {}

    def compare(entity: str) -> DataFrame:
        source = read(entity)
        landed[entity] = stored(landed_rows(spark, raw_root, entity, source.schema, base_day, runs), "landed-rows")
        changes[entity] = stored(bag_changes(landed[entity], as_bag(source)), "changed-rows")
        return changes[entity]

    extract_all(spark, compare, f"{raw_root.rstrip('/')}/{FOLDER}", run_at)
    report = []
    for entity in ENTITIES:
        before = landed[entity].agg(F.coalesce(F.sum(COPIES), F.lit(0))).first()[0]
        added, removed = changes[entity].agg(
            *(F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col(COPIES), -F.col(COPIES)))
        ).first()
        report.append((entity, before, added, removed, before + added - removed))
    if any(added or removed for _, _, added, removed, _ in report):
        ids = {key: [changes[e].select(key) for e in ENTITIES if KEYS[e] == key] for key in set(KEYS.values())}
        touched = {key: stored(reduce(DataFrame.unionByName, parts).distinct(), "touched-keys") for key, parts in ids.items()}
        # The star's tables read each entity several times.
        entities = {e: stored(_rows_of(landed[e], changes[e], KEYS[e], touched[KEYS[e]]), "touched-rows") for e in ENTITIES}
        load_entities(spark, entities, table_root, orders=touched["order_id"])
        run = spark.createDataFrame([(base_day, run_at.astimezone(dt.timezone.utc).isoformat())], _APPLIED)
        write_table(applied.unionByName(run).coalesce(1), applied_path)
    return spark.createDataFrame(
        report, "entity string, base_records bigint, added bigint, removed bigint, table_records bigint"
    )
