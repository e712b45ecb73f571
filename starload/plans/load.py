"""The daily load: one day's raw snapshots into the upserted star.

``load_day(spark, raw_root, table_root, day)``

1. Lists the day's folders only and chooses, per entity, the latest run's
   files from their paths.
2. Parses every chosen file once and stages the typed records as Parquet in
   a work folder (this also cuts lineage: later steps re-read the staged
   tables instead of re-parsing JSON, and survive lost executors).
3. Fails, before anything is written, naming every entity that is missing
   or has a file that is not a valid envelope.
4. Builds the four dimensions and upserts them, then builds the fact,
   sets aside rows whose row_id is null or repeated into ``fact_quarantine``
   (this load's rows only) and upserts the rest into ``fact_orders``.

Every table write is an atomic version switch, dimensions before the fact,
so a load stopped midway leaves each table at its old or new content and a
rerun of the day completes it. Rerunning a loaded day changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starload.functions.keys import surrogate_key
from starload.operators.merge import upsert
from starload.operators.registry import register_members
from starload.plans import retail
from starload.plans.changes import CHANGES, write_with_changes
from starload.plans.star import fact_key_check_df
from starload.session import checkpoint_root, stored
from starload.sources import fs
from starload.sources.documents import file_records
from starload.sources.landing import (
    SnapshotError,
    infer_schema,
    latest_snapshot,
    list_raw_files,
    literal_path,
    normalized_fields,
    chosen_runs,
    parse_day,
    run_patterns,
    typed_field,
)
from starload.sources.operational import ENTITIES
from starload.sources.tables import current_version, read_table, version_path, write_table

DIMENSIONS = [
    ("dim_product", "product_id"),
    ("dim_location", "location_key"),
    ("dim_order_profile", "profile_key"),
    ("dim_customer", "customer_id"),
]
SURROGATE_KEYS = [
    ("dim_location", "location_key", retail.LOCATION_ATTRS),
    ("dim_order_profile", "profile_key", retail.PROFILE_ATTRS),
]
# The entities that each table is built from.
SOURCES = {
    "dim_customer": ["customers"],
    "dim_product": ["products"],
    "dim_location": ["shipping"],
    "dim_order_profile": ["orders", "shipping"],
    "fact_orders": ["order_details", "orders", "returned", "shipping"],
    "fact_quarantine": ["order_details", "orders", "returned", "shipping"],
}
# Marks dimension rows that stand in for a record yet to come (see ``plans.repairs``).
INFERRED = "inferred"
PUBLISHED_TABLES = ["dim_customer", "dim_product", "dim_location", "dim_order_profile", "fact_orders"]
STAR_TABLES = ["dim_customer", "dim_product", "dim_location", "dim_order_profile", "fact_orders", "fact_quarantine"]


def _work_folder(spark: SparkSession, work_root: str | None) -> str:
    base = work_root or checkpoint_root(spark)
    return f"{base.rstrip('/')}/starload-load-{uuid.uuid4().hex[:12]}"


def choose_snapshot_files(spark: SparkSession, raw_root: str, day: dt.date) -> DataFrame:
    """Per entity, the files of the day's latest run (entity, snapshot_time, location, path)."""
    return latest_snapshot(list_raw_files(spark, raw_root, day)).select("entity", "snapshot_time", "location", "path")


def entity_schema(spark: SparkSession, entity: str, bodies: DataFrame, more: DataFrame | None = None) -> StructType:
    """The declared schema; for customers, extra fields found in the records are added (inferred)."""
    declared = retail.ENTITY_SCHEMAS[entity]
    if entity != "customers":
        return declared
    try:
        found = infer_schema(spark, bodies, more=more)
    except SnapshotError:
        return declared
    names = set(declared.fieldNames())
    extra = [f for f in found.fields if f.name not in names]
    return StructType(list(declared.fields) + [StructField(f.name, f.dataType) for f in extra])


def _in_parallel(tasks: dict, workers: int = 6) -> dict:
    """Run independent Spark jobs from a few driver threads; returns name -> result, raising the first error.

    Small jobs (one entity, one dimension) rarely fill a cluster; submitting
    them together lets the scheduler run them side by side.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _stage_entity(spark: SparkSession, entity: str, patterns: list[str], work: str) -> tuple[str, list[str]]:
    try:
        records, bodies, more = file_records(spark, patterns)
    except AnalysisException as err:
        return "", [f"{entity}: {str(err).splitlines()[0]}"]
    schema = entity_schema(spark, entity, bodies, more)
    recs = records.withColumnRenamed("problem", "__problem")
    typed = recs.select(
        "location",
        "__problem",
        F.col("record").isNotNull().alias("__is_record"),
        normalized_fields(F.col("record")).alias("__fields"),
    )
    typed = typed.select(
        "location",
        "__problem",
        "__is_record",
        *[typed_field(F.col("__fields"), f) for f in schema.fields],
    )
    path = f"{work}/stage/{entity}"
    typed.write.mode("errorifexists").parquet(path)
    bad = spark.read.parquet(path).where(F.col("__problem").isNotNull()).select("location", "__problem").distinct()
    return path, [f"{entity}: {r['location']} ({r['__problem']})" for r in bad.collect()]


def stage_snapshot(
    spark: SparkSession, raw_root: str, day: dt.date, work: str, entities=ENTITIES
) -> dict[str, str]:
    """Parse the day's chosen runs once and stage typed records per entity; fail naming bad entities.

    Returns entity -> staged Parquet path. Raises ``SnapshotError`` naming
    every missing entity and every file that is not a valid envelope. Only
    the chosen run of each entity reaches the driver; its files are read by
    pattern. The entities are staged concurrently.
    """
    runs = chosen_runs(list_raw_files(spark, raw_root, day))
    by_entity: dict[str, list[str]] = {}
    for r in runs:  # a run may have files in both layouts
        by_entity.setdefault(r["entity"], []).extend(run_patterns(raw_root, r))
    return stage_files(spark, by_entity, work, entities)


def stage_files(spark: SparkSession, by_entity: dict[str, list[str]], work: str, entities=ENTITIES) -> dict[str, str]:
    """Parse the files that each entity's patterns match once and stage typed records; fail as ``stage_snapshot`` does."""
    missing = [e for e in entities if e not in by_entity]
    present = [e for e in entities if e in by_entity]
    done = _in_parallel({e: (lambda e=e: _stage_entity(spark, e, by_entity[e], work)) for e in present})
    staged = {e: done[e][0] for e in present}
    problems = [p for e in present for p in done[e][1]]
    if missing or problems:
        parts = []
        if missing:
            parts.append("missing entities: " + ", ".join(missing))
        if problems:
            parts.append("invalid files: " + "; ".join(problems))
        raise SnapshotError("snapshot cannot be loaded: " + " | ".join(parts))
    return staged


def read_staged(spark: SparkSession, staged: dict[str, str]) -> dict[str, DataFrame]:
    return {
        e: spark.read.parquet(p).where(F.col("__is_record")).drop("location", "__problem", "__is_record")
        for e, p in staged.items()
    }


def _target(spark: SparkSession, path: str, base: dict | None, name: str) -> DataFrame | None:
    """The table a merge starts from: the current version, or the version recorded in ``base``."""
    if base is None:
        return read_table(spark, path)
    from starload.sources.tables import read_version

    version = base.get(name)
    return None if version is None else read_version(spark, path, version)


def write_dimension(spark: SparkSession, dim: DataFrame, path: str, key: str, base: dict | None = None) -> None:
    """Type 1 upsert of a dimension: one row per key (the built rows already are), then merge."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    target = _target(spark, path, base, name)
    if target is not None and INFERRED in target.columns:
        dim = dim.withColumn(INFERRED, F.lit(False))
    write_table(upsert(target, dim, [key]), path)


def split_fact(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows with a unique non-null row_id, quarantined rows with a null or repeated row_id).

    The few keys to quarantine are stored first: Spark then knows their size and doesn't shuffle the fact to find their rows.
    """
    bad = stored(fact_key_check_df(candidates).select("row_id"), "quarantined-keys")
    good = candidates.join(bad, "row_id", "left_anti").where(F.col("row_id").isNotNull())
    quarantined = candidates.join(bad, candidates["row_id"].eqNullSafe(bad["row_id"]), "left_semi")
    return good, quarantined


def settle_keys(
    spark: SparkSession, star: dict[str, DataFrame], root: str, base: dict | None = None
) -> dict[str, DataFrame]:
    """Give members whose derived key another member has a key of their own, for good.

    The stored dimensions are the register of keys. Where a key clashes, or did in an earlier load, the
    dimension in ``star`` is replaced by one with settled keys. Returns, per key
    column, the members whose key is not the derived one.
    """
    own = {}
    for name, key, attrs in SURROGATE_KEYS:
        star[name] = stored(star[name], "members")  # read for the check and for the merge
        members = star[name].select(*attrs, key)
        target = _target(spark, f"{root}/{name}", base, name)
        register = None if target is None else target.select(*attrs, key)
        every = members if register is None else members.unionByName(register)
        moved = F.col(key) != surrogate_key(*attrs)
        clashes = every.distinct().groupBy(key).agg(F.count("*").alias("n"), F.max(moved).alias("moved"))
        if not clashes.where("n > 1 OR moved").isEmpty():
            settled = register_members(register, members, attrs, key=key)
            star[name] = settled.select(*star[name].columns)
            own[key] = settled.where(moved)
    return own


def load_entities(
    spark: SparkSession,
    entities: dict[str, DataFrame],
    table_root: str,
    work: str | None = None,
    base: dict | None = None,
    record_changes: bool = False,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Build the star from entity DataFrames and upsert it under ``table_root``; returns row counts.

    ``base`` (table -> version, from ``current_versions``) merges onto those
    earlier versions instead of the current ones: reloading the most recent
    day onto the state before its first load gives the same tables as one
    load of its final snapshot. ``record_changes`` also keeps what changes in
    the fact (see ``plans.changes``). ``orders`` says that the entities have all
    rows of these order_ids only: quarantined rows of other orders then stay.
    """
    root = table_root.rstrip("/")
    own_work = work is None
    work = work or _work_folder(spark, None)
    try:
        star = retail.build_star(entities)
        own_keys = settle_keys(spark, star, root, base)
        if own_keys:
            lines = (entities[e] for e in ("order_details", "shipping", "orders", "returned"))
            star["fact_orders"] = retail.build_order_fact(*lines, own_keys)
        # The four dimensions are independent; all are written before the fact.
        _in_parallel(
            {
                name: (lambda name=name, key=key: write_dimension(spark, star[name], f"{root}/{name}", key, base))
                for name, key in DIMENSIONS
            }
        )
        cand_path = f"{work}/fact_candidates"
        star["fact_orders"].write.mode("errorifexists").parquet(cand_path)
        candidates = spark.read.parquet(cand_path)
        good, quarantined = split_fact(candidates)
        earlier = None if orders is None else read_table(spark, f"{root}/fact_quarantine")
        if earlier is not None:
            quarantined = quarantined.unionByName(earlier.join(orders, "order_id", "left_anti"))
        write_table(quarantined, f"{root}/fact_quarantine")
        # ``good`` holds no null or repeated row_id by construction, so the merge is safe.
        fact_path = f"{root}/fact_orders"
        merged = upsert(_target(spark, fact_path, base, "fact_orders"), good, ["row_id"])
        if record_changes:
            write_with_changes(merged, good, fact_path, f"{root}/{CHANGES}", ["row_id"], whole=base is not None)
        else:
            write_table(merged, fact_path)
        return table_counts(spark, table_root)
    finally:
        if own_work and fs.exists(spark, work):
            fs.delete_own(spark, work)


def load_day(
    spark: SparkSession,
    raw_root: str,
    table_root: str,
    day: str | dt.date,
    work_root: str | None = None,
    base: dict | None = None,
    record_changes: bool = False,
) -> DataFrame:
    """Load one day's latest raw snapshots into the star under ``table_root``.

    Returns one row per written table with its row count afterwards. See
    ``load_entities`` for ``base`` and ``record_changes``.
    """
    day = day if isinstance(day, dt.date) else parse_day(day)
    work = _work_folder(spark, work_root)
    try:
        staged = stage_snapshot(spark, raw_root, day, work)
        result = load_entities(spark, read_staged(spark, staged), table_root, work, base, record_changes)
        result = spark.createDataFrame(result.collect(), result.schema)
    finally:
        if fs.exists(spark, work):
            fs.delete_own(spark, work)
    return result


def landed_runs(manifests: DataFrame, day: dt.date) -> dict[str, tuple[str, list[str]]]:
    """For each entity the time (HHMMSS) and files of the day's latest run in which it landed.

    ``manifests`` has the extraction runs' reports: ``run_at``, ``entity``,
    ``status`` and ``files``. An entity landed in a run if all its reports there say ok.
    """
    reports = manifests.where(F.to_date("run_at") == F.lit(day)).groupBy("entity", "run_at").agg(
        F.every(F.col("status") == "ok").alias("ok"), F.array_distinct(F.flatten(F.collect_list("files"))).alias("files")
    )
    latest = reports.where("ok").groupBy("entity").agg(F.max_by(F.struct("run_at", "files"), "run_at").alias("run"))
    rows = latest.select("entity", F.date_format("run.run_at", "HHmmss").alias("time"), "run.files").collect()
    return {r["entity"]: (r["time"], r["files"]) for r in rows}


def load_day_from_manifests(
    spark: SparkSession, raw_root: str, table_root: str, day: str | dt.date, manifests: DataFrame, work_root: str | None = None
) -> DataFrame:
    """Load a day from exactly the files that its extraction runs report as landed, whatever else lies in storage.

    Nothing is read if an entity landed in no run of the day, and nothing written
    if a file is missing or invalid. Returns the row count of each table with the
    runs it comes from.
    """
    runs = landed_runs(manifests, day if isinstance(day, dt.date) else parse_day(day))
    missing = [e for e in ENTITIES if e not in runs]
    if missing:
        raise SnapshotError("entities that landed in no run: " + ", ".join(missing))
    files = {e: [literal_path(f"{raw_root.rstrip('/')}/{f}") for f in names] for e, (_, names) in runs.items()}
    work = _work_folder(spark, work_root)
    try:
        staged = stage_files(spark, files, work)
        counts = load_entities(spark, read_staged(spark, staged), table_root, work=work).collect()
    finally:
        if fs.exists(spark, work):
            fs.delete_own(spark, work)
    sources = {t: ",".join(sorted(f"{e}={runs[e][0]}" for e in entities)) for t, entities in SOURCES.items()}
    rows = [(r["table_name"], r["row_count"], sources[r["table_name"]]) for r in counts]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, source_runs string")


def table_counts(spark: SparkSession, table_root: str, tables=STAR_TABLES) -> DataFrame:
    """Row count of each star table's current version (one small row per table)."""
    def count(t: str) -> int:
        df = read_table(spark, f"{table_root.rstrip('/')}/{t}")
        return df.count() if df is not None else 0

    counts = _in_parallel({t: (lambda t=t: count(t)) for t in tables})
    return spark.createDataFrame([(t, counts[t]) for t in tables], "table_name string, row_count bigint")


def read_star(spark: SparkSession, table_root: str) -> dict[str, DataFrame]:
    """Current versions of the star tables that exist under ``table_root``."""
    out = {}
    for t in STAR_TABLES:
        df = read_table(spark, f"{table_root.rstrip('/')}/{t}")
        if df is not None:
            out[t] = df
    return out


def current_versions(spark: SparkSession, table_root: str) -> dict[str, int | None]:
    return {t: current_version(spark, f"{table_root.rstrip('/')}/{t}") for t in STAR_TABLES}


def row_differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """For each distinct row of either table, how many more of it ``a`` has than ``b``.

    128 bits of hashes stand for a row, so that the rows themselves are not shuffled.
    """
    both = a.withColumn("__n", F.lit(1)).union(b.select(*a.columns).withColumn("__n", F.lit(-1)))
    # The hashes pass over nulls, so they also take in where they are.
    values = [v for c in a.columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return both.groupBy(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b")).agg(F.sum("__n").alias("more"))


def changed_rows(a: DataFrame, b: DataFrame) -> int:
    """Rows present in one table but not the other, compared on all columns (as multisets)."""
    return row_differences(a, b).agg(F.sum(F.abs("more"))).first()[0] or 0


def load_replay(spark: SparkSession, raw_root: str, table_root: str, day: str | dt.date) -> DataFrame:
    """Load a day, load it again, and report per table the row counts and rows that changed."""
    from starload.sources.tables import read_version

    load_day(spark, raw_root, table_root, day)
    first = current_versions(spark, table_root)
    load_day(spark, raw_root, table_root, day)
    second = current_versions(spark, table_root)
    rows = []
    for t in STAR_TABLES:
        a = read_version(spark, f"{table_root}/{t}", first[t])
        b = read_version(spark, f"{table_root}/{t}", second[t])
        rows.append((t, a.count(), b.count(), changed_rows(a, b)))
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, changed_rows bigint")


def same_tables(spark: SparkSession, root_a: str, root_b: str) -> DataFrame:
    """Per star table: row count under ``root_a`` and whether it equals the table under ``root_b`` on all columns."""
    rows = []
    for t in STAR_TABLES:
        a = read_table(spark, f"{root_a.rstrip('/')}/{t}")
        b = read_table(spark, f"{root_b.rstrip('/')}/{t}")
        same = a is not None and b is not None and changed_rows(a, b.select(*a.columns)) == 0
        rows.append((t, a.count() if a is not None else 0, same))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, same_as_clean boolean")


def publish_star(spark: SparkSession, table_root: str, database: str = "star") -> None:
    """Show the star's current tables under fixed names in a database of the session's catalog.

    The names are permanent views, so with a shared catalog every session has
    them. Each view is switched to the new version in one step; after a load
    that failed the names still show what was published before.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in PUBLISHED_TABLES:
        path = f"{table_root.rstrip('/')}/{name}"
        version = current_version(spark, path)
        if version is not None:
            source = version_path(path, version).replace("`", "``")
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{source}`")
