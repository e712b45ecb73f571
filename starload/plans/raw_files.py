"""Reports over raw landed files: catalogue, validation, unwrapping, drift and lateness.

Input is a DataFrame of landed files with ``path`` (from ``raw_data/``),
``landed_at`` and ``body``: either a catalogue of landed files kept as a
table, or files read from the landing area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.json import json_kind
from starload.operators.envelopes import from_envelopes, to_envelopes
from starload.session import shared_work_dir
from starload.sources.landing import (
    describe_paths,
    infer_schema,
    latest_snapshot,
    parse_envelopes,
    spread,
    typed_columns,
)
from starload.sources.operational import read_source_table


def read_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue of landed files (path, landed_at, body), spread over the cores for parsing."""
    return spread(read_source_table(spark, source_dir, "landing_files"))


def raw_file_catalog_df(landed: DataFrame) -> DataFrame:
    files = describe_paths(parse_envelopes(landed, keep=["path", "landed_at"]).select("path", "landed_at", "problem", "data"))
    valid = F.col("problem").isNull()
    records = F.array_size("data")
    return files.select(
        "path",
        "entity",
        "snapshot_day",
        "snapshot_time",
        "landed_at",
        valid.alias("valid"),
        F.when(valid, records).cast("bigint").alias("records"),
    )


def raw_file_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file with entity, day, run time, arrival, validity and record count."""
    return raw_file_catalog_df(read_landed(spark, source_dir))


def split_valid(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid files unchanged, quarantine list of path, entity, reason)."""
    checked = parse_envelopes(landed, keep=landed.columns)
    valid = checked.where(F.col("problem").isNull()).select(*landed.columns)
    bad = describe_paths(checked.where(F.col("problem").isNotNull()).select("path", "problem")).select(
        "path", "entity", F.col("problem").alias("reason")
    )
    return valid, bad


def valid_records(landed: DataFrame, keep: list[str]) -> DataFrame:
    """Records (VARIANT ``record``) of the valid envelopes, with ``keep`` columns; each body parsed once."""
    # Invalid envelopes have no data. A filter before the explode, also the one that Spark adds to an inner
    # explode, would move below the parse and repeat it, so rows without a record are left out afterwards.
    records = parse_envelopes(landed, keep=keep).select(*keep, F.posexplode_outer("data").alias("__pos", "record"))
    return records.where(F.col("__pos").isNotNull()).drop("__pos")


def quarantine_files(landed: DataFrame, root: str) -> DataFrame:
    """Write the valid files unchanged to ``<root>/valid`` and the list of the others to ``<root>/quarantine``.

    Returns the list as written. Loads that read ``valid`` see only good files.
    """
    valid, bad = split_valid(landed)
    valid.write.mode("errorifexists").parquet(f"{root}/valid")
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine")
    return landed.sparkSession.read.schema(bad.schema).parquet(f"{root}/quarantine")


def raw_file_validation(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Set apart the landed files that are not valid envelopes; the quarantine list with the reasons."""
    return quarantine_files(read_landed(spark, source_dir), root or shared_work_dir(spark, "validation"))


def envelope_unwrap_df(spark: SparkSession, landed: DataFrame, entity: str) -> DataFrame:
    files = landed.where(F.regexp_extract("path", r"raw_data/([^/]+)/", 1) == entity)
    schema = infer_schema(spark, files)
    return typed_columns(valid_records(files, ["path"]), schema, keep=["path"])


def envelope_unwrap(spark: SparkSession, source_dir: str, entity: str = "order_details") -> DataFrame:
    """One row per record of an entity's valid landed envelopes, with its file path and normalised fields."""
    return envelope_unwrap_df(spark, read_landed(spark, source_dir), entity)


def schema_drift_report_df(landed: DataFrame) -> DataFrame:
    files = describe_paths(landed.select("path", "body"))
    run = ["entity", "snapshot_day", "snapshot_time"]
    recs = valid_records(files.select(*run, "body"), run)
    # Each record contributes its fields plus one marker entry with a null key
    # (JSON keys are never null), so one aggregate counts both the kinds and
    # the run's records, from a single parse.
    entry_type = "array<struct<key:string,value:variant>>"
    fields = F.map_entries(F.try_variant_get(F.col("record"), "$", "map<string,variant>"))
    fields = F.coalesce(fields, F.array().cast(entry_type))  # a record that is not an object has no fields
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    entries = recs.select(*run, F.explode(F.concat(fields, marker)).alias("e"))
    kinds = entries.groupBy(*run, F.col("e.key").alias("field"), json_kind(F.col("e.value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("records")
    )
    # Windows over the (small) per-field counts give each field its run's record
    # count and its present total; the first row of each field also emits the
    # 'absent' row, so the whole report comes from one branch of the plan.
    per_run = Window.partitionBy(*run)
    per_field = Window.partitionBy(*run, "field")
    kinds = kinds.select(
        *run,
        "field",
        "kind",
        "records",
        F.max(F.when(F.col("field").isNull(), F.col("records"))).over(per_run).alias("__run_records"),
        F.sum("records").over(per_field).alias("__present"),
        F.row_number().over(per_field.orderBy("kind")).alias("__nth"),
    ).where(F.col("field").isNotNull())
    missing = F.col("__run_records") - F.col("__present")
    rows = F.array(F.struct(F.col("kind"), F.col("records")))
    with_absent = F.when(
        (F.col("__nth") == 1) & (missing > 0),
        F.concat(rows, F.array(F.struct(F.lit("absent").alias("kind"), missing.alias("records")))),
    ).otherwise(rows)
    out = kinds.select(*run, "field", F.explode(with_absent).alias("r"))
    return out.select(*run, "field", F.col("r.kind").alias("kind"), F.col("r.records").cast("bigint").alias("records"))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entity, run and raw field: how many records hold each JSON kind, or lack the key."""
    return schema_drift_report_df(read_landed(spark, source_dir))


def late_files_df(landed: DataFrame) -> DataFrame:
    files = describe_paths(landed).where(F.col("snapshot_time").isNotNull())
    runs = files.groupBy("snapshot_day", "snapshot_time").agg(F.min("landed_at").alias("__start"))
    later = runs.select(
        F.col("snapshot_day").alias("__day"), F.col("snapshot_time").alias("__run"), "__start"
    )
    cond = (
        (files["snapshot_day"] == later["__day"])
        & (later["__run"] > files["snapshot_time"])
        & (files["landed_at"] > later["__start"])
    )
    hits = files.join(later, cond, "inner")
    return hits.groupBy("path", "entity", "snapshot_time", "landed_at").agg(F.max("__run").alias("later_run"))


def late_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that landed after a later run of the same day had started landing."""
    return late_files_df(read_landed(spark, source_dir))


def latest_snapshot_df(landed: DataFrame, day: dt.date) -> DataFrame:
    files = describe_paths(landed).where(F.col("snapshot_day") == F.lit(day))
    return latest_snapshot(files).select("entity", "snapshot_time", "path")


def latest_snapshot_files(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2026, 12, 29)) -> DataFrame:
    """Per entity, the files of the day's latest extraction run (chosen from paths alone)."""
    return latest_snapshot_df(read_landed(spark, source_dir), day)


def envelope_roundtrip_df(df: DataFrame, max_records: int = 2000) -> DataFrame:
    envelopes = to_envelopes(df, max_records)
    return from_envelopes(envelopes, df.schema)


def envelope_roundtrip(spark: SparkSession, source_dir: str, max_records: int = 2000) -> DataFrame:
    """Order lines encoded into envelopes of at most ``max_records`` records and decoded back."""
    return envelope_roundtrip_df(read_source_table(spark, source_dir, "order_details"), max_records)


def run_reconciliation_df(landed: DataFrame, manifests: DataFrame) -> DataFrame:
    run = ["run_at", "entity"]
    reports = manifests.groupBy(*run).agg(
        F.every(F.col("status").eqNullSafe("ok")).alias("all_ok"), F.sum("records").alias("reported_records")
    )
    named = manifests.select(F.explode("files").alias("path"), F.struct(*run).alias("run")).where("path IS NOT NULL")
    named = named.groupBy("path").agg(F.collect_set("run").alias("named_by"))
    day, time = F.col("snapshot_day"), F.col("snapshot_time")
    parts = [F.year(day), F.month(day), F.dayofmonth(day), *(F.substring(time, k, 2).cast("int") for k in (1, 3, 5))]
    own_run = F.struct(F.try_make_timestamp(*parts, F.lit("UTC")).alias("run_at"), "entity")
    files = raw_file_catalog_df(landed).select("path", "valid", "records", own_run.alias("own_run"))
    # One row per path, landed or named; it counts for every run that names it and for the run that its name tells.
    paths = files.join(named, "path", "full").withColumn("named_by", F.coalesce("named_by", F.array().cast(named.schema["named_by"].dataType)))
    stray = F.col("own_run.run_at").isNotNull() & ~F.array_contains("named_by", F.col("own_run"))
    runs = F.concat(
        F.transform("named_by", lambda r: F.struct(r.alias("run"), F.lit(True).alias("named"))),
        F.when(stray, F.array(F.struct(F.col("own_run").alias("run"), F.lit(False).alias("named")))).otherwise(F.array()),
    )
    counted = paths.select("valid", "records", F.explode(runs).alias("r")).select("r.run.*", "r.named", "valid", "records")
    counts = counted.groupBy(*run).agg(
        F.count_if("named").alias("listed_files"),
        F.count_if(F.col("named") & F.col("valid").isNull()).alias("missing_files"),
        F.count_if(F.col("named") & ~F.col("valid")).alias("invalid_files"),
        F.count_if(~F.col("named")).alias("unlisted_files"),
        F.sum(F.when(F.col("named"), F.col("records"))).alias("landed_records"),
    )
    numbers = ["listed_files", "missing_files", "invalid_files", "unlisted_files", "landed_records"]
    both = reports.join(counts, run, "full").na.fill(0, numbers)
    return both.select(*run, "all_ok", *numbers[:4], "reported_records", "landed_records")


def run_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extraction run and entity, what its reports say against the files in storage.

    Counts files that are named but missing or damaged, files of the run that no
    report of it names, and records as reported and as found. Files whose path tells no run are left out
    unless a report names them.
    """
    return run_reconciliation_df(read_landed(spark, source_dir), read_source_table(spark, source_dir, "run_manifests"))


RUN_RECONCILIATION_SQL = """
WITH f AS (SELECT path, regexp_extract(path, 'raw_data/([^/]+)/', 1) AS entity,
                  CAST(strptime(regexp_extract(path, 'year=([0-9]{4})/', 1) || regexp_extract(path, 'month=([0-9]{2})/', 1)
                       || regexp_extract(path, 'day=([0-9]{2})/', 1) || regexp_extract(path, '_([0-9]{6})_[^/]*$', 1),
                       '%Y%m%d%H%M%S') AS TIMESTAMPTZ) AS run_at,
                  CASE WHEN try(json(body)) IS NOT NULL AND json_type(json_extract(body, '$.data')) = 'ARRAY'
                       THEN json_array_length(json_extract(body, '$.data')) END AS n
           FROM landing_files),
     l AS (SELECT DISTINCT run_at, entity, path FROM (SELECT run_at, entity, unnest(files) AS path FROM run_manifests)
           WHERE path IS NOT NULL),
     m AS (SELECT run_at, entity, bool_and(status = 'ok') AS all_ok, sum(records) AS reported FROM run_manifests GROUP BY ALL),
     a AS (SELECT l.run_at, l.entity, count(*) AS listed, count(*) FILTER (f.path IS NULL) AS missing,
                  count(*) FILTER (f.path IS NOT NULL AND f.n IS NULL) AS invalid, sum(f.n) AS n
           FROM l LEFT JOIN f USING (path) GROUP BY ALL),
     u AS (SELECT run_at, entity, count(*) AS unlisted FROM f ANTI JOIN l USING (run_at, entity, path) GROUP BY ALL),
     k AS (SELECT run_at, entity FROM m UNION SELECT run_at, entity FROM f)
SELECT run_at, entity, all_ok, coalesce(listed, 0) AS listed_files, coalesce(missing, 0) AS missing_files,
       coalesce(invalid, 0) AS invalid_files, coalesce(unlisted, 0) AS unlisted_files,
       CAST(reported AS BIGINT) AS reported_records, CAST(coalesce(n, 0) AS BIGINT) AS landed_records
FROM k LEFT JOIN m USING (run_at, entity) LEFT JOIN a USING (run_at, entity) LEFT JOIN u USING (run_at, entity)
"""

ENVELOPE_ROUNDTRIP_SQL = "SELECT * FROM order_details"

RAW_FILE_VALIDATION_SQL = """
SELECT path, regexp_extract(path, 'raw_data/([^/]+)/', 1) AS entity,
       CASE WHEN try(json(body)) IS NULL THEN 'malformed_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            WHEN json_extract(body, '$.data') IS NULL THEN 'missing_data'
            ELSE 'data_not_array' END AS reason
FROM landing_files
WHERE try(json(body)) IS NULL OR json_type(body) <> 'OBJECT' OR json_extract(body, '$.data') IS NULL
   OR json_type(json_extract(body, '$.data')) <> 'ARRAY'
"""

LATE_FILES_SQL = """
WITH f AS (SELECT path, regexp_extract(path, 'raw_data/([^/]+)/', 1) AS entity,
                  regexp_extract(path, 'day=([0-9]{2})/', 1) || regexp_extract(path, 'month=([0-9]{2})/', 1)
                  || regexp_extract(path, 'year=([0-9]{4})/', 1) AS d,
                  regexp_extract(path, '_([0-9]{6})_[^/]*$', 1) AS t, landed_at FROM landing_files),
     r AS (SELECT d, t, min(landed_at) AS s FROM f GROUP BY d, t)
SELECT f.path, f.entity, f.t AS snapshot_time, f.landed_at, max(r.t) AS later_run
FROM f JOIN r ON f.d = r.d AND r.t > f.t AND f.landed_at > r.s
GROUP BY f.path, f.entity, f.t, f.landed_at
"""
