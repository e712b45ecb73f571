"""The dated raw landing area and its JSON envelopes.

Layout: ``<root>/raw_data/<entity>/year=YYYY/month=MM/day=DD/`` holds the
files of every extraction run of that day. A run is identified by its start
time ``HHMMSS``, carried either in the file name (``<entity>_HHMMSS_...``)
or in a ``run=HHMMSS`` folder. Each file is one envelope
``{"data": [record, ...]}`` whose records keep the source's raw key names.

Envelopes are parsed once into Spark VARIANT values; validity, value kinds
and typed columns are all derived from that parse, JVM-side.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starload.functions.json import envelope_problem_of
from starload.functions.names import normalized_name_expr
from starload.session import stored

RAW_FOLDER = "raw_data"
# Larger files are read by several tasks each.
WHOLE_FILE_BYTES = 32 << 20
_RELATIVE = r"(raw_data/[^/]+/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/.*)$"
_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


class SnapshotError(RuntimeError):
    """Raised when chosen raw files are missing, malformed or lack a data array."""


def parse_day(text: str | None) -> dt.date:
    """Parse a day argument as a calendar date (``2026-1-5`` is 2026-01-05)."""
    if text is None or not str(text).strip():
        raise ValueError("a day argument (YYYY-MM-DD) is required")
    m = re.fullmatch(r"\s*(\d{4})-(\d{1,2})-(\d{1,2})\s*", str(text))
    if not m:
        raise ValueError(f"not a date: {text!r}")
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))


def day_folder(root: str, entity: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{RAW_FOLDER}/{entity}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def describe_paths(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add entity, snapshot_day, snapshot_time and file_name parsed from landing paths."""
    p = F.col(path_col)
    entity = F.regexp_extract(p, r"raw_data/([^/]+)/year=", 1)
    year = F.regexp_extract(p, r"/year=([0-9]{4})/", 1)
    month = F.regexp_extract(p, r"/month=([0-9]{2})/", 1)
    day = F.regexp_extract(p, r"/day=([0-9]{2})/", 1)
    name = F.regexp_extract(p, r"([^/]+)$", 1)
    run_folder = F.regexp_extract(p, r"/run=([0-9]{6})/", 1)
    after_entity = F.expr(f"substring(regexp_extract({path_col}, '([^/]+)$', 1), length(regexp_extract({path_col}, 'raw_data/([^/]+)/year=', 1)) + 2, 6)")
    from_name = F.when(
        name.startswith(F.concat(entity, F.lit("_"))) & after_entity.rlike("^[0-9]{6}$"), after_entity
    )
    return df.select(
        "*",
        F.nullif(entity, F.lit("")).alias("entity"),
        F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd").alias("snapshot_day"),
        F.coalesce(F.nullif(run_folder, F.lit("")), from_name).alias("snapshot_time"),
        name.alias("file_name"),
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files under a folder or glob, listed without reading their content.

    Columns: location (full path), path (relative, from ``raw_data/``),
    modified_at, length, entity, snapshot_day, snapshot_time, file_name.
    A pattern that matches nothing gives no rows.
    """
    schema = "location string, path string, modified_at timestamp, length bigint"
    try:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return describe_paths(spark.createDataFrame([], schema))
        raise
    files = found.select(
        F.col("path").alias("location"),
        F.regexp_extract("path", _RELATIVE, 1).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
    )
    return describe_paths(files)


def list_raw_files(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Files of the landing area, or of one day's folders only when ``day`` is given."""
    base = f"{root.rstrip('/')}/{RAW_FOLDER}"
    if day is None:
        return list_files(spark, base)
    return list_files(spark, f"{base}/*/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}")


def day_scan(spark: SparkSession, root: str, day_text: str) -> DataFrame:
    """Entry step of the daily load: the day argument turned into that day's files, per entity."""
    day = parse_day(day_text)
    return list_raw_files(spark, root, day).select("entity", "path")


def chosen_runs(files: DataFrame) -> list:
    """The latest run of each entity as (entity, snapshot_day, snapshot_time, in_run_folder) rows.

    One small row per entity and day reaches the driver; the files themselves
    are then read by pattern (``run_patterns``), never listed one by one.
    """
    chosen = latest_snapshot(files).select(
        "entity", "snapshot_day", "snapshot_time", F.col("path").contains("/run=").alias("in_run_folder")
    )
    return chosen.distinct().collect()


def run_patterns(root: str, run) -> list[str]:
    """Glob patterns matching exactly the files of one chosen run."""
    folder = day_folder(literal_path(root), run["entity"], run["snapshot_day"])
    if run["in_run_folder"]:
        return [f"{folder}/run={run['snapshot_time']}"]
    return [f"{folder}/{run['entity']}_{run['snapshot_time']}*"]


def literal_path(path: str) -> str:
    """The pattern that matches exactly this path."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def read_bodies_matching(spark: SparkSession, patterns: list[str]) -> tuple[DataFrame, list[str]]:
    """Whole files matching glob patterns (recursively), one row each with location and body, and the larger files.

    Files of more than ``WHOLE_FILE_BYTES`` are not read here; their locations are for
    ``sources.documents``, which reads a file in parallel.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(patterns)
    large = [r["path"] for r in raw.where(F.col("length") > WHOLE_FILE_BYTES).select("path").collect()]
    small = raw.where(F.col("length") <= WHOLE_FILE_BYTES)
    return small.select(F.col("path").alias("location"), F.col("content").cast("string").alias("body")), large


def latest_snapshot(files: DataFrame) -> DataFrame:
    """Keep, per entity and day, the files of the run with the greatest HHMMSS.

    Arrival time plays no part, so late files of an earlier run never win,
    and the choice is made from paths alone, before any file is parsed.
    """
    runs = files.where(F.col("snapshot_time").isNotNull())
    latest = runs.groupBy("entity", "snapshot_day").agg(F.max("snapshot_time").alias("snapshot_time"))
    # One small row per entity and day: broadcast, so that a run's files, bodies included, don't meet in one task.
    return runs.join(F.broadcast(latest), ["entity", "snapshot_day", "snapshot_time"], "left_semi")


def spread(df: DataFrame) -> DataFrame:
    """Spread a DataFrame read as fewer partitions than the cluster's cores (e.g. one Parquet row
    group of file bodies) so parsing runs in parallel; larger inputs are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_bodies(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Read whole files as text: one row per file with its location and body.

    Locations are exact file paths: glob characters in file names are escaped.
    """
    if not locations:
        return spark.createDataFrame([], "location string, body string")
    raw = spark.read.format("binaryFile").load([literal_path(loc) for loc in locations])
    return raw.select(F.col("path").alias("location"), F.col("content").cast("string").alias("body"))


def envelope_records(bodies: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per element of each envelope's data array, as a VARIANT ``record``.

    Invalid envelopes and empty arrays contribute no rows; ``keep`` columns
    (for example the file path) are carried along.
    """
    keep = keep or []
    data = F.try_variant_get(F.try_parse_json(F.col(body_col)), "$.data", "array<variant>")
    # The array is projected before the explode: expressions beside a generator
    # would be evaluated once per generated row.
    return bodies.select(*keep, data.alias("__data")).select(*keep, F.explode("__data").alias("record"))


def normalized_fields(record: Column) -> Column:
    """The record as a map from normalised key to VARIANT value (null if not an object)."""
    as_map = F.try_variant_get(record, "$", "map<string,variant>")
    return F.transform_keys(as_map, lambda k, v: normalized_name_expr(k))


def field_kinds(records: DataFrame) -> DataFrame:
    """Distinct (normalised field, variant type name) pairs over the records."""
    m = normalized_fields(F.col("record"))
    entries = records.select(F.explode(m).alias("field", "value"))
    return entries.select("field", F.schema_of_variant("value").alias("kind")).distinct()


def _type_for(kinds: set[str]) -> DataType:
    kinds = {k for k in kinds if k != "VOID"}
    if not kinds:
        return StringType()
    ints = {"BIGINT", "INT", "SMALLINT", "TINYINT"}
    if kinds <= ints:
        return LongType()
    if all(k in ints or k in {"DOUBLE", "FLOAT"} or k.startswith("DECIMAL") for k in kinds):
        return DoubleType()
    if kinds == {"BOOLEAN"}:
        return BooleanType()
    return StringType()


def infer_schema(
    spark: SparkSession, bodies: DataFrame, body_col: str = "body", more: DataFrame | None = None
) -> StructType:
    """Infer a schema in normalised names from the records' JSON value kinds.

    ``more`` has VARIANT records beside those in the bodies.

    Whole numbers give bigint, other numbers double, mixed number and text
    give string, as JSON inference does. Fields keep the order in which the
    records list them. Only the small set of (field, kind) pairs reaches the
    driver.
    """
    records = parse_envelopes(bodies, body_col, keep=[]).select(F.explode("data").alias("record"))
    records = records if more is None else records.unionByName(more.select("record"))
    kinds: dict[str, set[str]] = {}
    for row in field_kinds(records).collect():
        kinds.setdefault(row["field"], set()).add(row["kind"])
    if not kinds:
        raise SnapshotError("no records to infer a schema from; declare the entity's schema to load an empty snapshot")
    first = F.get_json_object(F.col(body_col), "$.data[0]")
    keys = bodies.select(F.posexplode(F.json_object_keys(first)).alias("pos", "raw"))
    order = {
        r["field"]: r["pos"]
        for r in keys.select(normalized_name_expr(F.col("raw")).alias("field"), "pos")
        .groupBy("field")
        .agg(F.min("pos").alias("pos"))
        .collect()
    }
    names = sorted(kinds, key=lambda n: (order.get(n, 1 << 30), n))
    return StructType([StructField(n, _type_for(kinds[n])) for n in names])


def typed_field(fields: Column, field: StructField) -> Column:
    """A record's value for ``field`` in its type; a value that would lose something fails the job."""
    value = F.try_element_at(fields, F.lit(field.name))
    typed = F.variant_get(value, "$", field.dataType.simpleString())
    if isinstance(field.dataType, IntegralType):
        number = F.variant_get(value, "$", "double")
        message = F.concat(F.lit(f"{field.name} is not a whole number: "), number.cast("string"))
        typed = F.when(number != F.floor(number), F.raise_error(message)).otherwise(typed)
    return typed.alias(field.name)


def typed_columns(records: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Project VARIANT records onto a schema in normalised names.

    Keys are matched after normalisation; a missing key or a JSON null gives
    null; keys outside the schema are dropped; text holding a number converts
    to the number. A value that cannot convert fails the job.
    """
    keep = keep or []
    m = normalized_fields(F.col("record"))
    cols = [typed_field(F.col("__fields"), f) for f in schema.fields]
    return records.select(*keep, m.alias("__fields")).select(*keep, *cols)


def run_folder(root: str, entity: str, run_at: dt.datetime) -> str:
    """Folder of one extraction run: ``raw_data/<entity>/year=/month=/day=/run=HHMMSS`` (UTC)."""
    utc = run_at.astimezone(dt.timezone.utc) if run_at.tzinfo else run_at
    return f"{day_folder(root, entity, utc.date())}/run={utc:%H%M%S}"


def write_snapshot(df: DataFrame, root: str, entity: str, run_at: dt.datetime, max_records: int = 2000) -> DataFrame:
    """Land ``df`` as envelopes of at most ``max_records`` records in the run's folder.

    Every envelope becomes its own file, in an ``envelope=N/records=K``
    folder, so the written files and their record counts are known from a
    listing without reading the source twice. An empty table gives one
    ``{"data": []}`` file. The run folder must not exist yet, so earlier runs
    are never touched. Returns one row per written file: entity, path (from
    ``raw_data/``) and records.
    """
    from starload.operators.envelopes import to_envelopes

    spark = df.sparkSession
    folder = run_folder(root, entity, run_at)
    # Stored first: a repeated task of the source may return its rows in another order.
    envelopes = to_envelopes(stored(df, "extract"), max_records)
    envelopes.select("envelope", "records", "body").write.mode("errorifexists").partitionBy("envelope", "records").text(folder)
    files = list_files(spark, folder)
    if files.isEmpty():
        empty = spark.createDataFrame([(0, 0, '{"data": []}')], "envelope long, records long, body string")
        empty.write.mode("append").partitionBy("envelope", "records").text(folder)
        files = list_files(spark, folder)
    return files.select(
        F.lit(entity).alias("entity"),
        "path",
        F.regexp_extract("path", r"/records=([0-9]+)/", 1).cast("bigint").alias("records"),
    )


def read_snapshot(
    spark: SparkSession, root: str, entity: str, day: dt.date | str, schema: StructType | None = None
) -> DataFrame:
    """Read an entity's latest snapshot of a day into typed rows with normalised names.

    Fails naming every chosen file that is not a valid envelope. Without a
    schema, types are inferred from the records (an empty snapshot then
    fails); with one, keys are matched after normalisation, extra keys drop,
    and an empty snapshot yields an empty table of that schema.
    """
    day = day if isinstance(day, dt.date) else parse_day(day)
    runs = chosen_runs(list_raw_files(spark, root, day).where(F.col("entity") == entity))
    if not runs:
        raise SnapshotError(f"{entity}: no files for {day.isoformat()}")
    from starload.sources.documents import file_records

    records, bodies, more = file_records(spark, [p for r in runs for p in run_patterns(root, r)])
    problems = records.where(F.col("problem").isNotNull()).select("location", "problem").distinct().collect()
    if problems:
        raise SnapshotError(
            f"{entity}: invalid files: " + "; ".join(f"{r['location']} ({r['problem']})" for r in problems)
        )
    schema = schema or infer_schema(spark, bodies, more=more)
    return typed_columns(records.where(F.col("record").isNotNull()), schema)


def parse_envelopes(df: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Parse each body once: ``keep`` columns plus ``problem`` and ``data`` (array of VARIANT records).

    ``data`` is null when the body is not a valid envelope. The parse is
    projected before its uses, so it runs once per file, not once per use.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != body_col])
    parsed = df.select(*keep, F.try_parse_json(F.col(body_col)).alias("__doc"))
    parsed = parsed.select(*keep, "__doc", F.try_variant_get(F.col("__doc"), "$.data", "variant").alias("__data"))
    problem = envelope_problem_of(F.col("__doc"), F.col("__data"))
    return parsed.select(
        *keep, problem.alias("problem"), F.try_variant_get(F.col("__data"), "$", "array<variant>").alias("data")
    )
