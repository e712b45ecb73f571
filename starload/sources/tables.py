"""The table store the star is written to: versioned Parquet folders.

A table at ``<path>`` is a set of version folders ``v=000001``, ``v=000002``,
... Each version is written whole by one Spark job, and Spark's committer
writes ``_SUCCESS`` only when the job commits. The table's current content is
the highest version holding ``_SUCCESS``, so

* replacing a table is atomic: readers see the old or the new version, never
  a half-written one;
* a write stopped midway leaves an uncommitted folder that is never read;
  the table stays at its previous version and a rerun writes a new one;
* a table can be read and replaced in the same job, since the new version
  never overwrites the files being read.

Earlier versions stay in place (the store deletes nothing it did not create
in the same run); pruning old versions is an operator's decision.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from starload.sources import fs

_VERSION = re.compile(r"^v=(\d+)$")


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in fs.list_dir_names(spark, path):
        m = _VERSION.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    """The folder of a version of the table at ``path``."""
    return f"{path.rstrip('/')}/v={version:06d}"


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all committed versions of the table, rising."""
    return [v for v in _versions(spark, path) if fs.exists(spark, f"{version_path(path, v)}/_SUCCESS")]


def next_version(spark: SparkSession, *paths: str) -> int:
    """A number above every version folder of the tables, committed or not."""
    return max((v for path in paths for v in _versions(spark, path)), default=0) + 1


def current_version(spark: SparkSession, path: str) -> int | None:
    """The highest committed version of the table, or None when it holds none."""
    for v in reversed(_versions(spark, path)):
        if fs.exists(spark, f"{version_path(path, v)}/_SUCCESS"):
            return v
    return None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's current content, or None when no committed version exists."""
    v = current_version(spark, path)
    if v is None:
        return None
    return spark.read.parquet(version_path(path, v))


def write_table(df: DataFrame, path: str, version: int | None = None) -> int:
    """Write ``df`` as the table's next version, or as a given later one, and return its number.

    The version number is above every folder present, committed or not, so
    a rerun never writes into the remains of an interrupted write.
    """
    spark = df.sparkSession
    version = version or next_version(spark, path)
    df.write.mode("errorifexists").parquet(version_path(path, version))
    if not fs.exists(spark, f"{version_path(path, version)}/_SUCCESS"):
        raise RuntimeError(f"{path}: version {version} has no _SUCCESS file; tables need that marker switched on")
    return version


def superseded_versions(spark: SparkSession, path: str, keep: int) -> list[str]:
    """Folders of the table's versions beyond the latest ``keep`` committed ones, for an operator to remove."""
    if keep < 1:
        raise ValueError("at least the current version must be kept")
    kept = committed_versions(spark, path)[-keep:]
    return [version_path(path, v) for v in _versions(spark, path) if kept and v < kept[0]]


def restore_version(spark: SparkSession, path: str, version: int) -> int:
    """Make an earlier version current again by writing its rows as the next one."""
    return write_table(read_version(spark, path, version), path)


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A specific committed version of the table (earlier versions stay readable)."""
    if not fs.exists(spark, f"{version_path(path, version)}/_SUCCESS"):
        raise ValueError(f"{path}: version {version} is not committed")
    return spark.read.parquet(version_path(path, version))
