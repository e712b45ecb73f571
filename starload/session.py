"""Spark session settings for the jobs, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starload.sources import fs

# Settings every job relies on: UTC so dates and run times never shift,
# adaptive execution for runtime re-planning (partition coalescing, skew
# splitting, broadcast conversion from measured sizes).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "starload", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder (``spark.checkpoint.dir``) that every executor can read.

    A local session without one gets a fresh temporary folder, as driver and
    executors are then one process. On a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    found = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; intermediate tables need a shared folder")
        found = tempfile.mkdtemp(prefix="starload-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(found)
    return found


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh folder for intermediate tables under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/starload-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint when it feeds several later passes.

    Later passes read stored rows instead of recomputing the upstream joins,
    and a lost executor does not replay them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Like ``materialize``, but compressed and with column pruning for later passes.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``stored`` for the length of a block, which ends with the removal of the new folder.

    What the block returns must not read the rows any more.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        fs.delete_own(df.sparkSession, path)
