"""Keep a current customer table from customer files as they land.

Each micro-batch decodes the valid envelopes among its files, keeps per
customer id the record of the latest-landed file (ties by path), and merges
it into the table so that a record replaces the stored one only when it
landed later. Invalid files (not JSON, no data array) are listed in a
``rejected`` table and never stop the stream. The merge keeps the landing
time in the table, so any batching and any restart give the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from starload.sources import fs
from starload.sources.landing import parse_envelopes, typed_columns
from starload.sources.tables import read_table, write_table
from starload.streaming.files import landed_file_stream

CUSTOMER_FIELDS = StructType(
    [StructField("customer_id", StringType()), StructField("customer_name", StringType()), StructField("segment", StringType())]
)


def _apply_batch(table_path: str, rejected_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = parse_envelopes(batch.select("path", "landed_at", "body"), keep=["path", "landed_at"])
        bad = checked.where(F.col("problem").isNotNull()).select("path", "landed_at", "problem")
        target = f"{rejected_path}/batch={batch_id}"
        # A folder without the marker is left from a batch that was stopped while writing its list.
        if not fs.exists(spark, f"{target}/_SUCCESS"):
            bad.write.mode("append").parquet(target)
        recs = checked.where(F.col("problem").isNull()).select("path", "landed_at", F.explode("data").alias("record"))
        rows = typed_columns(recs, CUSTOMER_FIELDS, keep=["path", "landed_at"]).where(F.col("customer_id").isNotNull())
        rows = rows.select(
            "customer_id", "customer_name", "segment", F.col("path").alias("source_path"), F.col("landed_at")
        )
        current = read_table(spark, table_path)
        both = rows if current is None else current.unionByName(rows)
        best = both.groupBy("customer_id").agg(
            F.max(F.struct("landed_at", "source_path", "customer_name", "segment")).alias("__r")
        )
        merged = best.select(
            "customer_id",
            F.col("__r.customer_name").alias("customer_name"),
            F.col("__r.segment").alias("segment"),
            F.col("__r.source_path").alias("source_path"),
            F.col("__r.landed_at").alias("landed_at"),
        )
        write_table(merged, table_path)

    return apply


def start_customer_upsert(
    spark: SparkSession, customer_folder: str, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over ``customer_folder`` (the customers' raw files) into ``table_path``."""
    files = landed_file_stream(spark, customer_folder)
    writer = files.writeStream.foreachBatch(_apply_batch(table_path, f"{table_path}_rejected")).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_customers(spark: SparkSession, table_path: str) -> DataFrame:
    """The current customer table: one row per customer_id with the winning file."""
    return read_table(spark, table_path).select("customer_id", "customer_name", "segment", "source_path")
