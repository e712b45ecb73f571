"""Operational source tables exported as one Parquet dataset per table.

``<source_dir>/<table>.parquet`` holds a full read of one source table. The
six tables of the retail system map to the extraction entities below; the
orders table is exported as ``order_headers`` because ``order`` is a
reserved word in the source database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.operators.cleaning import normalize_columns

# Source table name -> extraction entity name (the folder under raw_data/).
ENTITY_OF_TABLE = {
    "customers": "customers",
    "products": "products",
    "order_headers": "orders",
    "shipping": "shipping",
    "order_details": "order_details",
    "returned": "returned",
}
TABLE_OF_ENTITY = {e: t for t, e in ENTITY_OF_TABLE.items()}
ENTITIES = ["customers", "products", "orders", "shipping", "order_details", "returned"]


def read_source_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one exported source table with normalised column names."""
    return normalize_columns(spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet"), table)


def read_entity(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Read the export of an extraction entity (``orders`` reads ``order_headers``)."""
    return read_source_table(spark, source_dir, TABLE_OF_ENTITY[entity])


def source_entities(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """All six entities of the retail source, keyed by entity name."""
    return {e: read_entity(spark, source_dir, e) for e in ENTITIES}
