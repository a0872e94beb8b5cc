"""The bronze layer: raw copies of the source tables.

Nothing is filtered, trimmed or deduplicated, so downstream layers can always be rebuilt and audited from here. Tables
with a change feed are range-partitioned by key; order lines use the order key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipledger.operators.frames import require_columns
from shipledger.session import run_concurrently
from shipledger.sources.schemas import COLUMNS, FEED_KEYS
from shipledger.sources.tables import SourceLike, Tables, read_table
from shipledger.sources.warehouse import Watermarks, Target, Warehouse

BRONZE = {table: f"bronze.{table}" for table in Tables._fields}
DEFAULT_DESCRIPTIONS = {"orders": "Bronze ingestion of raw_orders"}

# These tables overwrite their schema when a source column changes type. All others reject the load.
_OVERWRITE_SCHEMA_TABLES = {"lineitem"}


def ingest_table(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    *,
    description: str | None = None,
    marks: Watermarks | None = None,
) -> None:
    """Write a source table's declared columns to bronze, failing if any are missing."""
    require_columns(df, COLUMNS[table], table)
    dataset = BRONZE[table]
    if description is None and not warehouse.exists(dataset):
        description = DEFAULT_DESCRIPTIONS.get(table)
    write = (
        warehouse.replace if table in _OVERWRITE_SCHEMA_TABLES else warehouse.refresh
    )
    layout = (
        warehouse.key_ranges(dataset, FEED_KEYS[table][0])
        if table in FEED_KEYS
        else None
    )
    write(
        dataset,
        df.select(*COLUMNS[table]),
        description=description,
        layout=layout,
        marks=marks,
    )


def ensure_bronze(
    warehouse: Warehouse, source: SourceLike, tables: tuple[str, ...] = Tables._fields
) -> None:
    """Ingest any of ``tables`` that do not yet exist in bronze."""
    spark = warehouse.spark
    missing_tables = [table for table in tables if not warehouse.exists(BRONZE[table])]
    run_concurrently(
        spark,
        lambda table: ingest_table(warehouse, table, read_table(spark, source, table)),
        missing_tables,
    )


def _ingest_and_read(
    spark: SparkSession,
    source: SourceLike,
    target: Target,
    table: str,
    description: str | None = None,
) -> DataFrame:
    warehouse = Warehouse.of(spark, target)
    ingest_table(
        warehouse, table, read_table(spark, source, table), description=description
    )
    return warehouse.read(BRONZE[table])


def bronze_lineitem(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Ingest raw order lines into bronze, overwriting the existing schema and data."""
    return _ingest_and_read(spark, source, target, "lineitem")


def bronze_orders(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    description: str | None = None,
) -> DataFrame:
    """Ingest raw orders into bronze, with a description that persists across refreshes."""
    return _ingest_and_read(spark, source, target, "orders", description)


def bronze_supplier(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Ingest raw suppliers into bronze, creating or refreshing the dataset."""
    return _ingest_and_read(spark, source, target, "supplier")


def bronze_nation(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Ingest the raw nation table into bronze, creating or refreshing the dataset."""
    return _ingest_and_read(spark, source, target, "nation")


def bronze_region(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Ingest the raw region table into bronze, creating or refreshing the dataset."""
    return _ingest_and_read(spark, source, target, "region")


def source_table_scan(
    spark: SparkSession, source: SourceLike, *, table: str = "lineitem"
) -> DataFrame:
    """Read a source table unchanged to check what its configured name resolves to."""
    return read_table(spark, source, table)
