"""Lifecycle operations for a materialized dataset: full refresh, schema migration and catalog description."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shipledger.operators.changes import apply_changes
from shipledger.plans.bronze import BRONZE, ensure_bronze, ingest_table
from shipledger.plans.conformed import conformed
from shipledger.plans.medallion import dataset_label
from shipledger.sources.schemas import FEED_KEYS, LINEITEM
from shipledger.sources.tables import (
    SourceLike,
    feed_name,
    read_tables_concurrently,
    read_table,
)
from shipledger.sources.warehouse import SchemaChangedError, Target, Warehouse

ORDER_LINES = "staging.order_lines"


def materialize_refresh(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    table: str = "orders",
) -> DataFrame:
    """Fully refresh one bronze dataset from its snapshot and change feed, preserving its definition."""
    warehouse = Warehouse.of(spark, target)
    ensure_bronze(warehouse, source, (table,))
    snapshot, feed = read_tables_concurrently(spark, source, [table, feed_name(table)])
    ingest_table(warehouse, table, apply_changes(snapshot, feed, FEED_KEYS[table]))
    return warehouse.read(BRONZE[table])


def materialize_replace(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Migrate the staged order lines from the source schema to the conformed schema, under the same name.

    A refresh rejects the schema change, so the dataset is replaced, which also drops its description.
    Subsequent runs only refresh it.
    """
    warehouse = Warehouse.of(spark, target)
    lines = read_table(spark, source, "lineitem")
    if not warehouse.exists(ORDER_LINES):
        warehouse.replace(
            ORDER_LINES,
            lines.select(*LINEITEM),
            description="Order lines with their source columns",
        )
    migrated = conformed("lineitem", lines)
    try:
        warehouse.refresh(ORDER_LINES, migrated)
    except SchemaChangedError:
        warehouse.replace(ORDER_LINES, migrated)
    return warehouse.read(ORDER_LINES)


def materialize_comment(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    description: str | None = None,
) -> DataFrame:
    """Ingest the orders with a description, then read the description and row count back through the catalog."""
    warehouse = Warehouse.of(spark, target)
    ingest_table(
        warehouse,
        "orders",
        read_table(spark, source, "orders"),
        description=description,
    )
    view_name = warehouse.catalog_name(BRONZE["orders"])
    return spark.table(view_name).agg(
        dataset_label(BRONZE["orders"]),
        lit(spark.catalog.getTable(view_name).description)
        .cast("string")
        .alias("description"),
        count("*").alias("row_count"),
    )
