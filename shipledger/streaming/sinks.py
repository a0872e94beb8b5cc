"""Micro-batch sinks: deduplicated change logs, running totals and row replacement by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipledger.operators.frames import union_by_name
from shipledger.operators.joins import lookup
from shipledger.sources.versions import PartitionLayout
from shipledger.sources.warehouse import Warehouse
from shipledger.streaming.runner import Batch


def filter_unlogged_changes(
    warehouse: Warehouse, log_dataset: str, changes: DataFrame, layout: PartitionLayout
) -> DataFrame:
    """Deduplicate ``changes`` and return those not already in ``log_dataset``.

    Duplicates are identical in every column, so only the partitions that the changes map to are read.
    """
    unique_changes = changes.dropDuplicates(["change_id"])
    if not warehouse.exists(log_dataset):
        return unique_changes
    return unique_changes.join(
        warehouse.read(log_dataset, layout.labels_of(changes)), "change_id", "anti"
    ).select(*changes.columns)


def log_new_changes(
    batch: Batch, log_dataset: str, changes: DataFrame, layout: PartitionLayout
) -> None:
    if batch.is_due(log_dataset):
        batch.warehouse.append(
            log_dataset,
            filter_unlogged_changes(batch.warehouse, log_dataset, changes, layout),
            layout=layout,
            marks=batch.marks,
        )


def add_to_totals(
    batch: Batch,
    dataset: str,
    deltas: DataFrame,
    key_columns: Sequence[str],
    layout: PartitionLayout,
    partition_labels: Collection[str],
    *,
    maxima: Sequence[str] = (),
    keep_if: Column | str = "true",
) -> None:
    """Add ``deltas`` to the running totals in ``dataset``. All deltas must fall within ``partition_labels``.

    Columns in ``maxima`` are aggregated with max instead of sum. Rows whose updated totals do not satisfy
    ``keep_if`` are deleted. Decimal deltas must have precision 38, so that summing does not change their type.
    """
    if not batch.is_due(dataset):
        return
    warehouse = batch.warehouse
    agg_exprs = [
        (F.max if name in maxima else F.sum)(name).alias(name)
        for name in deltas.columns
        if name not in key_columns
    ]
    existing_totals = (
        [warehouse.read(dataset, partition_labels)] if warehouse.exists(dataset) else []
    )
    updated_totals = (
        union_by_name([deltas, *existing_totals])
        .groupBy(*key_columns)
        .agg(*agg_exprs)
        .where(keep_if)
    )
    warehouse.restate(
        dataset, updated_totals, layout, partition_labels, marks=batch.marks
    )


def replace_rows_by_key(
    warehouse: Warehouse,
    dataset: str,
    keys: DataFrame,
    new_rows: DataFrame,
    layout: PartitionLayout,
    partition_labels: Collection[str],
) -> None:
    """Delete rows matching ``keys`` and insert ``new_rows`` in the given partitions. ``keys`` must be distinct."""
    unchanged_rows = (
        [lookup(warehouse.read(dataset, partition_labels), keys, keys.columns, "anti")]
        if warehouse.exists(dataset)
        else []
    )
    warehouse.restate(
        dataset, union_by_name([new_rows, *unchanged_rows]), layout, partition_labels
    )
