"""Streaming metrics from the line item change feed: data quality, supplier totals and late delivery alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, explode, lit, sequence

from shipledger.functions.dates import (
    SECONDS_PER_HOUR,
    seconds_between,
    utc_day,
    utc_hour,
)
from shipledger.functions.measures import late_flag, net_revenue
from shipledger.functions.numbers import all_not_null, or_zero, ratio
from shipledger.operators.changes import is_delete
from shipledger.operators.frames import conform
from shipledger.operators.joins import lookup
from shipledger.plans.merge import MergeTarget
from shipledger.scratch import staged_briefly
from shipledger.sources.schemas import FEED_KEYS, LINEITEM, get_feed_columns
from shipledger.sources.tables import SourceLike, feed_name, read_table
from shipledger.sources.versions import by_day, by_utc_day
from shipledger.sources.warehouse import Target, Warehouse
from shipledger.streaming.runner import Batch, Pace, Stream
from shipledger.streaming.sinks import (
    add_to_totals,
    replace_rows_by_key,
    log_new_changes,
    filter_unlogged_changes,
)

FEED_QUALITY = "live.feed_quality"
SUPPLIER_TOTALS = "live.supplier_totals"
LATE_DELIVERY_ALERTS = "live.late_delivery_alerts"

_COUNTED_CHANGES = "control.counted_changes"
_COUNTED_LINES = "control.counted_lines"
_RECEIPTS = "control.receipts"

_LINE_KEYS = FEED_KEYS["lineitem"]
_COUNTED_COLUMNS = (
    *_LINE_KEYS,
    "l_suppkey",
    "l_extendedprice",
    "l_discount",
    "l_commitdate",
    "l_receiptdate",
)


def _read_line_feed(stream: Stream, source: SourceLike) -> DataFrame:
    return stream.read(source, feed_name("lineitem"), get_feed_columns("lineitem"))


def _compute_feed_counters(raw_changes: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Compute each row's increments to the hourly counters. Only the ``deliveries`` counter includes duplicates."""
    tagged_changes = raw_changes.withColumn("is_new", lit(False)).unionByName(
        new_changes.withColumn("is_new", lit(True))
    )
    is_new = col("is_new")
    lag_seconds = seconds_between("changed_at", "published_at")
    counter_conditions = {
        "deliveries": ~is_new,
        "change_count": is_new,
        "deletes": is_new & is_delete(),
        "null_supplier_changes": is_new & ~is_delete() & col("l_suppkey").isNull(),
        "late_changes": is_new & (lag_seconds > SECONDS_PER_HOUR),
    }
    return tagged_changes.select(
        utc_hour("changed_at").alias("hour_start"),
        *(
            condition.cast("int").alias(name)
            for name, condition in counter_conditions.items()
        ),
        lag_seconds.alias("max_lag_seconds"),
    )


def stream_feed_quality(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track the line feed's hourly volume, duplicates, late-arriving changes and null supplier keys."""
    stream = Stream(Warehouse.of(spark, target), "feed_quality", pace)
    change_layout = by_utc_day("changed_at")
    metrics_layout = by_utc_day("hour_start")

    def update_counters(batch: Batch) -> None:
        # Write the log last, so a batch retried before that commit still treats its changes as new.
        if batch.is_due(_COUNTED_CHANGES):
            log_layout = change_layout.on("published_at")
            with staged_briefly(
                filter_unlogged_changes(
                    batch.warehouse, _COUNTED_CHANGES, batch.rows, log_layout
                )
            ) as new_changes:
                counters = _compute_feed_counters(batch.rows, new_changes)
                partition_labels = change_layout.labels_of(batch.rows)
                add_to_totals(
                    batch,
                    FEED_QUALITY,
                    counters,
                    ["hour_start"],
                    metrics_layout,
                    partition_labels,
                    maxima=["max_lag_seconds"],
                )
                log_entries = new_changes.select("change_id", "published_at")
                batch.warehouse.append(
                    _COUNTED_CHANGES, log_entries, layout=log_layout, marks=batch.marks
                )

    stream.run(
        _read_line_feed(stream, source).select(
            "change_id", "op", "changed_at", "published_at", "l_suppkey"
        ),
        update_counters,
    )
    return stream.warehouse.read(FEED_QUALITY)


def _compute_supplier_deltas(lines: DataFrame, *, withdrawn: bool = False) -> DataFrame:
    """Compute each line's contribution to its supplier's totals, negated if ``withdrawn`` is set."""
    measures = {
        "line_items": lit(1),
        "open_lines": col("l_receiptdate").isNull().cast("int"),
        "late_shipments": late_flag(),
        "net_revenue": or_zero(net_revenue()).cast("decimal(38,4)"),
    }
    return lines.where(all_not_null("l_suppkey")).select(
        col("l_suppkey").alias("supplier_key"),
        *(
            (-measure if withdrawn else measure).alias(name)
            for name, measure in measures.items()
        ),
    )


def stream_supplier_totals(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally maintain supplier totals as lines are inserted, updated, reassigned and deleted.

    Each batch subtracts the lines it replaces and adds their new versions, so totals are never fully recomputed.
    """
    warehouse = Warehouse.of(spark, target)
    stream = Stream(warehouse, "supplier_totals", pace)
    merge_target = MergeTarget(warehouse, _COUNTED_LINES, _LINE_KEYS)

    def apply_deltas(batch: Batch, deltas: DataFrame) -> None:
        layout = warehouse.key_ranges(SUPPLIER_TOTALS, "supplier_key")
        partition_labels = layout.labels_of(deltas)
        add_to_totals(
            batch,
            SUPPLIER_TOTALS,
            deltas,
            ["supplier_key"],
            layout,
            partition_labels,
            keep_if="line_items > 0",
        )

    def merge_batch(batch: Batch) -> None:
        def update_totals(changes: DataFrame, replaced_lines: DataFrame) -> None:
            additions = _compute_supplier_deltas(changes.where(~is_delete()))
            apply_deltas(
                batch,
                additions.unionByName(
                    _compute_supplier_deltas(replaced_lines, withdrawn=True)
                ),
            )

        merge_target.merge(batch.rows, before=update_totals)

    if not warehouse.exists(_COUNTED_LINES):
        column_specs = {name: (name, LINEITEM[name]) for name in _COUNTED_COLUMNS}
        initial_lines = conform(read_table(spark, source, "lineitem"), column_specs)
        warehouse.refresh(
            _COUNTED_LINES,
            initial_lines,
            layout=warehouse.key_ranges(_COUNTED_LINES, "l_orderkey"),
        )
    if not warehouse.exists(SUPPLIER_TOTALS):
        # Apply the initial snapshot as batch -1, ahead of the first micro-batch.
        snapshot = Batch(warehouse.read(_COUNTED_LINES), -1, stream.name, warehouse)
        apply_deltas(snapshot, _compute_supplier_deltas(snapshot.rows))
    stream.run(
        _read_line_feed(stream, source).select(
            "change_id", "op", "changed_at", *_COUNTED_COLUMNS
        ),
        merge_batch,
    )
    return warehouse.read(SUPPLIER_TOTALS)


def _extract_receipts(changes: DataFrame) -> DataFrame:
    """Select changes that record a delivery on its receipt date, excluding corrections to older deliveries."""
    is_receipt = ~is_delete() & (col("l_receiptdate") == utc_day("changed_at"))
    return changes.where(is_receipt & all_not_null("l_suppkey", "l_commitdate")).select(
        "change_id",
        col("l_suppkey").alias("supplier_key"),
        "l_receiptdate",
        late_flag().alias("late"),
    )


def _explode_receipt_window(days_before: int, days_after: int) -> Column:
    """Generate one row per day in the given inclusive range around the receipt date."""
    return explode(
        sequence(
            date_sub("l_receiptdate", days_before),
            date_add("l_receiptdate", days_after),
        )
    )


def _aggregate_lateness_by_window(receipts: DataFrame, window_days: int) -> DataFrame:
    """Count total and late receipts per supplier and sliding window, pre-aggregating by day before the explode."""
    grouped_by_day = receipts.groupBy("supplier_key", "l_receiptdate")
    daily_counts = grouped_by_day.agg(
        count("*").alias("all"), F.sum("late").alias("late")
    )
    return (
        daily_counts.withColumn(
            "window_start", _explode_receipt_window(window_days - 1, 0)
        )
        .groupBy("supplier_key", "window_start")
        .agg(F.sum("all").alias("receipts"), F.sum("late").alias("late_receipts"))
        .withColumn("late_rate", ratio("late_receipts", "receipts"))
    )


def stream_late_delivery_alerts(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    window_days: int = 7,
    min_receipts: int = 5,
    pace: Pace = Pace(),
) -> DataFrame:
    """Flag suppliers when more than half of their receipts in a sliding window of days are late.

    Each batch recomputes only the windows that contain its receipts, so late-arriving
    receipts can still raise or clear an alert.
    """
    stream = Stream(Warehouse.of(spark, target), "late_delivery_alerts", pace)
    is_alert = (col("receipts") >= min_receipts) & (
        2 * col("late_receipts") > col("receipts")
    )

    def update_alerts(batch: Batch) -> None:
        log_new_changes(batch, _RECEIPTS, batch.rows, by_day("l_receiptdate"))
        layout = by_day("window_start")
        offset_days = window_days - 1
        supplier_dates = batch.rows.select("supplier_key", "l_receiptdate").distinct()
        partition_labels = layout.labels_of(
            supplier_dates.select(
                _explode_receipt_window(offset_days, offset_days).alias("window_start")
            )
        )
        suppliers = supplier_dates.select("supplier_key").distinct()
        window_receipts = lookup(
            batch.warehouse.read(_RECEIPTS, partition_labels),
            suppliers,
            ["supplier_key"],
            "semi",
        )
        affected_windows = supplier_dates.select(
            "supplier_key",
            _explode_receipt_window(offset_days, 0).alias("window_start"),
        ).distinct()
        with staged_briefly(affected_windows) as windows:
            alerts = (
                _aggregate_lateness_by_window(window_receipts, window_days)
                .where(is_alert)
                .join(windows, windows.columns, "semi")
            )
            replace_rows_by_key(
                batch.warehouse,
                LATE_DELIVERY_ALERTS,
                windows,
                alerts,
                layout,
                layout.labels_of(windows),
            )

    stream.run(_extract_receipts(_read_line_feed(stream, source)), update_alerts)
    return stream.warehouse.read(LATE_DELIVERY_ALERTS)
