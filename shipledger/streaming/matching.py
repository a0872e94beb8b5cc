"""Join line item inserts to order inserts across their two change feeds.

Spark's stream-stream outer join requires watermarks, which would drop late changes. Instead, both sides are
appended to logs partitioned by order key range. A line with no order is written immediately as unmatched, then
updated when its order arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from shipledger.functions.dates import SECONDS_PER_HOUR, seconds_between, time_bucket
from shipledger.operators.changes import is_insert
from shipledger.operators.frames import union_by_name
from shipledger.operators.joins import join_many_to_many, lookup
from shipledger.scratch import staged_briefly
from shipledger.session import run_concurrently
from shipledger.sources.schemas import get_feed_columns
from shipledger.sources.tables import SourceLike, feed_name
from shipledger.sources.warehouse import Target, Warehouse
from shipledger.streaming.runner import Batch, Pace, Stream
from shipledger.streaming.sinks import replace_rows_by_key, log_new_changes

ORDER_LINE_MATCHES = "live.order_line_matches"

_INSERT_LOGS = {"lineitem": "control.line_inserts", "orders": "control.order_inserts"}
_JOIN_KEYS = ["order_key", "hour"]


def _read_inserts(
    stream: Stream, source: SourceLike, table: str, order_key: str, party_key: str
) -> DataFrame:
    """Read a feed's inserts into a common schema. ``party_key`` is the line's supplier or the order's customer."""
    changes = stream.read(source, feed_name(table), get_feed_columns(table))
    return changes.where(is_insert()).select(
        lit(table).alias("feed"),
        "change_id",
        "changed_at",
        time_bucket("changed_at", SECONDS_PER_HOUR).alias("hour"),
        col(order_key).alias("order_key"),
        col(party_key).alias("party_key"),
    )


def _explode_adjacent_hours(inserts: DataFrame) -> DataFrame:
    return inserts.withColumn(
        "hour", explode(sequence(col("hour") - 1, col("hour") + 1))
    )


def _match_lines_to_orders(
    line_inserts: DataFrame, order_inserts: DataFrame
) -> DataFrame:
    """Left join each line to its order's inserts within one hour. Skewed (order, hour) join keys are salted."""
    lines = line_inserts.withColumnsRenamed(
        {"change_id": "line_change_id", "party_key": "supplier_key"}
    )
    orders = _explode_adjacent_hours(order_inserts).withColumnsRenamed(
        {
            "change_id": "order_change_id",
            "party_key": "customer_key",
            "changed_at": "ordered_at",
        }
    )
    matched_lines = (
        join_many_to_many(lines, orders, _JOIN_KEYS)
        .withColumn("gap_seconds", seconds_between("ordered_at", "changed_at"))
        .where(F.abs("gap_seconds") <= SECONDS_PER_HOUR)
    )
    unmatched_lines = lines.join(
        matched_lines.select("line_change_id").distinct(), "line_change_id", "anti"
    )
    return union_by_name([matched_lines, unmatched_lines]).select(
        "line_change_id",
        "order_change_id",
        "order_key",
        "supplier_key",
        "customer_key",
        "gap_seconds",
    )


def _rematch_affected_lines(batch: Batch) -> None:
    """Log the batch's inserts and rematch all lines with the same order key in the same or an adjacent hour."""
    warehouse = batch.warehouse
    layout = warehouse.key_ranges(_INSERT_LOGS["lineitem"], "order_key")

    def log_inserts(table: str) -> None:
        log_new_changes(
            batch,
            _INSERT_LOGS[table],
            batch.rows.where(col("feed") == table).drop("feed"),
            layout,
        )

    run_concurrently(warehouse.spark, log_inserts, _INSERT_LOGS)
    partition_labels = layout.labels_of(batch.rows)
    affected_keys = _explode_adjacent_hours(batch.rows.select(*_JOIN_KEYS)).distinct()
    with staged_briefly(
        lookup(
            warehouse.read(_INSERT_LOGS["lineitem"], partition_labels),
            affected_keys,
            _JOIN_KEYS,
            "semi",
        )
    ) as lines:
        matches = _match_lines_to_orders(
            lines, warehouse.read(_INSERT_LOGS["orders"], partition_labels)
        )
        line_change_ids = lines.select(col("change_id").alias("line_change_id"))
        replace_rows_by_key(
            warehouse,
            ORDER_LINE_MATCHES,
            line_change_ids,
            matches,
            layout,
            partition_labels,
        )


def stream_order_line_match(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Join line inserts to order inserts at most an hour apart, keeping unmatched lines in the result."""
    stream = Stream(Warehouse.of(spark, target), "order_line_match", pace)
    lines = _read_inserts(stream, source, "lineitem", "l_orderkey", "l_suppkey")
    orders = _read_inserts(stream, source, "orders", "o_orderkey", "o_custkey")
    stream.run(lines.unionByName(orders), _rematch_affected_lines)
    return stream.warehouse.read(ORDER_LINE_MATCHES)
