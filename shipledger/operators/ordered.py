"""Running aggregates and as-of joins over groups of any size.

A window function processes a whole group, or the whole table, in a single task. These operators
range-partition the rows into evenly sized slices instead. Each slice computes its own window, which is
then combined with the aggregate of the preceding slices. That requires only one extra row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from shipledger.operators.frames import union_by_name
from shipledger.scratch import staged


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` with a function to combine partial results from consecutive row ranges."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    If ``keys`` is empty, the aggregates run over the whole table. ``order_by`` should have no ties.
    """
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced = staged(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )

    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_totals = slice_totals.select(
        struct(*keys, "_slice").alias("_piece"),
        row_number().over(slice_window).alias("_piece_number"),
        *(
            spec.aggregate(name).over(preceding_slices).alias(f"_before_{name}")
            for name, spec in aggregates.items()
        ),
    )
    # Only a slice's first key can continue from an earlier slice, so the broadcast has at most one row per slice.
    prefix_totals = broadcast(prefix_totals.where(col("_piece_number") > 1))

    row_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    row_window = row_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    return sliced.join(
        prefix_totals, struct(*keys, "_slice") == col("_piece"), "left"
    ).select(
        *df.columns,
        *(
            spec.combine(
                col(f"_before_{name}"), spec.aggregate(spec.value).over(row_window)
            ).alias(name)
            for name, spec in aggregates.items()
        ),
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sequence_col: str,
    into: str,
) -> DataFrame:
    """Join each probe row to its key's latest event at or before ``time_col``, as the struct column ``into``.

    Both DataFrames have the columns ``keys``, ``time_col`` and ``sequence_col``; the last breaks ties between
    events with the same time. The struct is null if no event matches. Probes and events are unioned and
    sorted by time, so the cost scales with the sum of their row counts rather than the product.
    """
    payload_cols = [
        name for name in events.columns if name not in (*keys, time_col, sequence_col)
    ]
    timeline = union_by_name(
        [
            probes.withColumn("_is_probe", lit(True)),
            events.dropna(subset=[*keys, time_col]).select(
                *keys,
                time_col,
                sequence_col,
                lit(False).alias("_is_probe"),
                struct(time_col, sequence_col, *payload_cols).alias("_event"),
            ),
        ]
    )
    with_latest_event = with_running_aggregates(
        timeline,
        keys,
        [time_col, "_is_probe", sequence_col],
        {into: running_max("_event")},
    )
    return with_latest_event.where("_is_probe").select(*probes.columns, into)


def forward_fill_periods(
    df: DataFrame, keys: Sequence[str], period_col: str, into: str
) -> DataFrame:
    """Forward-fill each row from its ``period_col`` until its key's next row, writing each period to ``into``.

    ``df`` has at most one row per key and day or month index, so the date range bounds the window size.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    spans = df.withColumn("_last", coalesce(next_period - 1, period_col))
    return spans.select(*df.columns, explode(sequence(period_col, "_last")).alias(into))
