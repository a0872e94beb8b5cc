"""Order fulfilment reports: lead times, on-time in-full (OTIF) status and overdue backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    inline,
    least,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from shipledger.functions.numbers import or_zero, ratio
from shipledger.functions.text import normalize_code
from shipledger.operators.ordered import forward_fill_periods
from shipledger.plans.silver import FactSource, read_facts


def compute_lead_times(facts: DataFrame) -> DataFrame:
    """Compute mean handling and transit days per ship mode and order priority.

    Only facts with ``order_date <= ship_date <= receipt_date`` are included. They are pre-aggregated by
    raw code, so normalization runs once per group instead of once per line.
    """
    code_columns = ("ship_mode", "order_priority")
    totals_by_raw_code = (
        facts.where(col("ship_date").between(col("order_date"), col("receipt_date")))
        .groupBy(*code_columns)
        .agg(
            count("*").alias("lines"),
            F.sum(datediff("ship_date", "order_date")).alias("handling"),
            F.sum(datediff("receipt_date", "ship_date")).alias("transit"),
            F.sum("late_flag").alias("late"),
            count("commit_date").alias("promised"),
        )
    )
    return totals_by_raw_code.groupBy(
        *(normalize_code(name).alias(name) for name in code_columns)
    ).agg(
        F.sum("lines").alias("line_items"),
        ratio(F.sum("handling"), F.sum("lines")).alias("average_handling_days"),
        ratio(F.sum("transit"), F.sum("lines")).alias("average_transit_days"),
        ratio(F.sum("late"), F.sum("promised")).alias("late_rate"),
    )


def compute_order_fulfilment(facts: DataFrame) -> DataFrame:
    """Return fulfilment metrics per order. An order is not OTIF if any line has a null commit or receipt date."""
    order_supplier_totals = facts.groupBy("order_key", "supplier_key").agg(
        count("*").alias("lines"),
        count_if(col("receipt_date").isNull()).alias("open"),
        F.sum("late_flag").alias("late"),
        F.sum("on_time_flag").alias("on_time"),
        F.max("receipt_date").alias("last_receipt"),
        F.max("ship_delay_days").alias("delay"),
    )
    delay_sort_key = when(col("late") > 0, struct(-col("delay"), "supplier_key"))
    return order_supplier_totals.groupBy("order_key").agg(
        F.sum("lines").alias("line_items"),
        count("*").alias("supplier_count"),
        F.sum("open").alias("open_lines"),
        F.sum("late").alias("late_lines"),
        when(F.sum("open") == 0, F.max("last_receipt")).alias("completed_on"),
        (F.sum("on_time") == F.sum("lines")).alias("on_time_in_full"),
        min_by("supplier_key", delay_sort_key).alias("worst_supplier_key"),
    )


def compute_overdue_backlog(facts: DataFrame, report_date: date) -> DataFrame:
    """Return one row per region and day with overdue facts, up to ``report_date``.

    To avoid exploding each fact into one row per overdue day, it contributes a positive delta when it
    enters the backlog and a negative delta when it leaves. The backlog is the running total of these
    deltas, aggregated by region and day.
    """
    report_day = unix_date(lit(report_date))
    due_day = unix_date("commit_date")
    intervals = (
        facts.withColumns(
            {
                "enters": due_day + 1,
                "leaves": least(unix_date("receipt_date"), report_day + 1),
            }
        )
        .where(col("enters") < col("leaves"))
        .groupBy("region_key", "enters", "leaves")
        .agg(
            count("*").alias("lines"),
            F.sum(or_zero("net_revenue")).alias("revenue"),
            F.sum(due_day).alias("due"),
        )
    )
    measures = ("lines", "revenue", "due")

    def to_delta(day_column: str, negate: bool) -> Column:
        signed_measures = (
            (-col(name) if negate else col(name)).alias(name) for name in measures
        )
        return struct(col(day_column).alias("since"), *signed_measures)

    deltas = intervals.select(
        "region_key", inline(array(to_delta("enters", False), to_delta("leaves", True)))
    )
    running_window = Window.partitionBy("region_key").orderBy("since")
    backlog = deltas.groupBy("region_key", "since").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    backlog = backlog.withColumns(
        {name: F.sum(name).over(running_window) for name in measures}
    )

    line_count = col("lines")
    return (
        forward_fill_periods(backlog, ["region_key"], "since", into="day")
        .where(line_count > 0)
        .select(
            "region_key",
            date_from_unix_date("day").alias("backlog_date"),
            line_count.alias("overdue_lines"),
            col("revenue").alias("overdue_net_revenue"),
            ratio(line_count * col("day") - col("due"), line_count).alias(
                "average_days_overdue"
            ),
        )
    )


def lead_time_by_mode_priority(spark: SparkSession, source: FactSource) -> DataFrame:
    """Split lead time into handling and transit for each ship mode and order priority."""
    return compute_lead_times(read_facts(spark, source))


def order_fulfilment(spark: SparkSession, source: FactSource) -> DataFrame:
    """Report whether each order arrived on time and in full, and which late supplier had the longest delay."""
    return compute_order_fulfilment(read_facts(spark, source))


def overdue_backlog_daily(
    spark: SparkSession, source: FactSource, *, report_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Report the overdue line count and net revenue by day and region."""
    return compute_overdue_backlog(read_facts(spark, source), report_date)
