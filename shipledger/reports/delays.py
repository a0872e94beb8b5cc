"""Delivery reports: supplier delay percentiles, late delivery streaks and transit times.

Each report first aggregates the lines to one row per group and day. Window partition size is therefore
bounded by the number of days, regardless of how many lines a group has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    product,
    when,
)

from shipledger.functions.dates import month_start
from shipledger.functions.measures import delay_days
from shipledger.functions.numbers import ratio
from shipledger.functions.text import normalize_code
from shipledger.operators.keys import count_by_key
from shipledger.sources.tables import SourceLike, read_table


def _get_delivery_delays(lines: DataFrame) -> DataFrame:
    deliveries = lines.select("l_suppkey", "l_receiptdate", delay_days())
    return deliveries.toDF("supplier_key", "day", "delay").where(
        "supplier_key IS NOT NULL AND delay IS NOT NULL"
    )


def compute_delay_percentiles(
    lines: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each supplier's signed delay from its delay histogram."""
    window = Window.partitionBy("supplier_key")
    histogram = count_by_key(
        _get_delivery_delays(lines), ["supplier_key", "delay"]
    ).withColumns(
        {
            "up_to": F.sum("rows").over(window.orderBy("delay")),
            "total": F.sum("rows").over(window),
        }
    )
    return histogram.groupBy("supplier_key").agg(
        F.sum("rows").alias("line_items"),
        *(
            F.min(
                when(100 * col("up_to") >= percent * col("total"), col("delay"))
            ).alias(f"delay_p{percent}")
            for percent in percentiles
        ),
    )


def find_late_streaks(lines: DataFrame, min_days: int) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive delivery days on which most of a supplier's lines were late."""
    late_count = count_if(col("delay") > 0)
    daily = _get_delivery_delays(lines).groupBy("supplier_key", "day")
    daily = daily.agg(
        late_count.alias("late"), (2 * late_count > count("*")).alias("is_bad")
    )
    # Gaps and islands: the running count of non-late days is constant within a streak.
    streak_id = count_if(~col("is_bad")).over(
        Window.partitionBy("supplier_key").orderBy("day")
    )
    return (
        daily.withColumn("streak", streak_id)
        .where("is_bad")
        .groupBy("supplier_key", "streak")
        .agg(
            F.min("day").alias("streak_start"),
            F.max("day").alias("streak_end"),
            count("*").alias("delivery_days"),
            F.sum("late").alias("late_lines"),
        )
        .where(col("delivery_days") >= min_days)
        .drop("streak")
    )


def estimate_transit_times(lines: DataFrame, report_date: date) -> DataFrame:
    """Estimate the median and 90th percentile of transit days per ship mode and month.

    Uses the Kaplan-Meier estimator, treating lines not received by ``report_date`` as right-censored.
    A percentile is null if too many lines are still in transit to estimate it.
    """
    is_received = (col("l_receiptdate") <= report_date).eqNullSafe(True)
    observed_days = datediff(least("l_receiptdate", lit(report_date)), "l_shipdate")
    cohort = {
        "ship_mode": normalize_code("l_shipmode"),
        "ship_month": month_start("l_shipdate"),
    }
    histogram = (
        lines.withColumns({**cohort, "days": observed_days})
        .where(col("days") >= 0)
        .groupBy(*cohort, "days")
        .agg(count("*").alias("lines"), count_if(is_received).alias("arrived"))
    )

    window = Window.partitionBy(*cohort).orderBy("days")
    at_risk_count = F.sum("lines").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    survival_factors = histogram.withColumn(
        "stays_out", 1 - ratio("arrived", at_risk_count)
    )
    # Round so that floating-point error cannot make a share exactly at a threshold fall below it.
    arrival_cdf = survival_factors.withColumn(
        "share", F.round(1 - product("stays_out").over(window), 9)
    )
    return arrival_cdf.groupBy(*cohort).agg(
        F.sum("lines").alias("line_items"),
        (F.sum("lines") - F.sum("arrived")).alias("under_way"),
        *(
            F.min(when(col("share") >= percent / 100, col("days"))).alias(
                f"transit_p{percent}"
            )
            for percent in (50, 90)
        ),
    )


def supplier_delay_percentiles(
    spark: SparkSession,
    source: SourceLike,
    *,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Report exact delivery delay percentiles for each supplier."""
    return compute_delay_percentiles(read_table(spark, source, "lineitem"), percentiles)


def supplier_late_streaks(
    spark: SparkSession, source: SourceLike, *, min_days: int = 3
) -> DataFrame:
    """Find each supplier's streaks of consecutive late delivery days."""
    return find_late_streaks(read_table(spark, source, "lineitem"), min_days)


def transit_time_by_mode(
    spark: SparkSession, source: SourceLike, *, report_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Report monthly transit times by ship mode, accounting for lines still in transit.

    In recent months only the fastest lines have arrived, so a mean over received lines is biased low.
    """
    return estimate_transit_times(read_table(spark, source, "lineitem"), report_date)
