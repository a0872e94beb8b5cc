"""Detect distribution drift and new values in categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    lag,
    row_number,
    when,
)

from shipledger.functions.dates import month_start
from shipledger.functions.numbers import or_zero, ratio
from shipledger.operators.keys import count_by_key
from shipledger.sources.tables import SourceLike, read_table

LINE_CODES = ("l_shipmode", "l_shipinstruct", "l_returnflag")


def compute_monthly_drift(
    df: DataFrame, date_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return the row count, distinct count, number of new values and ``drift`` per column and month.

    Drift is the total variation distance from the previous calendar month, ranging from 0 (identical
    distributions) to 1 (no values in common). It is null if the previous month has no rows. Values are
    compared without normalization, and null is treated as its own category.
    """
    monthly_df = df.where(col(date_column).isNotNull()).select(
        month_start(date_column).alias("month"), *columns
    )
    unpivoted = monthly_df.unpivot("month", list(columns), "column_name", "value")
    counts = count_by_key(unpivoted, ["column_name", "month", "value"])

    def lag_one_month(count_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy("month")
        return when(
            lag("month").over(window) == add_months("month", -1),
            lag(count_column).over(window),
        )

    value_history = counts.withColumns(
        {
            "rows_before": or_zero(lag_one_month("rows", "column_name", "value")),
            "is_new": row_number().over(
                Window.partitionBy("column_name", "value").orderBy("month")
            )
            == 1,
        }
    )
    totals = counts.groupBy("column_name", "month").agg(F.sum("rows").alias("total"))
    totals = totals.withColumn("total_before", lag_one_month("total", "column_name"))

    share_change = F.sum(
        F.abs(ratio("rows", "total") - ratio("rows_before", "total_before"))
    )
    removed_share = ratio(
        F.max("total_before") - F.sum("rows_before"), F.max("total_before")
    )
    distance = (share_change + removed_share) / 2
    # The totals are safe to broadcast: one row per column and calendar month, regardless of table size.
    return (
        value_history.join(broadcast(totals), ["column_name", "month"])
        .groupBy("column_name", "month")
        .agg(
            F.sum("rows").alias("line_count"),
            count("*").alias("value_count"),
            count_if("is_new").alias("new_values"),
            when(distance > 1, 1.0).otherwise(distance).alias("drift"),
        )
    )


def code_drift_monthly(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure monthly distribution drift in ship modes, shipping instructions and return flags."""
    drift = compute_monthly_drift(
        read_table(spark, source, "lineitem"), "l_shipdate", LINE_CODES
    )
    return drift.withColumnRenamed("month", "ship_month")
