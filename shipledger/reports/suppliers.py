"""Supplier performance reports: overall scorecard and monthly trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, row_number, when

from shipledger.functions.dates import month_from_index, month_index
from shipledger.functions.numbers import exact_difference, or_zero, ratio
from shipledger.operators.ordered import forward_fill_periods
from shipledger.plans.silver import FactSource, read_facts


def build_scorecard(facts: DataFrame) -> DataFrame:
    """Build one scorecard row per supplier. Pre-aggregating by order and customer also reduces supplier skew."""
    measures = (
        "gross_revenue",
        "net_revenue",
        "on_time_flag",
        "late_flag",
        "ship_delay_days",
    )
    order_totals = facts.groupBy("supplier_key", "order_key", "customer_key").agg(
        count("*").alias("lines"),
        *(F.sum(name).alias(name) for name in measures),
        F.max("ship_delay_days").alias("longest"),
        count_if(col("return_flag") == "R").alias("returned"),
    )
    # A duplicated order key can have several customers, so count the order only under the first. This gives both
    # distinct counts without expanding the rows once per count.
    customer_rank = row_number().over(
        Window.partitionBy("supplier_key", "order_key").orderBy("customer_key")
    )
    customer_totals = (
        order_totals.withColumn(
            "is_first", (customer_rank == 1) & col("order_key").isNotNull()
        )
        .groupBy("supplier_key", "customer_key")
        .agg(
            *(F.sum(name).alias(name) for name in (*measures, "lines", "returned")),
            F.max("longest").alias("longest"),
            count_if("is_first").alias("orders"),
        )
    )
    on_time_count = F.sum("on_time_flag")
    late_count = F.sum("late_flag")
    return customer_totals.groupBy("supplier_key").agg(
        F.sum("lines").alias("line_items"),
        or_zero(F.sum("orders")).alias("order_count"),
        count("customer_key").alias("customer_count"),
        F.sum("gross_revenue").cast("decimal(28,2)").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        on_time_count.alias("on_time_shipments"),
        late_count.alias("late_shipments"),
        ratio(on_time_count, on_time_count + late_count).alias("on_time_rate"),
        ratio(F.sum("ship_delay_days"), F.sum("lines")).alias(
            "average_ship_delay_days"
        ),
        F.max("longest").alias("maximum_ship_delay_days"),
        F.sum("returned").alias("returned_lines"),
    )


def compute_monthly_trend(facts: DataFrame) -> DataFrame:
    """Return one row per supplier and month, from the supplier's first shipment to its last.

    Window functions run over monthly aggregates rather than individual line items.
    """
    monthly_totals = (
        facts.where(col("ship_date").isNotNull())
        .groupBy("supplier_key", month_index("ship_date").alias("active_month"))
        .agg(
            count("*").alias("line_items"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("late_flag").alias("late"),
            F.sum("on_time_flag").alias("on_time"),
        )
    )
    is_active = col("month") == col("active_month")
    all_months = forward_fill_periods(
        monthly_totals, ["supplier_key"], "active_month", into="month"
    ).withColumns(
        {
            name: or_zero(when(is_active, col(name)))
            for name in ("line_items", "net_revenue", "late", "on_time")
        }
    )

    month_window = Window.partitionBy("supplier_key").orderBy("month")
    late_3m, on_time_3m = (
        F.sum(name).over(month_window.rowsBetween(-2, 0))
        for name in ("late", "on_time")
    )
    return all_months.select(
        "supplier_key",
        month_from_index("month").alias("ship_month"),
        "line_items",
        "net_revenue",
        exact_difference(
            "net_revenue", lag("net_revenue").over(month_window), scale=8
        ).alias("revenue_change"),
        ratio(late_3m, late_3m + on_time_3m).alias("late_rate_3m"),
    )


def supplier_scorecard(spark: SparkSession, source: FactSource) -> DataFrame:
    """Report each supplier's overall revenue, order and customer counts, on-time performance and returns."""
    return build_scorecard(read_facts(spark, source, bounded=True))


def supplier_monthly_trend(spark: SparkSession, source: FactSource) -> DataFrame:
    """Report each supplier's revenue and late rate by month, including months without shipments."""
    return compute_monthly_trend(read_facts(spark, source))
