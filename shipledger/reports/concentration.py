"""Supplier revenue concentration: overall, by nation and by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    struct,
    year,
)

from shipledger.functions.numbers import all_not_null, ratio
from shipledger.operators.ordered import with_running_aggregates, running_sum
from shipledger.plans.silver import FactSource, read_facts
from shipledger.scratch import stage_with_metrics


def _aggregate_positive_revenue(facts: DataFrame, *keys: str) -> DataFrame:
    """Sum net revenue by ``keys`` and supplier, keeping only positive totals."""
    revenue = facts.groupBy(*keys, "supplier_key").agg(
        F.sum("net_revenue").alias("net_revenue")
    )
    return revenue.where(col("net_revenue") > 0)


def compute_revenue_pareto(facts: DataFrame) -> DataFrame:
    """Return the rank and cumulative share of suppliers with positive revenue, without a single-partition window."""
    revenue, totals = stage_with_metrics(
        _aggregate_positive_revenue(facts), revenue=F.sum("net_revenue")
    )
    running_sums = {
        "revenue_rank": running_sum(lit(1)),
        "so_far": running_sum("net_revenue"),
    }
    return with_running_aggregates(
        revenue, [], [desc("net_revenue"), "supplier_key"], running_sums
    ).select(
        "supplier_key",
        "net_revenue",
        "revenue_rank",
        ratio("net_revenue", lit(totals["revenue"])).alias("revenue_share"),
        ratio("so_far", lit(totals["revenue"])).alias("cumulative_share"),
    )


def rank_top_suppliers(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` suppliers by net revenue for each nation and ship year, with their market share.

    Market totals use a separate aggregation instead of a second window. This lets Spark apply the rank
    limit within each task before the shuffle, so a skewed nation never sends all its rows to one task.
    """
    market_keys = ["nation_key", "ship_year"]
    revenue = (
        facts.where(all_not_null("ship_date", "net_revenue"))
        .groupBy("nation_key", year("ship_date").alias("ship_year"), "supplier_key")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    rank = row_number().over(
        Window.partitionBy(*market_keys).orderBy(desc("net_revenue"), "supplier_key")
    )
    top_suppliers = (
        revenue.withColumn("revenue_rank", rank)
        .where(col("revenue_rank") <= top_n)
        .alias("leaders")
    )
    totals = (
        revenue.groupBy(*market_keys)
        .agg(F.sum("net_revenue").alias("total"))
        .alias("totals")
    )
    # A null-safe join adds no not-null filters to either side, so both reuse the same shuffle of the facts.
    join_condition = [
        col(f"leaders.{key}").eqNullSafe(col(f"totals.{key}")) for key in market_keys
    ]
    return top_suppliers.join(totals, join_condition).select(
        *(f"leaders.{key}" for key in market_keys),
        "revenue_rank",
        "supplier_key",
        "net_revenue",
        ratio("net_revenue", "total").alias("revenue_share"),
    )


def compute_supplier_dependence(facts: DataFrame) -> DataFrame:
    """Return each customer's top supplier and Herfindahl index (the sum of squared supplier shares)."""
    revenue = col("net_revenue")
    total = F.sum("net_revenue")
    top_share = ratio(F.max(revenue), total)
    herfindahl_index = ratio(F.sum(F.pow(revenue, 2)), F.pow(total, 2))
    return (
        _aggregate_positive_revenue(
            facts.where(col("customer_key").isNotNull()), "customer_key"
        )
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("supplier_count"),
            total.alias("net_revenue"),
            min_by("supplier_key", struct(-revenue, "supplier_key")).alias(
                "top_supplier_key"
            ),
            top_share.alias("top_share"),
            # Clamp the index, since rounding error can push it out of bounds when shares are equal.
            least(greatest(herfindahl_index, 1 / F.count("*")), top_share).alias(
                "concentration"
            ),
        )
    )


def supplier_revenue_pareto(spark: SparkSession, source: FactSource) -> DataFrame:
    """Rank suppliers by net revenue with their cumulative share, to show supplier concentration."""
    return compute_revenue_pareto(read_facts(spark, source))


def top_suppliers_by_nation(
    spark: SparkSession, source: FactSource, *, count: int = 5
) -> DataFrame:
    """Rank the top suppliers of each nation and year by net revenue."""
    return rank_top_suppliers(read_facts(spark, source), count)


def customer_supplier_dependence(spark: SparkSession, source: FactSource) -> DataFrame:
    """Measure supplier concentration for each customer."""
    return compute_supplier_dependence(read_facts(spark, source))
