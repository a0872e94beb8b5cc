"""Benchmark each supplier's prices against its competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year

from shipledger.functions.numbers import all_not_null, ratio
from shipledger.operators.joins import lookup
from shipledger.scratch import staged
from shipledger.sources.tables import SourceLike, read_table


def price_index(line_items: DataFrame) -> DataFrame:
    """Divide each supplier's revenue by the value of the same quantities at its competitors' mean unit prices.

    A market is one product in one ship year. Competitor totals are the market totals minus the supplier's own,
    which avoids a pairwise self-join of suppliers. Markets with a single supplier are excluded.
    """
    market_keys = ["l_partkey", "ship_year"]
    has_positive_amounts = (col("l_quantity") > 0) & (col("l_extendedprice") > 0)
    supplier_sales = staged(
        line_items.where(
            all_not_null("l_suppkey", "l_partkey", "l_shipdate") & has_positive_amounts
        )
        .groupBy(
            "l_partkey",
            year("l_shipdate").alias("ship_year"),
            col("l_suppkey").alias("supplier_key"),
        )
        .agg(
            count("*").alias("lines"),
            F.sum("l_extendedprice").alias("revenue"),
            F.sum("l_quantity").alias("units"),
        )
    )
    competitive_markets = (
        supplier_sales.groupBy(*market_keys)
        .agg(
            count("*").alias("sellers"),
            F.sum("revenue").alias("all_revenue"),
            F.sum("units").alias("all_units"),
        )
        .where(col("sellers") > 1)
    )

    competitor_price = ratio(
        col("all_revenue") - col("revenue"), col("all_units") - col("units")
    )
    benchmark_revenue = F.sum(col("units") * competitor_price)
    return (
        lookup(supplier_sales, competitive_markets, market_keys)
        .groupBy("supplier_key")
        .agg(
            F.sum("lines").alias("compared_lines"),
            F.sum("revenue").cast("decimal(28,2)").alias("gross_revenue"),
            benchmark_revenue.alias("benchmark_revenue"),
            ratio(F.sum("revenue"), benchmark_revenue).alias("price_index"),
        )
    )


def supplier_price_index(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare each supplier's prices with what other suppliers charged for the same products in the same year."""
    return price_index(read_table(spark, source, "lineitem"))
