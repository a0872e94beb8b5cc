"""Rollups by region, nation and period, including non-additive distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
    when,
    year,
)

from shipledger.functions.dates import month_start
from shipledger.functions.numbers import bitmap_bit_mask, bitmap_word_index, ratio
from shipledger.plans.silver import FactSource, read_facts
from shipledger.profiling.sketches import HLL_PRECISION
from shipledger.sources.warehouse import Target, Warehouse

ORDER_SKETCHES = "gold.order_sketches"


def _rollup_level_name(level_names: Sequence[str]) -> Column:
    """Return each row's rollup level name. ``level_names`` is ordered from the finest grain to the grand total."""
    return get(lit(list(level_names)), bit_count(grouping_id())).alias("rollup_level")


def compute_geography_totals(facts: DataFrame) -> DataFrame:
    """Roll up line counts, exact distinct suppliers and orders, revenue and late rate to four levels in one pass.

    Distinct counts in a rollup would expand every fact row twelve times before the shuffle. Instead, the keys
    are encoded as bitmaps, with 64 consecutive keys per word, and only those words are rolled up.
    """
    dimensions = ["region_key", "nation_key", "ship_year"]
    measures = {
        "lines": lit(1),
        **{name: col(name) for name in ("net_revenue", "late_flag", "on_time_flag")},
    }

    def encode_key(key: str, is_supplier: bool) -> Column:
        measure_columns = (
            when(lit(is_supplier), value).alias(name)
            for name, value in measures.items()
        )
        bitmap_columns = (
            bitmap_word_index(key).alias("word"),
            bitmap_bit_mask(key).alias("bits"),
        )
        return struct(
            lit(is_supplier).alias("is_supplier"), *bitmap_columns, *measure_columns
        )

    encoded_keys = facts.withColumn("ship_year", year("ship_date")).select(
        *dimensions,
        inline(array(encode_key("supplier_key", True), encode_key("order_key", False))),
    )
    word_keys = ["is_supplier", "word"]
    aggregations = [
        bit_or("bits").alias("bits"),
        *(F.sum(name).alias(name) for name in measures),
    ]
    bitmap_words = (
        encoded_keys.groupBy(*dimensions, *word_keys)
        .agg(*aggregations)
        .groupingSets(
            [[*dimensions[:i], *word_keys] for i in range(len(dimensions) + 1)],
            *dimensions,
            *word_keys,
        )
        .agg(_rollup_level_name(["year", "nation", "region", "total"]), *aggregations)
    )

    key_count = bit_count("bits")
    late_count = F.sum("late_flag")
    return bitmap_words.groupBy("rollup_level", *dimensions).agg(
        F.sum("lines").alias("line_items"),
        F.sum(when(col("is_supplier"), key_count)).alias("supplier_count"),
        F.sum(when(~col("is_supplier"), key_count)).alias("order_count"),
        F.sum("net_revenue").alias("net_revenue"),
        ratio(late_count, late_count + F.sum("on_time_flag")).alias("late_rate"),
    )


def order_sketches(facts: DataFrame) -> DataFrame:
    """Compute line counts and fixed-size HyperLogLog sketches of orders and customers per region and ship month."""
    return (
        facts.where(col("ship_date").isNotNull())
        .groupBy("region_key", month_start("ship_date").alias("ship_month"))
        .agg(
            count("*").alias("line_items"),
            hll_sketch_agg("order_key", HLL_PRECISION).alias("orders"),
            hll_sketch_agg("customer_key", HLL_PRECISION).alias("customers"),
        )
    )


def estimate_distinct_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month, year, region and overall from ``order_sketches`` output."""
    estimates = (
        sketches.withColumn("ship_year", trunc("ship_month", "year"))
        .rollup("region_key", "ship_year", "ship_month")
        .agg(
            _rollup_level_name(["month", "year", "region", "total"]),
            F.sum("line_items").alias("line_items"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
        )
    )
    period = coalesce("ship_month", "ship_year").alias("period_start")
    return estimates.select(
        "rollup_level",
        "region_key",
        period,
        "line_items",
        "order_estimate",
        "customer_estimate",
    )


def geography_rollup(spark: SparkSession, source: FactSource) -> DataFrame:
    """Report revenue and late rate by region, nation and ship year, with subtotals and a grand total."""
    return compute_geography_totals(read_facts(spark, source))


def approx_distinct_orders_rollup(
    spark: SparkSession, source: FactSource, target: Target = None
) -> DataFrame:
    """Store monthly sketches and merge them to estimate distinct orders and customers at coarser grains.

    Gold-layer order counts are not additive, because one order can span several suppliers, months and regions.
    """
    warehouse = Warehouse.of(spark, target)
    warehouse.refresh(ORDER_SKETCHES, order_sketches(read_facts(spark, source)))
    return estimate_distinct_from_sketches(warehouse.read(ORDER_SKETCHES))
