"""Approximate profiling with fixed-size sketches: one scan per table, and no shuffle of keys or values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shipledger.functions.measures import delay_days
from shipledger.functions.numbers import all_not_null
from shipledger.operators.frames import (
    limit_sketch_partitions,
    union_by_name,
    summarize,
)
from shipledger.profiling.grain import GRAIN
from shipledger.profiling.values import LINE_AMOUNTS
from shipledger.sources.tables import SourceLike, read_tables_concurrently, read_table

PERCENTILES = (1, 25, 50, 75, 95, 99)

# 2**14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_500
# Counters per reportable key. A frequent-items sketch undercounts by at most 3.5 * rows / counters.
_COUNTERS_PER_HOT_KEY = 40


def estimate_distinct(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each named key.

    A composite key counts as null if any of its columns is null.
    """

    def build_summary(name: str, columns: Sequence[str]) -> Column:
        has_key = all_not_null(*columns)
        sketch = hll_sketch_agg(when(has_key, xxhash64(*columns)), HLL_PRECISION)
        return struct(
            lit(name).alias("key_name"),
            count("*").alias("row_count"),
            count_if(~has_key).alias("null_rows"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return summarize(
        limit_sketch_partitions(df),
        [build_summary(name, columns) for name, columns in keys.items()],
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one approximate quantile per column and percentile. Every estimate is a value present in the data."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure_name"),
            count(name).alias("value_count"),
            percentile_approx(name, fractions, _QUANTILE_ACCURACY).alias("estimates"),
        )
        for name in columns
    ]
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    exploded_percentiles = posexplode(lit(list(percentiles))).alias("place", "pct")
    quantiles = summarize(limit_sketch_partitions(numeric_df), summaries).select(
        "*", exploded_percentiles
    )
    return quantiles.select(
        "measure_name",
        "pct",
        "value_count",
        get("estimates", "place").alias("estimate"),
    )


def estimate_hot_keys(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return the values that account for at least ``share`` of a column's non-null rows.

    Counts are approximate, so less frequent values may be included, but none below ``share / 2``.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_HOT_KEY / share)

    def build_summary(name: str) -> Column:
        top_items = call_function(
            "approx_top_k", col(name).cast("bigint"), lit(top_k), lit(num_counters)
        )
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("non_null_rows"),
            top_items.alias("top"),
        )

    candidates = summarize(
        limit_sketch_partitions(df), [build_summary(name) for name in columns]
    ).select(
        "column_name",
        inline("top").alias("key_value", "estimated_rows"),
        "non_null_rows",
    )
    # Set the threshold midway between share / 2 and share, so the sketch's error cannot cross either bound.
    return candidates.dropna(subset="key_value").where(
        col("estimated_rows") >= 0.75 * share * col("non_null_rows")
    )


def approx_key_quality(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate key cardinality in the large source tables."""
    lines, orders, suppliers = read_tables_concurrently(
        spark, source, ["lineitem", "orders", "supplier"]
    )

    def as_single_keys(*columns: str) -> dict[str, list[str]]:
        return {name: [name] for name in columns}

    return union_by_name(
        [
            estimate_distinct(
                lines,
                {
                    **as_single_keys("l_orderkey", "l_suppkey", "l_partkey"),
                    "target_grain": GRAIN,
                },
            ),
            estimate_distinct(orders, as_single_keys("o_orderkey", "o_custkey")),
            estimate_distinct(suppliers, as_single_keys("s_suppkey")),
        ]
    )


def approx_numeric_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate quantiles of quantity, price, discount, tax and delay to show the shape of each distribution."""
    lines = read_table(spark, source, "lineitem").withColumn("delay_days", delay_days())
    return estimate_quantiles(lines, [*LINE_AMOUNTS, "delay_days"])


def approx_hot_keys(
    spark: SparkSession, source: SourceLike, *, share: float = 0.01
) -> DataFrame:
    """Find hot supplier, product, order and customer keys in the large tables."""
    lines, orders = read_tables_concurrently(spark, source, ["lineitem", "orders"])
    line_hot_keys = estimate_hot_keys(
        lines, ["l_suppkey", "l_partkey", "l_orderkey"], share
    )
    return line_hot_keys.unionByName(estimate_hot_keys(orders, ["o_custkey"], share))
