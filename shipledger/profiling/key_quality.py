"""Profile the join keys for nulls, duplicates and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
)

from shipledger.functions.numbers import (
    all_not_null,
    power_of_two_floor,
    ratio,
    weighted_count_if,
)
from shipledger.operators.frames import cross_join_reports, union_by_name
from shipledger.operators.keys import count_by_key
from shipledger.profiling.grain import LINES_IN_GRAIN, count_grains
from shipledger.sources.tables import SourceLike, read_tables_concurrently, read_table

# Maps each parent table to its expected primary key and its foreign key columns.
PARENT_KEYS = {
    "orders": ("o_orderkey", ()),
    "supplier": ("s_suppkey", ("s_nationkey",)),
    "nation": ("n_nationkey", ("n_regionkey",)),
    "region": ("r_regionkey", ()),
}


def _null_counts(columns: Sequence[str], weight: Column | int = 1) -> list[Column]:
    return [
        weighted_count_if(col(name).isNull(), weight).alias(f"null_{name}")
        for name in columns
    ]


def profile_key_quality(
    df: DataFrame, table: str, key: str, foreign_keys: Sequence[str] = ()
) -> DataFrame:
    """Count nulls per key column, distinct keys and rows. No key is duplicated if nulls plus distinct equals rows."""
    return df.agg(
        *_null_counts([key, *foreign_keys]),
        count_distinct(key).alias(f"distinct_{key}"),
        count("*").alias(f"{table}_row_count"),
    )


def profile_parent_keys(table: str, df: DataFrame) -> DataFrame:
    return profile_key_quality(df, table, *PARENT_KEYS[table])


def profile_geography_keys(nation: DataFrame, region: DataFrame) -> DataFrame:
    return cross_join_reports(
        profile_parent_keys("nation", nation), profile_parent_keys("region", region)
    )


def line_key_quality(grains: DataFrame) -> DataFrame:
    """Summarize ``count_grains`` in one row: lines with a null in each grain column, and grain keys with no nulls."""
    columns = ("l_orderkey", "l_suppkey", "l_shipdate")
    has_no_nulls = all_not_null(*columns)
    return grains.agg(
        *_null_counts(columns, col(LINES_IN_GRAIN)),
        count_if(has_no_nulls).alias("distinct_target_grain_keys"),
    )


def profile_key_skew(df: DataFrame, column: str) -> DataFrame:
    """Return a histogram of the row counts per non-null value of ``column``, in power-of-two buckets."""
    key_counts = count_by_key(
        df.where(all_not_null(column)), [col(column).cast("bigint").alias("key")]
    )
    histogram = key_counts.groupBy(
        lit(column).alias("column_name"), power_of_two_floor("rows").alias("size_class")
    ).agg(
        count("*").alias("key_count"),
        F.sum("rows").alias("row_count"),
        min_by("key", struct(-col("rows"), "key")).alias("largest_key"),
        F.max("rows").alias("largest_key_rows"),
    )
    row_share = ratio(
        "row_count", F.sum("row_count").over(Window.partitionBy("column_name"))
    )
    return histogram.select(
        *histogram.columns[:4], row_share.alias("row_share"), *histogram.columns[4:]
    )


def key_quality_lineitem(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the null join keys of the order lines and the distinct keys at the gold grain."""
    return line_key_quality(count_grains(read_table(spark, source, "lineitem")))


def key_quality_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check whether the order key is non-null and unique."""
    return profile_parent_keys("orders", read_table(spark, source, "orders"))


def key_quality_supplier(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check whether the supplier key is non-null and unique, and the nation key is non-null."""
    return profile_parent_keys("supplier", read_table(spark, source, "supplier"))


def key_quality_geography(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check whether the nation and region keys are non-null and unique."""
    return profile_geography_keys(
        *read_tables_concurrently(spark, source, ["nation", "region"])
    )


def join_key_skew(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report the data skew of each join key."""
    lines, suppliers = read_tables_concurrently(spark, source, ["lineitem", "supplier"])
    return union_by_name(
        [
            profile_key_skew(lines, "l_orderkey"),
            profile_key_skew(lines, "l_suppkey"),
            profile_key_skew(suppliers, "s_nationkey"),
        ]
    )
