"""Profile candidate keys for the order lines and measure how close the gold grain is to being unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    coalesce,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    when,
)

from shipledger.functions.numbers import or_zero, weighted_count_if
from shipledger.operators.frames import (
    get_first_rows,
    create_local_dataframe,
    union_by_name,
)
from shipledger.operators.joins import HotKeys, estimate_partition_count
from shipledger.operators.keys import count_by_key
from shipledger.scratch import staged
from shipledger.sources.tables import SourceLike, read_table

GRAIN = ("l_suppkey", "l_orderkey", "l_shipdate")
LINES_IN_GRAIN = "line_items_in_grain"
KEY_COLUMNS = ("l_orderkey", "l_linenumber", "l_suppkey", "l_partkey", "l_shipdate")
# Pairs of key columns that are expected to have few duplicates.
NEAR_UNIQUE_KEYS = (
    ("l_orderkey", "l_linenumber"),
    ("l_orderkey", "l_partkey"),
    ("l_partkey", "l_shipdate"),
)


def count_grains(lines: DataFrame) -> DataFrame:
    """Count the lines per supplier, order and ship date, treating null as a distinct value."""
    return count_by_key(lines, GRAIN, LINES_IN_GRAIN)


def summarize_grains(grains: DataFrame) -> DataFrame:
    line_count = col(LINES_IN_GRAIN)
    summary = grains.agg(
        F.count("*"), weighted_count_if(line_count > 1), F.max(line_count)
    )
    return summary.toDF(
        "target_grain_row_count",
        "grain_rows_with_multiple_lineitems",
        "max_line_items_per_grain",
    )


def largest_grains(grains: DataFrame, count: int = 50) -> DataFrame:
    """Return the grain keys with the most lines. Ties are broken by key, so the result is deterministic."""
    return get_first_rows(grains, [desc(LINES_IN_GRAIN), *GRAIN], count)


def compare_grains(
    df: DataFrame,
    columns: Sequence[str],
    near_unique_keys: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Return the group count, multi-row group count and maximum group size for each non-empty subset of ``columns``.

    Each subset is partitioned by its highest-cardinality column. Rows are shuffled once per partition column, and its
    subsets are then counted within partitions. Only rows with a hot key are pre-aggregated before the shuffle.

    A row that is unique on some columns is also unique on any superset. So for subsets containing one of the
    ``near_unique_keys``, only rows duplicated on that key are grouped. This optimization does not affect the result.
    """
    # Each subset is encoded as a bitmask with one bit per column.
    subsets = range(1, 2 ** len(columns))
    lines = df.select(*columns)
    row_count, *cardinalities = lines.agg(
        F.count("*"), *map(approx_count_distinct, columns)
    ).first()
    hot_keys = HotKeys.together(lines, *([name] for name in columns))
    num_partitions = (
        estimate_partition_count(lines)
        or df.sparkSession.sparkContext.defaultParallelism
    )

    group_counts = []
    remaining_columns = list(columns)
    for bit in sorted(range(len(columns)), key=cardinalities.__getitem__, reverse=True):
        partition_column = columns[bit]
        current_subsets = [
            subset
            for subset in subsets
            if subset >> bit & 1
            and subset & _subset_bitmask(remaining_columns, columns) == subset
        ]
        pruning_keys = [
            key
            for key in near_unique_keys
            if partition_column in key and set(key) <= set(remaining_columns)
        ]
        hot_rows, non_hot_rows = (
            part.select(*remaining_columns) for part in hot_keys[bit].split(lines)
        )
        remaining_columns.remove(partition_column)
        group_keys = [
            partition_column,
            "subset",
            *(_null_unless_in_subset(name, columns) for name in remaining_columns),
        ]
        group_counts.append(
            count_by_key(
                _explode_subsets(hot_rows, current_subsets, [], columns),
                group_keys,
                "lines",
            )
        )
        group_counts.append(
            count_by_key(
                _explode_subsets(
                    non_hot_rows.repartition(num_partitions, partition_column),
                    current_subsets,
                    pruning_keys,
                    columns,
                ),
                group_keys,
                "lines",
            )
        )
    duplicate_stats = staged(
        union_by_name(counts.select("subset", "lines") for counts in group_counts)
        .where(col("lines") > 1)
        .groupBy("subset")
        .agg(
            F.sum(col("lines") - 1).alias("surplus"),
            F.count("*").alias("groups"),
            F.max("lines").alias("largest"),
        )
    )

    total_rows = lit(row_count).cast("bigint")
    subset_labels = [
        (
            subset,
            ",".join(name for bit, name in enumerate(columns) if subset >> bit & 1),
        )
        for subset in subsets
    ]
    return (
        create_local_dataframe(
            df.sparkSession, subset_labels, "subset int, grain string"
        )
        .join(duplicate_stats, "subset", "left")
        .select(
            "grain",
            (total_rows - or_zero("surplus")).alias("group_count"),
            or_zero("groups").alias("multi_line_groups"),
            coalesce("largest", least(total_rows, lit(1))).alias("max_lines"),
        )
    )


def _subset_bitmask(names: Sequence[str], columns: Sequence[str]) -> int:
    return sum(1 << columns.index(name) for name in names)


def _explode_subsets(
    df: DataFrame,
    subsets: Sequence[int],
    near_unique_keys: Sequence[Sequence[str]],
    columns: Sequence[str],
) -> DataFrame:
    """Emit each row once per ``subset``, skipping subsets covered by a near-unique key on which the row is unique."""
    subset_arrays = []
    empty_array = array().cast("array<int>")
    for index, key in enumerate(near_unique_keys):
        covered_subsets = [
            subset
            for subset in subsets
            if subset | _subset_bitmask(key, columns) == subset
        ]
        subsets = [subset for subset in subsets if subset not in covered_subsets]
        df = df.withColumn(
            f"_alike_{index}", F.count("*").over(Window.partitionBy(*key))
        )
        subset_arrays.append(
            when(col(f"_alike_{index}") > 1, lit(covered_subsets)).otherwise(
                empty_array
            )
        )
    return df.withColumn(
        "subset", explode(concat(lit(subsets).cast("array<int>"), *subset_arrays))
    )


def _null_unless_in_subset(name: str, columns: Sequence[str]) -> Column:
    """Return the column's value if it belongs to the row's ``subset``, otherwise null."""
    return when(bit_get("subset", lit(columns.index(name))) == 1, col(name)).alias(name)


def grain_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the order lines for each supplier, order and ship date."""
    return count_grains(read_table(spark, source, "lineitem"))


def grain_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report whether supplier, order and ship date uniquely identify a line, with duplicate statistics."""
    return summarize_grains(grain_counts(spark, source))


def grain_top(spark: SparkSession, source: SourceLike, *, count: int = 50) -> DataFrame:
    """Return the combinations of supplier, order and ship date with the most lines."""
    return largest_grains(grain_counts(spark, source), count)


def grain_candidates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compare every combination of the key columns as a candidate grain for the order lines."""
    return compare_grains(
        read_table(spark, source, "lineitem"), KEY_COLUMNS, NEAR_UNIQUE_KEYS
    )
