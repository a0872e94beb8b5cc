from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from shipledger.files import HadoopDirectory
from shipledger.operators.changes import apply_changes
from shipledger.operators.components import connected_components_by_attribute
from shipledger.operators.frames import create_local_dataframe
from shipledger.operators.joins import (
    join_many_to_many,
    lookup,
    prefilter_parent,
    repeated_lookup,
)
from shipledger.operators.linear import NotConvergedError, conjugate_gradient
from shipledger.operators.ordered import (
    with_running_aggregates,
    join_as_of,
    forward_fill_periods,
    running_min,
    running_sum,
)
from shipledger.scratch import get_scratch_root
from shipledger.session import overridden
from tests.comparison import assert_same_rows, collect_rows


def make_skewed_df(spark, hot_key):
    """Return 6,000 rows, a third of which are exact duplicates with key ``hot_key``."""
    is_hot = col("id") % 3 == 0
    return spark.range(0, 6_000, 1, 16).select(
        when(is_hot, lit(hot_key)).otherwise(col("id") % 500).alias("key"),
        when(~is_hot, col("id")).alias("payload"),
    )


def parents(spark):
    return spark.range(450).select(
        (col("id") % 400).alias("key"), col("id").alias("parent")
    )


def get_largest_partition_fraction(spark, build_df) -> float:
    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        sizes = [
            size
            for _, size in build_df().groupBy(spark_partition_id()).count().collect()
        ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_key", [7, 499, None])
def test_salted_lookup_matches_plain_join(shuffling_spark, how, hot_key):
    df = make_skewed_df(shuffling_spark, hot_key)
    parent_df = parents(shuffling_spark)
    assert_same_rows(
        collect_rows(lookup(df, parent_df, ["key"], how)),
        collect_rows(df.join(parent_df, "key", how)),
    )


@pytest.mark.parametrize("hot_key", [77, None])
def test_lookup_distributes_hot_key_across_partitions(shuffling_spark, hot_key):
    df = make_skewed_df(shuffling_spark, hot_key)
    parent_df = parents(shuffling_spark)
    assert (
        get_largest_partition_fraction(
            shuffling_spark, lambda: df.join(parent_df, "key", "left")
        )
        > 0.3
    )
    assert (
        get_largest_partition_fraction(
            shuffling_spark, lambda: lookup(df, parent_df, ["key"], "left")
        )
        < 0.15
    )


def test_lookup_reduces_skew_when_input_is_partitioned_by_join_key(shuffling_spark):
    df = (
        make_skewed_df(shuffling_spark, 77)
        .withColumn("number", monotonically_increasing_id())
        .repartition(16, "key")
    )
    assert (
        get_largest_partition_fraction(
            shuffling_spark,
            lambda: lookup(df, parents(shuffling_spark), ["key"], "left"),
        )
        < 0.15
    )


def test_repeated_lookup_matches_plain_join_for_each_parent(shuffling_spark):
    df = make_skewed_df(shuffling_spark, 7)
    with repeated_lookup(df, ["key"]) as join:
        for parent_df in (
            parents(shuffling_spark),
            parents(shuffling_spark).where("parent < 100"),
        ):
            assert_same_rows(
                collect_rows(join(parent_df)), collect_rows(df.join(parent_df, "key"))
            )


def test_parent_is_prefiltered_only_when_keys_fit_broadcast_threshold(spark):
    parent_df = parents(spark)
    small_keys_df = spark.range(3).toDF("key")
    large_keys_df = spark.range(300).toDF("key")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert_same_rows(
            collect_rows(
                prefilter_parent(parent_df, small_keys_df.union(small_keys_df))
            ),
            collect_rows(parent_df.where("key < 3")),
        )
        assert prefilter_parent(parent_df, large_keys_df) is parent_df


def test_salt_is_deterministic_on_recomputation(shuffling_spark):
    """A nondeterministic salt would drop or duplicate rows when a task is retried after executor loss."""
    with overridden(shuffling_spark, {"spark.sql.adaptive.enabled": "false"}):
        df = make_skewed_df(shuffling_spark, 77)
        parent_df = parents(shuffling_spark)
        numbered_df = df.withColumn("number", monotonically_increasing_id())
        reordered_df = numbered_df.sortWithinPartitions(desc("number"))
        joined_dfs = (
            lookup(input_df, parent_df, ["key"])
            for input_df in (numbered_df, reordered_df)
        )
        assert_same_rows(
            *(
                collect_rows(joined_df.select("number", spark_partition_id()))
                for joined_df in joined_dfs
            )
        )


def test_many_to_many_join_reduces_parent_side_skew(shuffling_spark):
    df = parents(shuffling_spark)
    parent_df = make_skewed_df(shuffling_spark, 77)
    assert (
        get_largest_partition_fraction(
            shuffling_spark, lambda: join_many_to_many(df, parent_df, ["key"])
        )
        < 0.15
    )


def test_many_to_many_join_matches_plain_join_when_both_sides_are_skewed(
    shuffling_spark,
):
    key = when(col("id") % 2 == 0, 1).otherwise(col("id")).alias("key")
    df, parent_df = (
        shuffling_spark.range(0, 90, 1, 5).select(key, col("id").alias(name))
        for name in "ab"
    )
    assert_same_rows(
        collect_rows(join_many_to_many(df, parent_df, ["key"])),
        collect_rows(df.join(parent_df, "key")),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(spark, keys, include_current):
    rng = random.Random(3)
    values = [
        (rng.choice([1, 1, 1, 2, None, None]), position, rng.choice([None, -4, 3, 9]))
        for position in range(300)
    ]
    df = create_local_dataframe(spark, values, "key int, place int, value int")
    aggregates = {"total": running_sum("value"), "lowest": running_min("value")}
    with overridden(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "9"},
    ):
        actual_df = with_running_aggregates(
            df, keys, [desc("place")], aggregates, include_current=include_current
        )
    window = Window.partitionBy(*keys).orderBy(desc("place"))
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected_df = df.select(
        "*", F.sum("value").over(window), F.min("value").over(window)
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_as_of_join_matches_latest_event_at_or_before_timestamp(spark):
    schema = "key int, time int, id int"
    left_df = create_local_dataframe(
        spark, [(1, 4, 1), (1, 5, 2), (1, 9, 3), (2, 9, 4), (None, 9, 5)], schema
    )
    events_df = create_local_dataframe(
        spark, [(1, 5, 70), (1, 5, 80), (1, 7, 60), (None, 1, 90)], schema
    )
    joined_df = join_as_of(
        left_df, events_df, ["key"], "time", "id", into="event"
    ).select("id", "event.id")
    assert dict(joined_df.collect()) == {1: None, 2: 80, 3: 60, 4: None, 5: None}


def test_forward_fill_stops_at_next_row_per_key(spark):
    periods_df = create_local_dataframe(
        spark, [("a", 1), ("a", 4), ("b", 2)], "key string, since int"
    )
    expected = [("a", 1, 1), ("a", 1, 2), ("a", 1, 3), ("a", 4, 4), ("b", 2, 2)]
    assert_same_rows(
        collect_rows(forward_fill_periods(periods_df, ["key"], "since", into="day")),
        expected,
    )


def test_apply_changes_uses_latest_change_per_key(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d"), (None, "e")],
        "key int, label string",
    )
    changes_df = create_local_dataframe(
        spark,
        [
            (1, "U", 9, 1, None),
            (2, "D", 5, 1, None),
            (4, "D", 5, 2, None),
            (3, "U", 5, 2, "x"),
            (5, "D", 1, 8, None),
        ],
        "change_id int, op string, changed_at int, key int, label string",
    )
    expected = [(1, None), (3, "d"), (3, "d"), (None, "e")]
    assert_same_rows(
        collect_rows(apply_changes(df, changes_df.union(changes_df), ["key"])), expected
    )


def test_connected_components_handle_long_chains_and_large_groups(shuffling_spark):
    chain = random.Random(5).sample(range(-100, 200), 300)
    attributes = [
        (node, f"link {position}")
        for position, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    attributes += [(node, "shared") for node in range(1_000, 1_400)] + [
        (2_000, None),
        (2_001, None),
        (2_002, "own"),
    ]
    roots = dict(
        connected_components_by_attribute(
            create_local_dataframe(
                shuffling_spark, attributes, "node bigint, trait string"
            )
        ).collect()
    )
    assert roots == dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        range(1_001, 1_400), 1_000
    )


def test_conjugate_gradient_solves_system_or_raises_not_converged(spark):
    matrix = np.array([[4.0, 1, 0], [1, 3, -1], [0, -1, 2]])
    target = [1.0, 0.0, -2.0]
    system_df = create_local_dataframe(
        spark,
        zip(range(3), matrix.diagonal(), target),
        "id int, diagonal double, target double",
    )
    off_diagonal_entries = [
        (i, j, matrix[i, j]) for i in range(3) for j in range(3) if i != j
    ]
    entries_df = create_local_dataframe(
        spark, off_diagonal_entries, "equation int, id int, entry double"
    )

    scratch_dir = HadoopDirectory(spark, get_scratch_root(spark))
    staged_dir_counts = []

    def multiply_off_diagonal(vector_df):
        staged_dir_counts.append(len(scratch_dir.names("staged_*")))
        products_df = (
            vector_df.join(entries_df, "id")
            .groupBy("equation")
            .agg(F.sum(col("entry") * col("value")))
        )
        return products_df.toDF("id", "product")

    solution_rows = (
        conjugate_gradient(system_df, "id", multiply_off_diagonal, tolerance=1e-12)
        .orderBy("id")
        .collect()
    )
    assert [row.solution for row in solution_rows] == pytest.approx(
        np.linalg.solve(matrix, target)
    )
    assert (
        len(staged_dir_counts) > 2
        and max(staged_dir_counts) == staged_dir_counts[0] + 1
    )
    with pytest.raises(NotConvergedError):
        conjugate_gradient(
            system_df, "id", multiply_off_diagonal, tolerance=1e-12, max_steps=1
        )
