"""Tests that optimized plans avoid unnecessary shuffles and return the same results as unoptimized plans."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from shipledger.operators import joins
from shipledger.operators.changes import apply_latest_changes
from shipledger.profiling import grain
from shipledger.session import overridden
from tests.comparison import assert_same_rows, collect_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_lookup_matches_plain_join_despite_bitmap_collisions(spark, how):
    df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id")
    parent_df = spark.range(50).selectExpr("nullif(id % 40, 3) AS key", "id AS parent")
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "16"}):
        actual = collect_rows(joins.sparse_lookup(df, parent_df, ["key"], how))
    assert_same_rows(actual, collect_rows(df.join(parent_df, "key", how)))


def test_change_feed_above_broadcast_threshold_leaves_most_rows_unshuffled(
    spark, calls
):
    lookup_calls = calls(joins, "lookup")
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        merged_df = apply_latest_changes(
            spark.range(5_000), spark.range(200).selectExpr("id", "'D' AS op"), ["id"]
        )
        assert sorted(collect_rows(merged_df)) == [(key,) for key in range(200, 5_000)]
    assert [df.count() < 600 for df, *_ in lookup_calls] == [True]


def test_compare_grains_handles_skew_and_nulls_without_staging_groups(
    shuffling_spark, calls
):
    df = shuffling_spark.range(900).selectExpr(
        "IF(id % 3 > 0, id DIV 4, NULL) AS a", "id % 2 AS b", "id % 35 AS c"
    )
    expected = []
    rows = df.collect()
    staged_calls = calls(grain, "staged")
    for columns in (
        columns for size in (1, 2, 3) for columns in combinations("abc", size)
    ):
        group_sizes = Counter(
            tuple(row[column] for column in columns) for row in rows
        ).values()
        expected.append(
            (
                ",".join(columns),
                len(group_sizes),
                sum(size > 1 for size in group_sizes),
                max(group_sizes),
            )
        )
    assert_same_rows(
        collect_rows(
            grain.compare_grains(df, ["a", "b", "c"], [("a", "b"), ("b", "c")])
        ),
        expected,
    )
    assert len(staged_calls) == 1
