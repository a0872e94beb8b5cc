"""Tests for profiling behavior that SQL definitions cannot verify: sort order, stored reports and error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, when

from shipledger import Source
from shipledger.definitions import get_job_sql, load_sql_definition
from shipledger.profiling import sketches
from shipledger.profiling.exploration import source_exploration
from shipledger.profiling.grain import grain_top
from shipledger.profiling.preview import preview_first_rows
from shipledger.profiling.screening import consistent_order_sample, is_sampled
from shipledger.profiling.structure import source_schema_check, table_row_counts
from shipledger.reports.geography import approx_distinct_orders_rollup
from tests.comparison import assert_matches_sql, collect_rows, run_sql
from tests.tables import read_rows


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def read_column_values(source: str, column: str) -> list:
    table = {"l": "raw_lineitem", "o": "raw_orders", "s": "raw_supplier"}[column[0]]
    return [row[column] for row in read_rows(source, table)]


@pytest.mark.parametrize("job", [table_row_counts, grain_top, preview_first_rows])
def test_sorted_reports_match_sql_row_order(spark, odd_source, job):
    expected = collect_rows(run_sql(odd_source, get_job_sql(job.__name__)))
    assert [row[:5] for row in collect_rows(job(spark, odd_source))] == [
        row[:5] for row in expected
    ]


def test_source_exploration_writes_exactly_the_expected_reports(
    spark, odd_source, warehouse
):
    source_exploration(spark, odd_source, warehouse)
    assert len(warehouse.names()) == 14
    for name in warehouse.names():
        assert_matches_sql(
            warehouse.read(name),
            odd_source,
            load_sql_definition(name.removeprefix("exploration.")),
        )


def test_schema_check_validates_each_candidate_column(spark, small_source, tmp_path):
    # The invalid values are synthetic test data.
    candidate = {
        "L_ORDERKEY": [1, 2, None, 4],
        "l_partkey": [1.0, 1e30, math.nan, None],
        "l_linenumber": [1, 2**31, 3, 4],
        "l_quantity": [1.005, math.inf, math.nan, 1e16],
        "l_tax": ["0.1", "ten", None, "0.123"],
        "l_shipdate": [datetime(2024, 1, 1, 12)] * 4,
        "l_commitdate": ["2024-01-01", "2024-02-30", "soon", None],
        "l_receiptdate": [[1], [2], None, [3]],
        "unrelated": [1, 2, 3, 4],
    }
    pq.write_table(pa.table(candidate), tmp_path / "lineitem.parquet")
    pq.write_table(
        pa.table({"o_orderkey": pa.array([], pa.int32())}), tmp_path / "orders.parquet"
    )
    report = collect_rows(
        source_schema_check(
            spark, small_source, candidate=Source(str(tmp_path), prefix="")
        )
    )

    assert len(report) == 39
    assert {
        row[1]: row[3:] for row in report if row[3:] != ("missing", None, None)
    } == {
        "l_orderkey": ("same_type", 1, 0),
        "l_partkey": ("other_type", 1, 2),
        "l_linenumber": ("other_type", 0, 1),
        "l_quantity": ("other_type", 0, 3),
        "l_tax": ("other_type", 1, 1),
        "l_shipdate": ("other_type", 0, 0),
        "l_commitdate": ("other_type", 1, 2),
        "l_receiptdate": ("other_type", 1, 3),
        "o_orderkey": ("other_type", 0, 0),
    }


def test_approx_distinct_key_counts_are_within_tolerance(scenario):
    spark, source = scenario
    report = collect_rows(sketches.approx_key_quality(spark, source))
    assert len(report) == 7
    for name, row_count, null_count, estimate in report:
        columns = (
            ["l_orderkey", "l_suppkey", "l_shipdate"]
            if name == "target_grain"
            else [name]
        )
        keys = list(zip(*(read_column_values(source, column) for column in columns)))
        non_null_keys = [key for key in keys if None not in key]
        assert (row_count, null_count) == (len(keys), len(keys) - len(non_null_keys))
        assert is_count_within_tolerance(estimate, len(set(non_null_keys)))


def test_approx_quantiles_are_within_rank_tolerance(scenario):
    spark, source = scenario
    report = collect_rows(sketches.approx_numeric_quantiles(spark, source))
    assert len(report) == 30
    for name, percentile, count, estimate in report:
        value_expr = "l_receiptdate - l_commitdate" if name == "delay_days" else name
        sorted_table = run_sql(
            source,
            f"SELECT ({value_expr})::DOUBLE AS v FROM raw_lineitem WHERE v NOT NULL ORDER BY v",
        )
        values = sorted_table["v"].to_pylist()
        assert count == len(values)
        if values:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile * count / 100
                <= max_rank + tolerance
            )
        else:
            assert estimate is None


def assert_hot_keys(report: list[tuple], column: str, values: list) -> None:
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    hot_keys = {
        key: (estimate, row_count)
        for name, key, estimate, row_count in report
        if name == column
    }
    assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
        hot_keys
    )
    for key, (estimate, row_count) in hot_keys.items():
        assert (
            row_count == total
            and counts[key] >= 0.005 * total
            and abs(estimate - counts[key]) <= 0.005 * total
        )


def test_hot_keys_are_detected_without_false_positives(scenario):
    spark, source = scenario
    report = collect_rows(sketches.approx_hot_keys(spark, source))
    for column in ("l_suppkey", "l_partkey", "l_orderkey", "o_custkey"):
        assert_hot_keys(report, column, read_column_values(source, column))


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 100 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    df = spark.range(0, 200_000, 1, 7).select(key.alias("key"))
    assert_hot_keys(
        collect_rows(sketches.estimate_hot_keys(df, ["key"])),
        "key",
        df.toArrow()["key"].to_pylist(),
    )


def test_sample_includes_all_rows_of_sampled_orders(scenario, warehouse):
    spark, source = scenario
    sampled_orders = collect_rows(consistent_order_sample(spark, source, warehouse))
    order_counts, line_counts = (
        Counter(read_column_values(source, column))
        for column in ("o_orderkey", "l_orderkey")
    )
    assert all(
        key is not None and (order_counts[key], line_counts[key]) == tuple(counts)
        for key, *counts in sampled_orders
    )
    population_size = len({*order_counts, *line_counts} - {None})
    assert (
        abs(len(sampled_orders) - 0.1 * population_size)
        <= 1.5 * math.sqrt(population_size) + 1
    )
    expected_lines_sql = f"FROM raw_lineitem WHERE list_contains({[row[0] for row in sampled_orders]}, l_orderkey)"
    assert_matches_sql(warehouse.read("sample.lineitem"), source, expected_lines_sql)


def test_sampling_is_uniform_and_independent_of_key_type(spark):
    keys_df = spark.range(40_000).withColumn("narrow", col("id").cast("int"))
    assert keys_df.where(
        is_sampled("id", 0.1, 1) != is_sampled("narrow", 0.1, 1)
    ).isEmpty()
    for _, sampled_count in (
        keys_df.where(is_sampled("id", 0.1, 1))
        .groupBy(floor(col("id") / 10_000))
        .count()
        .collect()
    ):
        assert abs(sampled_count - 1_000) < 150
