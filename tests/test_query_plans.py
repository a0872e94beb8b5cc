"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import re
from datetime import date

import pytest

from shipledger.models.lead_time import deliveries
from shipledger.operators.joins import estimate_partition_count
from shipledger.plans.gold import roll_up, roll_up_by_date, supplier_rollup
from shipledger.plans.silver import read_facts
from shipledger.profiling.relationships import fk_lineitem_orders
from shipledger.quality.staleness import stale_layer_months
from shipledger.reports.concentration import top_suppliers_by_nation
from shipledger.reports.delays import supplier_delay_percentiles
from shipledger.reports.geography import geography_rollup
from shipledger.reports.products import supplier_revenue_bridge
from shipledger.reports.suppliers import supplier_scorecard
from shipledger.scratch import staged
from shipledger.session import overridden
from shipledger.sources.tables import read_tables_concurrently
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import make_small_tables, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("Initial Plan")[0]

    return explain


@pytest.fixture(scope="module")
def even_source(tmp_path_factory) -> str:
    """Create a source with no skew in its order or supplier keys."""
    tables = make_small_tables() | {
        "raw_lineitem": [{"l_orderkey": key, "l_suppkey": key} for key in range(100)],
        "raw_orders": [{"o_orderkey": key} for key in range(100)],
        "raw_supplier": [{"s_suppkey": key, "s_nationkey": 10} for key in range(100)],
    }
    return write_tables(tmp_path_factory.mktemp("even"), tables)


def test_joining_small_parent_tables_does_not_shuffle_line_items(
    spark, sample_source, plan_of
):
    assert "hashpartitioning" not in plan_of(read_facts(spark, sample_source))


def test_gold_aggregation_reuses_orders_join_partitioning(
    shuffling_spark, even_source, plan_of
):
    plan_above_join = plan_of(supplier_rollup(shuffling_spark, even_source)).partition(
        "SortMergeJoin [order_key"
    )[0]
    assert "HashAggregate" in plan_above_join and "Exchange" not in plan_above_join


def test_line_filter_is_pushed_down_through_salted_join(
    shuffling_spark, odd_source, plan_of
):
    with overridden(shuffling_spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(
            read_facts(
                shuffling_spark, odd_source, only="ship_date >= DATE '2024-12-01'"
            )
        )
    assert "_salt" in plan and re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(l_shipdate,2024-12-01\)", plan
    )


def test_foreign_key_check_avoids_join(spark, sample_source, plan_of):
    plan = plan_of(fk_lineitem_orders(spark, sample_source))
    assert "Join" not in plan
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "l_orderkey:bigint",
        "o_orderkey:bigint",
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, sample_source, plan_of
):
    plan = plan_of(supplier_delay_percentiles(spark, sample_source))
    assert (
        "ReadSchema: struct<l_suppkey:bigint,l_commitdate:date,l_receiptdate:date>"
        in plan
    )
    assert "IsNotNull(l_suppkey)" in plan


def test_all_rollup_levels_share_one_scan(spark, sample_source, plan_of):
    assert (
        plan_of(geography_rollup(spark, sample_source)).count("FileScan parquet [l_")
        == 1
    )


def test_top_suppliers_limits_before_shuffle_and_scans_line_items_once(
    spark, sample_source, plan_of
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(top_suppliers_by_nation(spark, sample_source))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan parquet [l_") == 1


def test_broadcast_joins_run_after_orders_shuffle(
    shuffling_spark, even_source, plan_of, monkeypatch
):
    for module in ("operators.joins", "plans.silver"):
        monkeypatch.setattr(
            f"shipledger.{module}.fits_broadcast",
            lambda df: "order_key" not in df.columns,
        )
    plan_above_join, _, plan_below_join = plan_of(
        read_facts(shuffling_spark, even_source)
    ).partition("SortMergeJoin [order_key")
    assert (
        plan_above_join.count("BroadcastHashJoin") == 3
        and plan_below_join
        and "BroadcastHashJoin" not in plan_below_join
    )


def test_staleness_check_joins_sources_once_for_both_layers(
    spark, small_source, plan_of
):
    assert (
        plan_of(stale_layer_months(spark, small_source)).count("FileScan parquet [r_")
        == 1
    )


def test_partition_count_scales_with_input_size_when_known(spark):
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"}):
        assert [
            estimate_partition_count(spark.range(row_count))
            for row_count in (10, 2**30, 2**32)
        ] == [None, 1024, 4096]
        assert (
            estimate_partition_count(
                spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
            )
            is None
        )


def test_roll_up_by_date_uses_single_range_shuffle(spark, sample_source, plan_of):
    facts_df = staged(read_facts(spark, sample_source))
    assert re.findall(r"Exchange (\w+)", plan_of(roll_up_by_date(facts_df))) == [
        "rangepartitioning"
    ]
    assert_same_rows(
        collect_rows(roll_up_by_date(facts_df)), collect_rows(roll_up(facts_df))
    )


@pytest.fixture
def shuffles_of(plan_of, monkeypatch):
    """Stub partition sizing to 999 and return a function listing each hash shuffle's partition count, last shuffle first."""
    monkeypatch.setattr(
        "shipledger.operators.joins.partitions_for", lambda df, bytes_each: 999
    )
    return lambda df: list(
        map(int, re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan_of(df)))
    )


def test_deliveries_sizes_shuffle_partitions_from_input(
    shuffling_spark, even_source, shuffles_of
):
    lines_df, orders_df = read_tables_concurrently(
        shuffling_spark, even_source, ["lineitem", "orders"]
    )
    assert shuffles_of(deliveries(lines_df, orders_df, date(2024, 7, 1))) == [999, 999]


def test_scorecard_bounds_partition_size_and_avoids_expand(
    shuffling_spark, even_source, plan_of, shuffles_of
):
    scorecard_df = supplier_scorecard(shuffling_spark, even_source)
    assert (
        "Expand" not in plan_of(scorecard_df)
        and shuffles_of(scorecard_df).count(999) == 2
    )


def test_revenue_bridge_repartitions_before_duplicating_rows(
    spark, sample_source, shuffles_of
):
    assert shuffles_of(supplier_revenue_bridge(spark, sample_source)) == [4, 999]
