"""Tests for reports using small inputs and hand-calculated expected results."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pytest

from shipledger.definitions import load_sql_definition
from shipledger.reports.concentration import supplier_revenue_pareto
from shipledger.reports.delays import supplier_late_streaks, transit_time_by_mode
from shipledger.reports.fulfilment import (
    lead_time_by_mode_priority,
    overdue_backlog_daily,
)
from shipledger.reports.prices import supplier_price_index
from shipledger.reports.products import (
    find_substitute_suppliers,
    supplier_revenue_bridge,
)
from shipledger.reports.suppliers import supplier_monthly_trend
from shipledger.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import make_records, make_small_tables, write_tables


@pytest.fixture
def source_of(tmp_path):
    """Return a function that writes a source from line items, defaulting to order 1, supplier 1 and no discount."""

    def write_source(columns: str, *lines: tuple) -> str:
        defaults = {
            "l_orderkey": 1,
            "l_suppkey": 1,
            "l_discount": 0,
            "l_shipdate": "2024-12-01",
        }
        tables = make_small_tables() | {
            "raw_lineitem": [defaults | line for line in make_records(columns, *lines)],
            "raw_supplier": [
                {"s_suppkey": key, "s_nationkey": 10} for key in range(1, 5)
            ],
        }
        return write_tables(tmp_path, tables)

    return write_source


def test_monthly_trend_includes_months_without_shipments(spark, source_of):
    source = source_of(
        "l_shipdate l_extendedprice l_commitdate l_receiptdate",
        ("2023-11-30", 10, "2023-12-01", "2023-12-02"),
        ("2024-03-01", 4, "2024-03-05", "2024-03-05"),
    )
    trend_df = (
        supplier_monthly_trend(spark, source)
        .orderBy("ship_month")
        .select("revenue_change", "late_rate_3m")
    )
    assert collect_rows(trend_df) == [
        (None, 1.0),
        (-10, 1.0),
        (0, 1.0),
        (0, None),
        (4, 0.0),
    ]


def test_pareto_ranking_breaks_ties_by_key_and_excludes_negative_revenue(
    spark, source_of
):
    source = source_of("l_suppkey l_extendedprice", (2, 25), (1, 25), (3, 50), (4, -5))
    expected = [(3, 50, 1, 0.5, 0.5), (1, 25, 2, 0.25, 0.75), (2, 25, 3, 0.25, 1.0)]
    assert (
        collect_rows(supplier_revenue_pareto(spark, source).orderBy("revenue_rank"))
        == expected
    )


def test_line_is_overdue_between_commit_and_receipt_dates(spark, source_of):
    source = source_of(
        "l_commitdate l_receiptdate l_extendedprice",
        ("2024-12-27", "2024-12-30", 10),
        ("2024-12-28", None, None),
        ("2024-12-01", "2024-12-02", 99),
    )
    backlog = collect_rows(overdue_backlog_daily(spark, source).orderBy("backlog_date"))
    expected = [(28, 1, 10, 1.0), (29, 2, 10, 1.5), (30, 1, 0, 2.0), (31, 1, 0, 3.0)]
    assert [
        (backlog_date.day, *measures) for _, backlog_date, *measures in backlog
    ] == expected


def test_late_streak_ends_on_day_when_only_half_of_lines_are_late(spark, source_of):
    late_lines = [("2024-12-01", f"2024-12-{day:02d}") for day in (2, 3, 9, 10, 11, 12)]
    source = source_of(
        "l_commitdate l_receiptdate", *late_lines, ("2024-12-10", "2024-12-10")
    )
    assert collect_rows(supplier_late_streaks(spark, source)) == [
        (1, date(2024, 12, 2), date(2024, 12, 9), 3, 3)
    ]


def test_in_transit_lines_increase_transit_time_estimate(spark, source_of):
    source = source_of(
        "l_shipdate l_receiptdate",
        *[
            ("2024-12-01", receipt_date)
            for receipt_date in (
                "2024-12-03",
                "2024-12-04",
                "2024-12-21",
                None,
                "2025-01-02",
            )
        ],
        ("2024-12-30", None),
    )
    assert collect_rows(transit_time_by_mode(spark, source)) == [
        (None, date(2024, 12, 1), 6, 3, 20, None)
    ]


def test_ship_mode_normalization_handles_unicode(spark, source_of):
    source = source_of(
        "l_shipmode l_receiptdate",
        *[(mode, "2024-12-05") for mode in (" fähre", "FÄHRE ", "air", " ")],
    )
    modes_df = lead_time_by_mode_priority(spark, source).select(
        "ship_mode", "line_items"
    )
    assert_same_rows(collect_rows(modes_df), [("FÄHRE", 2), ("AIR", 1), (None, 1)])


def test_price_index_excludes_supplier_from_its_own_benchmark(spark, source_of):
    source = source_of(
        "l_suppkey l_partkey l_quantity l_extendedprice",
        (1, 7, 1, 30),
        (2, 7, 3, 30),
        (3, 7, 1, 10),
        (4, 8, 1, 5),
    )
    price_index_df = supplier_price_index(spark, source).select(
        "supplier_key", "price_index"
    )
    assert_same_rows(collect_rows(price_index_df), [(1, 3.0), (2, 0.5), (3, 10 / 15)])


def test_revenue_bridge_decomposes_change_by_driver(spark, source_of):
    source = source_of(
        "l_partkey l_shipdate l_quantity l_extendedprice l_discount",
        (1, "2023-05-01", 2, "10.01", 0),
        (1, "2024-05-01", 3, 20, "0.10"),
        (2, "2023-05-01", 1, 7, 0),
        (3, "2024-05-01", 1, 4, 0),
    )
    bridge_df = supplier_revenue_bridge(spark, source).where("ship_year >= 2024")
    assert collect_rows(bridge_df) == [
        (1, 2024, Decimal("17.01"), 22, Decimal("5.01"), Decimal("4.98"), 4, -7, -2)
    ]


@pytest.mark.parametrize("rare", [0, 4])
def test_substitute_suppliers_are_independent_of_rare_product_threshold(
    shuffling_spark, source_of, rare
):
    rng = random.Random(2)
    products = [rng.choice([0, 0, 1, rng.randrange(2, 30)]) for _ in range(180)]
    sales = [
        (index % 60, product, rng.randint(1, 3))
        for index, product in enumerate(products)
    ]
    source = source_of("l_suppkey l_partkey l_extendedprice", *sales, (99, 99, 1))
    substitutes_df = find_substitute_suppliers(
        read_table(shuffling_spark, source, "lineitem"), 3, rare
    )
    assert_matches_sql(
        substitutes_df, source, load_sql_definition("supplier_substitutes")
    )
