"""Test audits, comparisons and row-level measures against hand-computed results on small inputs."""

from __future__ import annotations

from datetime import date

import pytest

from shipledger.plans.conformed import delay_clamped, delay_signed, line_revenue
from shipledger.plans.delta import gold_refresh_delta
from shipledger.plans.file_ingest import lineitem_file_load_report
from shipledger.plans.history import line_changes_as_of_supplier
from shipledger.profiling.grain import KEY_COLUMNS, NEAR_UNIQUE_KEYS, compare_grains
from shipledger.profiling.key_quality import join_key_skew
from shipledger.profiling.relationships import parent_key_audit
from shipledger.profiling.values import column_profile
from shipledger.quality.drift import code_drift_monthly
from shipledger.quality.reconciliation import gold_preview_diff
from shipledger.quality.rules import RULE_VIOLATIONS, VALIDATED_LINES, line_rule_checks
from shipledger.reports.concentration import customer_supplier_dependence
from shipledger.reports.suppliers import supplier_scorecard
from shipledger.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import change, make_records, make_small_tables, write_tables


def test_column_profile_counts_code_points_and_breaks_ties_lexicographically(
    spark, tmp_path
):
    regions = make_records(
        "r_regionkey r_name",
        (10, "  "),
        (9, "é\U0001f69ax"),
        (None, "é\U0001f69ax"),
        (None, ""),
    )
    profile_df = column_profile(spark, write_tables(tmp_path, {"raw_region": regions}))
    expected = [
        ("r_regionkey", 4, 2, 2, None, None, "10", 1),
        ("r_name", 4, 0, 3, 2, 3, "é\U0001f69ax", 2),
        ("r_comment", 4, 4, 0, 0, None, None, 0),
    ]
    assert_same_rows(
        collect_rows(profile_df.where("table_name = 'raw_region'").drop("table_name")),
        expected,
    )


def test_gold_delta_reflects_each_change_feed(spark, small_source):
    expected = [
        (100, 1, date(2024, 1, 10), 10, 1, "update", 2, 2, 280, 460, 1, 1),
        (100, 2, date(2024, 2, 1), 10, 1, "delete", 1, None, 50, None, 0, None),
        (100, 3, date(2024, 2, 27), 10, 1, "insert", None, 1, None, 40, None, 1),
        (101, 1, date(2024, 3, 1), 10, 1, "insert", None, 1, None, 10, None, 0),
    ]
    assert_same_rows(collect_rows(gold_refresh_delta(spark, small_source)), expected)


def test_preview_diff_flags_early_receipts_and_duplicate_or_missing_orders(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        make_small_tables()
        | {"raw_orders": make_records("o_orderkey", (1,), (2,), (2,))},
    )
    expected = [
        (100, 1, date(2024, 1, 10), 10, 1, "delay", 2, 2, 2.5, 1.0, 5, 5),
        (100, 2, date(2024, 2, 1), 10, 1, "line_count", 2, 1, 0.0, 0.0, 0, 0),
        (100, 2, None, 10, 1, "line_count", 2, 1, 0.0, None, 0, None),
        (100, 3, date(2024, 2, 27), 10, 1, "preview_only", None, 1, None, 2.0, None, 2),
        (
            100,
            None,
            date(2024, 3, 1),
            10,
            1,
            "preview_only",
            None,
            1,
            None,
            -1.0,
            None,
            -1,
        ),
    ]
    assert_same_rows(collect_rows(gold_preview_diff(spark, source)), expected)


def test_drift_matches_codes_exactly_against_previous_month_only(spark, tmp_path):
    modes = {
        "2024-01-31": ["AIR", "AIR", "SEA", None],
        "2024-02-01": ["AIR", "air"],
        "2024-04-09": ["SEA"],
    }
    lines = [
        {"l_shipmode": "RAIL"},
        *(
            {"l_shipdate": day, "l_shipmode": mode}
            for day in modes
            for mode in modes[day]
        ),
    ]
    drift_df = code_drift_monthly(
        spark, write_tables(tmp_path, {"raw_lineitem": lines})
    )
    expected = [
        (date(2024, 1, 1), 4, 3, 3, None),
        (date(2024, 2, 1), 2, 2, 1, 0.5),
        (date(2024, 4, 1), 1, 1, 0, None),
    ]
    assert_same_rows(
        collect_rows(drift_df.where("column_name = 'l_shipmode'").drop("column_name")),
        expected,
    )


def test_as_of_join_returns_supplier_nation_at_change_time(spark, tmp_path):
    line_updates = [
        (1, 5, 1),
        (2, 10, 1),
        (2, 10, 1),
        (3, 25, 1),
        (4, 25, 2),
        (5, 25, None),
    ]
    tables = {
        "raw_supplier": make_records(
            "s_suppkey s_nationkey", (1, 20), (1, 10), (1, None)
        ),
        "supplier_changes": [
            change(3, "D", 20, s_suppkey=1),
            change(2, "U", 10, lag_minutes=900, s_suppkey=1, s_nationkey=40),
            change(1, "U", 10, s_suppkey=1, s_nationkey=30),
        ],
        "lineitem_changes": [
            *(
                change(change_id, "U", minute, l_suppkey=supplier_key)
                for change_id, minute, supplier_key in line_updates
            ),
            change(6, "D", 30),
        ],
    }
    actual_df = line_changes_as_of_supplier(spark, write_tables(tmp_path, tables)).drop(
        "changed_at", "l_suppkey"
    )
    expected = [
        (1, "snapshot", None, 10),
        (2, "change", 2, 40),
        (3, "deleted", 3, None),
    ]
    assert_same_rows(
        collect_rows(actual_df),
        [*expected, (4, "unknown", None, None), (5, "unknown", None, None)],
    )


def test_join_key_skew_buckets_frequencies_by_powers_of_two(spark, small_source):
    expected = [
        ("l_orderkey", 1, 1, 1, 1 / 7, 3, 1),
        ("l_orderkey", 2, 1, 2, 2 / 7, 2, 2),
        ("l_orderkey", 4, 1, 4, 4 / 7, 1, 4),
        ("l_suppkey", 1, 2, 2, 0.25, 101, 1),
        ("l_suppkey", 4, 1, 6, 0.75, 100, 6),
        ("s_nationkey", 1, 3, 3, 1.0, 10, 1),
    ]
    assert_same_rows(collect_rows(join_key_skew(spark, small_source)), expected)


def test_parent_key_audit_distinguishes_exact_duplicates_from_versions(spark, tmp_path):
    orders = make_records(
        "o_orderkey o_custkey", (1, None), (1, None), (1, 7), (2, 8), (None, 9)
    )
    expected = [
        ("l_orderkey", 1, "repeated", 4, 3, 2),
        ("l_orderkey", 3, "missing", 1, 0, 0),
        ("l_suppkey", 102, "unused", 0, 1, 1),
        ("l_suppkey", 999, "missing", 1, 0, 0),
        ("s_nationkey", 99, "missing", 1, 0, 0),
        ("n_regionkey", 9, "missing", 1, 0, 0),
    ]
    audit_df = parent_key_audit(
        spark, write_tables(tmp_path, make_small_tables() | {"raw_orders": orders})
    )
    assert_same_rows(collect_rows(audit_df), expected)


@pytest.mark.parametrize(
    "near_keys", [NEAR_UNIQUE_KEYS, (), [[name] for name in KEY_COLUMNS]]
)
def test_grain_comparison_is_independent_of_near_unique_keys(
    spark, small_source, near_keys
):
    comparison_df = compare_grains(
        read_table(spark, small_source, "lineitem"), KEY_COLUMNS, near_keys
    )
    grains = {grain: tuple(metrics) for grain, *metrics in collect_rows(comparison_df)}
    expected = {
        "l_orderkey": (4, 2, 4),
        "l_partkey": (1, 1, 8),
        "l_orderkey,l_linenumber": (8, 0, 1),
        "l_orderkey,l_partkey": (4, 2, 4),
        "l_linenumber,l_suppkey": (4, 2, 4),
        "l_partkey,l_shipdate": (5, 2, 3),
        "l_orderkey,l_suppkey,l_shipdate": (7, 1, 2),
    }
    assert len(grains) == 31 and expected.items() <= grains.items()


def test_only_lines_shipped_before_earliest_order_date_fail_validation(
    shuffling_spark, tmp_path, warehouse
):
    shipments = [
        (1, 1, "2024-01-04"),
        (1, 2, "2024-01-05"),
        (1, 3, None),
        (2, 4, "2024-01-04"),
        (9, 5, "2024-01-04"),
    ]
    tables = {
        "raw_lineitem": make_records(
            "l_orderkey l_linenumber l_shipdate", shipments[0], *shipments
        ),
        "raw_orders": make_records(
            "o_orderkey o_orderdate",
            (1, "2024-01-09"),
            (1, "2024-01-05"),
            (2, "2024-01-01"),
        ),
    }
    counts_df = line_rule_checks(
        shuffling_spark, write_tables(tmp_path, tables), warehouse
    )
    assert ("ship_not_before_order", 2, 2, 2) in collect_rows(counts_df)
    assert collect_rows(warehouse.read(RULE_VIOLATIONS).select("l_linenumber")) == [
        (1,),
        (1,),
    ]
    assert sorted(
        collect_rows(warehouse.read(VALIDATED_LINES).select("l_linenumber"))
    ) == [(2,), (3,), (4,), (5,)]


def test_scorecard_treats_early_and_undated_lines_as_zero_delay(spark, small_source):
    expected = [(100, 4, 2, 2, 430, 330, 2, 1, 2 / 3, 1.25, 5, 0)]
    assert_same_rows(collect_rows(supplier_scorecard(spark, small_source)), expected)


def test_dependence_excludes_suppliers_without_positive_revenue(spark, tmp_path):
    sales = [(1, 20), (2, 40), (3, 50), (3, -10), (4, -5)]
    tables = make_small_tables() | {
        "raw_lineitem": make_records(
            "l_suppkey l_extendedprice l_orderkey l_discount",
            *((*sale, 1, 0) for sale in sales),
        ),
        "raw_supplier": [{"s_suppkey": key, "s_nationkey": 10} for key in range(1, 5)],
    }
    dependence_df = customer_supplier_dependence(spark, write_tables(tmp_path, tables))
    assert_same_rows(collect_rows(dependence_df), [(7, 3, 100, 2, 0.4, 0.36)])


def test_load_report_attributes_rejection_to_first_invalid_field(spark, tmp_path):
    # The malformed lines are synthetic test data.
    texts = [" 1 " + "|" * 15, "|" * 15, "", "|" * 10 + "2024-02-30|never" + "|" * 4]
    file_records = make_records(
        "record_id file_name line_text",
        *((record_id, "a.txt", text) for record_id, text in enumerate(texts)),
    )
    report_df = lineitem_file_load_report(
        spark, write_tables(tmp_path, {"lineitem_files": file_records})
    )
    expected = [
        ("accepted", 2, 0, 0.5),
        ("field_count", 1, 2, 0.25),
        ("l_shipdate", 1, 3, 0.25),
    ]
    assert_same_rows(collect_rows(report_df.drop("file_name")), expected)


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (line_revenue, [90, 190, 50, None, 40, 10, -40, 10]),
        (delay_clamped, [0, 5, 0, 0, 2, 0, 0, 0]),
        (delay_signed, [-3, 5, 0, None, 2, -1, -1, -1]),
    ],
)
def test_row_level_measures_match_expected_values(
    spark, small_source, measure, expected
):
    assert [row[-1] for row in collect_rows(measure(spark, small_source))] == expected
