from __future__ import annotations

from pyspark.sql.functions import expr

from shipledger.plans.gold import supplier_rollup
from shipledger.quality import rules
from shipledger.quality.reconciliation import (
    reconcile_source_to_gold,
    order_total_reconciliation,
)
from shipledger.quality.staleness import stale_layer_months
from shipledger.sources.tables import read_tables
from tests.comparison import assert_matches_sql, collect_rows
from tests.tables import make_records, write_tables


def test_invalid_line_is_quarantined_once_with_all_failed_rules(
    spark, small_source, warehouse
):
    rules.line_rule_checks(spark, small_source, warehouse)
    violations_df = warehouse.read(rules.RULE_VIOLATIONS).select(
        "l_suppkey", "failed_rules"
    )
    assert collect_rows(violations_df) == [
        (999, ["quantity_positive", "discount_fraction"])
    ]


def test_every_line_is_either_validated_or_quarantined(spark, odd_source, warehouse):
    rules.line_rule_checks(spark, odd_source, warehouse)
    combined_df = warehouse.read(rules.VALIDATED_LINES).union(
        warehouse.read(rules.RULE_VIOLATIONS).drop("failed_rules")
    )
    assert_matches_sql(combined_df, odd_source, "FROM raw_lineitem")


def test_deduplication_stores_null_key_lines_separately(spark, odd_source, warehouse):
    rules.lineitem_deduplicate(spark, odd_source, warehouse)
    null_key_sql = "FROM raw_lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL"
    assert_matches_sql(warehouse.read(rules.NULL_KEY_LINES), odd_source, null_key_sql)


def test_reconciliation_balances_only_when_gold_is_up_to_date(spark, small_source):
    tables = read_tables(spark, small_source)
    gold_df = supplier_rollup(spark, small_source)
    is_unbalanced = expr("source_gross - dropped_gross + extra_gross != gold_gross")
    assert reconcile_source_to_gold(tables, gold_df).where(is_unbalanced).isEmpty()
    assert (
        reconcile_source_to_gold(tables, gold_df.where("order_key != 1"))
        .where(is_unbalanced)
        .count()
        == 1
    )


def test_order_total_reconciliation_allows_one_cent_tolerance(spark, tmp_path):
    line = {"l_extendedprice": 100, "l_discount": "0.1", "l_tax": "0.1"}
    tables = {
        "raw_orders": make_records(
            "o_orderkey o_totalprice",
            (1, "99.01"),
            (1, "98.98"),
            (2, 99),
            (3, 99),
            (4, None),
        ),
        "raw_lineitem": [
            line | {"l_orderkey": 1},
            line | {"l_orderkey": 2},
            {"l_orderkey": 2},
        ],
    }
    issues_df = order_total_reconciliation(
        spark, write_tables(tmp_path, tables)
    ).select("o_orderkey", "issue")
    assert sorted(collect_rows(issues_df)) == [
        (1, "mismatch"),
        (2, "incomplete"),
        (3, "no_lines"),
        (4, "no_lines"),
    ]
