"""Test the output, idempotency and failure handling of the load jobs."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from shipledger.plans.backfill import gold_month_backfill
from shipledger.plans.bronze import BRONZE, bronze_lineitem, bronze_orders
from shipledger.plans.conformed import conform_lineitem
from shipledger.plans.file_ingest import REJECTED_FILE_LINES, lineitem_file_ingest
from shipledger.plans.gold import supplier_rollup
from shipledger.plans.history import supplier_history
from shipledger.plans.materialize import ORDER_LINES, materialize_replace
from shipledger.plans.silver import silver_line_facts
from shipledger.reports.suppliers import supplier_scorecard
from shipledger.session import overridden
from shipledger.sources.schemas import LINEITEM
from shipledger.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.failures import failing
from tests.tables import FEED_START, read_rows, make_small_tables, write_tables


def test_gold_matches_hand_computed_results(spark, small_source):
    gold_df = supplier_rollup(spark, small_source).drop(
        "supplier_key", "nation_key", "region_key"
    )
    expected = [
        (
            1,
            date(2024, 1, 10),
            2,
            1,
            15,
            300,
            280,
            Decimal("0.075"),
            Decimal("0.03"),
            1,
            1,
            2.5,
            5,
        ),
        (2, None, 1, 1, 2, 80, None, None, Decimal("0.08"), 0, 0, 0, 0),
        (2, date(2024, 2, 1), 1, 1, 1, 50, 50, 0, 0, 1, 0, 0, 0),
    ]
    assert collect_rows(gold_df.orderBy("order_key", "ship_date")) == expected


@pytest.mark.parametrize("job", [supplier_rollup])
def test_average_rates_round_half_away_from_zero(spark, tmp_path, job):
    tables = make_small_tables()
    line = tables["raw_lineitem"][2]
    tables["raw_lineitem"] = [
        line | {"l_discount": "0.29", "l_tax": "-0.57"},
        *[line] * 511,
    ]
    gold_row = job(spark, write_tables(tmp_path, tables)).first()
    assert (gold_row.average_discount, gold_row.average_tax) == (
        Decimal("0.0005664063"),
        Decimal("-0.0011132813"),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_overflow_fails_job(spark, tmp_path, ansi):
    source = write_tables(tmp_path, {"raw_lineitem": [{"l_discount": 10_000}]})
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="l_discount does not fit"
    ):
        conform_lineitem(spark, source).collect()


def test_rerun_preserves_custom_table_description(spark, small_source, warehouse):
    bronze_orders(spark, small_source, warehouse, description="Purchase orders")
    assert bronze_orders(spark, small_source, warehouse).count() == 2
    assert (
        spark.catalog.getTable(warehouse.catalog_name(BRONZE["orders"])).description
        == "Purchase orders"
    )


def test_failed_migration_preserves_original_schema(spark, small_source, warehouse):
    with failing(warehouse, ORDER_LINES, on_write=2) as failing_warehouse:
        materialize_replace(spark, small_source, failing_warehouse)
    assert warehouse.read(ORDER_LINES).columns == list(LINEITEM)
    assert "order_key" in materialize_replace(spark, small_source, warehouse).columns
    assert warehouse.version(ORDER_LINES).description is None


def test_backfill_restates_only_requested_months(spark, small_source, warehouse):
    february = {"first_month": date(2024, 2, 1), "last_month": date(2024, 2, 29)}
    expected = [
        (None, False, None),
        (date(2024, 1, 1), False, 280),
        (date(2024, 2, 1), True, 40),
    ]
    for _ in range(2):
        monthly_df = gold_month_backfill(
            spark, small_source, warehouse, **february
        ).orderBy("ship_month")
        assert (
            collect_rows(monthly_df.select("ship_month", "restated", "net_revenue"))
            == expected
        )


def test_file_ingest_stores_each_line_exactly_once_across_retries(
    spark, odd_source, warehouse
):
    with failing(warehouse, REJECTED_FILE_LINES) as failing_warehouse:
        lineitem_file_ingest(spark, odd_source, failing_warehouse)
    lineitem_file_ingest(spark, odd_source, warehouse)
    accepted_df = lineitem_file_ingest(spark, odd_source, warehouse)
    rejected_df = warehouse.read(REJECTED_FILE_LINES)
    stored_id_counts = Counter(
        row[0] for row in [*collect_rows(accepted_df), *collect_rows(rejected_df)]
    )
    assert stored_id_counts == Counter(
        row["record_id"] for row in read_rows(odd_source, "lineitem_files")
    )
    assert (
        rejected_df.drop("reason")
        .exceptAll(read_table(spark, odd_source, "lineitem_files"))
        .isEmpty()
    )


def test_supplier_history_is_idempotent_on_feed_replay(spark, small_source, warehouse):
    supplier_history(spark, small_source, warehouse)
    history_df = supplier_history(spark, small_source, warehouse).where(
        "s_suppkey = 101"
    )
    changed_at = FEED_START + timedelta(minutes=15)
    expected = [(11, None, changed_at, False), (10, changed_at, None, True)]
    assert_same_rows(
        collect_rows(
            history_df.select("s_nationkey", "valid_from", "valid_to", "is_current")
        ),
        expected,
    )
