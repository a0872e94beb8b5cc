"""Tests that jobs sharing a warehouse stay consistent and that small changes touch only the affected partitions."""

from __future__ import annotations

import re
from datetime import date

import pytest

from shipledger.definitions import load_sql_definition
from shipledger.plans.backfill import gold_month_backfill
from shipledger.plans.bronze import bronze_nation
from shipledger.plans.gold import GOLD
from shipledger.plans.silver import SILVER, silver_line_facts
from shipledger.quality.reconciliation import revenue_reconciliation
from shipledger.quality.staleness import stale_layer_months
from tests.comparison import assert_matches_sql
from tests.tables import change, make_small_tables


def make_sixty_order_tables(**change_feeds: list[dict]) -> dict[str, list[dict]]:
    """Build tables with 60 single-line orders. Only order 55 uses supplier 101, which has no region."""
    tables = make_small_tables()
    line = tables["raw_lineitem"][0]
    return tables | {
        "raw_lineitem": [
            line | {"l_orderkey": key, "l_suppkey": 100 + (key == 55)}
            for key in range(60)
        ],
        "raw_orders": [{"o_orderkey": key} for key in range(60)],
        **{
            f"{table}_changes": change_feeds.get(table, [])
            for table in ("lineitem", "orders", "supplier")
        },
    }


def assert_matches_full_rebuild(warehouse, source: str) -> None:
    assert_matches_sql(
        warehouse.read(SILVER), source, load_sql_definition("changed_line_facts")
    )
    gold_df = warehouse.spark.table(warehouse.catalog_name(GOLD))
    assert_matches_sql(gold_df, source, load_sql_definition("changed_supplier_rollup"))


def test_backfill_refreshes_only_requested_months_in_shared_gold_table(
    spark, small_source, warehouse
):
    def get_stale_gold_months() -> list[int]:
        stale_df = stale_layer_months(spark, small_source, warehouse).where(
            "is_stale AND dataset LIKE 'gold%'"
        )
        return sorted(row.ship_month.month for row in stale_df.collect())

    assert get_stale_gold_months() == [1, 2, 3]
    for _ in range(2):
        gold_month_backfill(
            spark,
            small_source,
            warehouse,
            first_month=date(2024, 2, 1),
            last_month=date(2024, 3, 1),
        )
    assert get_stale_gold_months() == [1]
    gold_version = warehouse.version(GOLD)
    assert gold_version.changed_since(warehouse.version(GOLD, 1)) == {
        "2024-02-01",
        "2024-03-01",
    }
    assert (
        len(gold_version.folders()) == 4
        and len(spark.table(warehouse.catalog_name(GOLD)).columns) == 16
    )
