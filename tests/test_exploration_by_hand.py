"""Test the exploration reports against hand-computed results on six line items.

Order 1, supplier 2 and nation 20 each appear twice, and every table contains a null key.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from shipledger.jobs import discover_jobs
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import make_records, write_tables

DAY = date(2024, 3, 1)

TABLES = {
    "raw_lineitem": make_records(
        "l_orderkey l_suppkey l_shipdate l_quantity l_extendedprice l_discount l_tax l_commitdate l_receiptdate",
        (1, 1, DAY, 1, 100, "0.10", "0.05", "2024-03-10", "2024-03-06"),
        (1, 1, DAY, 3, 200, "0.20", None, "2024-03-10", "2024-03-11"),
        (2, 2, None, 5, 300, "0.30", None, "2024-03-12", None),
        (None, 1, DAY, None, None, None, None, "2024-03-09", "2024-03-07"),
        (9, 9, "1970-01-01", None, None, None, None, None, None),
        (2, None, DAY, None, None, None, None, None, None),
    ),
    "raw_orders": make_records("o_orderkey", (1,), (1,), (2,), (None,)),
    "raw_supplier": make_records(
        "s_suppkey s_nationkey", (1, 10), (2, 20), (2, 20), (3, 99), (None, None)
    ),
    "raw_nation": make_records(
        "n_nationkey n_regionkey", (10, 7), (20, 7), (20, None), (None, 7)
    ),
    "raw_region": make_records("r_regionkey", (7,), (None,)),
}

EXPECTED = {
    "table_row_counts": [
        ("raw_lineitem", 6),
        ("raw_nation", 4),
        ("raw_orders", 4),
        ("raw_region", 2),
        ("raw_supplier", 5),
    ],
    "key_quality_lineitem": [(1, 1, 1, 2)],
    "key_quality_orders": [(1, 2, 4)],
    "key_quality_supplier": [(1, 1, 3, 5)],
    "key_quality_geography": [(1, 1, 2, 4, 1, 1, 2)],
    "date_ranges": [
        (
            date(1970, 1, 1),
            DAY,
            date(2024, 3, 9),
            date(2024, 3, 12),
            date(2024, 3, 6),
            date(2024, 3, 11),
        )
    ],
    "numeric_summary": [
        ("count", 3.0, 3.0, 3.0, 1.0),
        ("min", 1.0, 100.0, 0.1, 0.05),
        ("max", 5.0, 300.0, 0.3, 0.05),
        ("mean", 3.0, 200.0, 0.2, 0.05),
        ("stddev", 2.0, 100.0, 0.1, None),
    ],
    "fk_lineitem_orders": [(8, 2, 2 / 8)],
    "fk_lineitem_supplier": [(7, 2, 2 / 7)],
    "fk_supplier_geography": [(7, 2, 4)],
    "grain_summary": [(5, 1, 2)],
    "supplier_performance_preview": [
        (
            1,
            1,
            DAY,
            10,
            7,
            2,
            1,
            4,
            300,
            250,
            Decimal("0.15"),
            Decimal("0.05"),
            1,
            1,
            -1.5,
            1,
        ),
        (1, None, DAY, 10, 7, 1, 0, None, None, None, None, None, 1, 0, -2.0, -2),
        (2, 2, None, 20, 7, 2, 1, 10, 600, 420, Decimal("0.3"), None, 0, 0, None, None),
    ],
    "supplier_rollup": [
        (
            1,
            1,
            DAY,
            10,
            7,
            4,
            1,
            8,
            600,
            500,
            Decimal("0.15"),
            Decimal("0.05"),
            2,
            2,
            0.5,
            1,
        ),
        (2, 2, None, 20, 7, 2, 1, 10, 600, 420, Decimal("0.3"), None, 0, 0, 0.0, 0),
    ],
    "gold_preview_diff": [
        (1, 1, DAY, 10, 7, "line_count", 4, 2, 0.5, -1.5, 1, 1),
        (1, None, DAY, 10, 7, "preview_only", None, 1, None, -2.0, None, -2),
        (2, 2, None, 20, 7, "delay", 2, 2, 0.0, None, 0, None),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, source, job):
    assert_same_rows(collect_rows(discover_jobs()[job](spark, source)), EXPECTED[job])
