"""Streams give the same result across outages, batch sizes and files that arrive later."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from shipledger.definitions import get_job_sql
from shipledger.plans.silver import silver_line_facts
from shipledger.streaming import matching, monitors
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.failures import confined_to
from tests.tables import change, make_small_tables, write_rows, write_tables


@pytest.fixture
def deliver(tmp_path):
    """Add a file to a feed's folder, and give the source."""

    def add_file(table: str, *rows: dict, age_days: int = 0) -> str:
        folder = tmp_path / "source" / f"{table}.parquet"
        path = folder / f"{len(list(folder.glob('*')))}.parquet"
        draft = tmp_path / "draft.parquet"
        write_rows(draft, table, list(rows))
        os.utime(draft, (draft.stat().st_mtime - age_days * 86_400,) * 2)
        os.renames(draft, path)
        return str(folder.parent)

    return add_file


@pytest.mark.parametrize(
    "job",
    [
        matching.stream_order_line_match,
        monitors.stream_feed_quality,
        monitors.stream_supplier_totals,
        monitors.stream_late_delivery_alerts,
    ],
)
def test_a_batch_with_a_very_late_row_opens_only_its_own_partitions(
    spark, ranged, deliver, tmp_path, job
):
    def deliver_orders(first_id: int, *steps: int) -> None:
        """Each step is one order, ten keys and twenty days after the one before."""
        lines, line_changes, order_changes = [], [], []
        for number, step in enumerate(steps, first_id):
            received = {"l_receiptdate": date(2025, 1, 14) + timedelta(20 * step)}
            lines.append(
                tables["raw_lineitem"][0]
                | {"l_orderkey": 10 * step, "l_linenumber": number}
                | received
            )
            line_changes.append(change(number, "I", 20 * 1_440 * step, **lines[-1]))
            order_changes.append(
                change(number, "I", 20 * 1_440 * step, o_orderkey=10 * step)
            )
        delivery = {
            "raw_lineitem": lines,
            "lineitem_changes": line_changes,
            "orders_changes": order_changes,
        }
        for table, rows in delivery.items():
            deliver(table, *rows)

    tables = make_small_tables() | {
        "raw_orders": [{"o_orderkey": key} for key in range(50)]
    }
    deliver_orders(0, 0, 0, 0, 0, 1, 2, 3, 4)
    source = write_tables(tmp_path / "source", tables)
    job(spark, source, ranged)

    deliver_orders(100, 4, 0)
    days = [
        f"day={date(2025, 1, 14) + timedelta(day - back)}"
        for day in (0, 80)
        for back in range(7)
    ]
    # Range 10 holds the suppliers.
    with confined_to(ranged, ["key_range=0", "key_range=4", "key_range=10", *days]):
        result = job(spark, source, ranged)
    assert_matches_sql(result, source, get_job_sql(job.__name__))


def test_a_late_order_corrects_an_unmatched_line(spark, warehouse, deliver):
    deliver("orders_changes")
    source = deliver(
        "lineitem_changes",
        change(1, "I", 60, l_orderkey=4),
        change(2, "I", 60.001, l_orderkey=4),
    )
    matches = matching.stream_order_line_match(spark, source, warehouse)
    assert_same_rows(
        collect_rows(matches.select("line_change_id", "gap_seconds")),
        [(1, None), (2, None)],
    )

    deliver("orders_changes", change(9, "I", 0, lag_minutes=50_000, o_orderkey=4))
    matches = matching.stream_order_line_match(spark, source, warehouse)
    assert_same_rows(
        collect_rows(matches.select("line_change_id", "gap_seconds")),
        [(1, 3600.0), (2, None)],
    )


def test_late_receipts_can_withdraw_an_alert(spark, warehouse, deliver):
    def receipts(first_id: int, day: int, promised: str) -> list[dict]:
        line = {
            "l_suppkey": 1,
            "l_receiptdate": f"2025-01-{14 + day}",
            "l_commitdate": promised,
        }
        return [
            change(first_id + number, "U", 1_440 * day, **line) for number in range(5)
        ]

    def alerted_days() -> list[int]:
        alerts = monitors.stream_late_delivery_alerts(spark, source, warehouse)
        return sorted(row.window_start.day for row in alerts.collect())

    source = deliver("lineitem_changes", *receipts(0, day=3, promised="2025-01-01"))
    assert alerted_days() == [11, 12, 13, 14, 15, 16, 17]
    deliver("lineitem_changes", *receipts(10, day=0, promised="2025-02-01"))
    assert alerted_days() == [15, 16, 17]
