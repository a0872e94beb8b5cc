"""Test how much data the iterative models process per iteration."""

from __future__ import annotations

import pytest

from shipledger.models import network, punctuality
from shipledger.operators.frames import create_local_dataframe
from tests.comparison import collect_rows


def test_page_rank_iterates_over_order_memberships_only_for_wide_orders(spark, calls):
    lines = (
        [(0, key) for key in range(9)]
        + [(order, key) for order in (1, 2) for key in (10, 11)]
        + [(3, 11), (3, 12)]
    )
    order_suppliers_df = network.get_order_suppliers(
        create_local_dataframe(spark, lines, "l_orderkey bigint, l_suppkey bigint")
    )
    lookup_calls = calls(network, "repeated_lookup")
    row_counts = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            network,
            "release",
            lambda *_: row_counts.extend(df.count() for df, _ in lookup_calls),
        )
        ranks = {
            key: rank
            for key, _, rank in collect_rows(network.page_rank(order_suppliers_df, 0.5))
        }
    assert row_counts == [4, 9, 9]
    assert ranks == pytest.approx(
        dict.fromkeys(range(9), 1 / 12) | {10: 17 / 216, 11: 24 / 216, 12: 13 / 216}
    )


def test_punctuality_solver_eliminates_supplier_effects_from_linear_system(
    spark, calls
):
    lines_df = spark.range(200).selectExpr(
        "id DIV 2 AS l_suppkey",
        "IF(id % 2 = 0, 'AIR', NULL) AS l_shipmode",
        "DATE '2024-01-05' AS l_shipdate",
        "DATE '2024-01-09' AS l_commitdate",
        "DATE '2024-01-09' + CAST(id >= 100 AS INT) AS l_receiptdate",
    )
    solver_calls = calls(punctuality, "conjugate_gradient")
    rates = {
        key: rate
        for key, *_, rate in collect_rows(
            punctuality.compute_adjusted_on_time_rates(lines_df, 10.0)
        )
    }
    assert [system_df.count() for system_df, *_ in solver_calls] == [3]
    assert rates == pytest.approx(
        {key: 7 / 12 if key < 50 else 5 / 12 for key in range(100)}
    )
