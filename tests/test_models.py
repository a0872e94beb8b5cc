"""Validate models against brute-force solutions where available, and on holdout accuracy otherwise."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations

import numpy as np
import pytest

from shipledger.definitions import load_sql_definition
from shipledger.models.anomalies import line_anomaly_scores
from shipledger.models.forecast import nation_revenue_forecast, forecast_volume
from shipledger.models.lateness import (
    LATE_DELIVERY,
    late_delivery_classifier,
    build_shipment_features,
)
from shipledger.models.lead_time import LEAD_TIME, lead_time_regression
from shipledger.models.network import (
    get_order_suppliers,
    partner_counts,
    supplier_centrality,
)
from shipledger.models.punctuality import supplier_adjusted_on_time
from shipledger.models.segments import FEATURES, supplier_segments
from shipledger.operators.frames import create_local_dataframe
from shipledger.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.tables import SCHEMAS, read_rows, make_small_tables, write_tables

CUTOFF_DATE = date(2024, 7, 1)


def copy_source_with_modified_lines(source: str, output_dir, transform_line) -> str:
    """Copy the source to ``output_dir``, applying ``transform_line`` to every line item."""
    tables = {table: read_rows(source, table) for table in SCHEMAS}
    return write_tables(
        output_dir,
        tables
        | {"raw_lineitem": [transform_line(line) for line in tables["raw_lineitem"]]},
    )


def compute_expected_centrality(source: str) -> dict[int, tuple]:
    suppliers_by_order = defaultdict(set)
    for line in read_rows(source, "raw_lineitem"):
        if None not in (line["l_orderkey"], line["l_suppkey"]):
            suppliers_by_order[line["l_orderkey"]].add(line["l_suppkey"])
    pair_counts = Counter(
        pair
        for suppliers in suppliers_by_order.values()
        for pair in permutations(suppliers, 2)
    )
    keys = sorted({src for src, _ in pair_counts})
    if not keys:
        return {}
    weights = np.array([[pair_counts[src, dst] for dst in keys] for src in keys])
    ranks = np.linalg.solve(
        np.eye(len(keys)) - 0.85 * weights / weights.sum(0),
        np.full(len(keys), 0.15 / len(keys)),
    )
    return dict(zip(keys, zip((weights > 0).sum(0), weights.sum(0), ranks)))


def test_centrality_matches_dense_solution(scenario):
    spark, source = scenario
    actual = {
        key: tuple(metrics)
        for key, *metrics in collect_rows(supplier_centrality(spark, source))
    }
    assert actual == {
        key: pytest.approx(metrics, rel=1e-8)
        for key, metrics in compute_expected_centrality(source).items()
    }


@pytest.mark.parametrize("narrow", [0, 6])
def test_partner_counts_are_independent_of_wide_order_threshold(
    spark, odd_source, narrow
):
    counts_df = partner_counts(
        get_order_suppliers(read_table(spark, odd_source, "lineitem")), narrow
    )
    assert dict(collect_rows(counts_df)) == {
        key: metrics[0]
        for key, metrics in compute_expected_centrality(odd_source).items()
    }


def test_partners_are_deduplicated_across_overlapping_wide_orders(shuffling_spark):
    orders = [range(0, 900), range(600, 1_300), range(-300, 1_200, 3)]
    lines = [
        (order, supplier)
        for order, suppliers in enumerate(orders)
        for supplier in suppliers
    ]
    order_suppliers_df = get_order_suppliers(
        create_local_dataframe(
            shuffling_spark, lines, "l_orderkey bigint, l_suppkey bigint"
        )
    )
    expected = {
        key: len(set().union(*(order for order in orders if key in order))) - 1
        for _, key in lines
    }
    assert dict(collect_rows(partner_counts(order_suppliers_df))) == expected


def test_many_wide_orders_do_not_cause_join_fan_out(shuffling_spark, monkeypatch):
    row_counts = []
    dataframe_cls = type(shuffling_spark.range(0))
    lines_df = shuffling_spark.range(10_000).selectExpr(
        "id % 50 AS l_orderkey", "xxhash64(id) AS l_suppkey"
    )
    order_suppliers_df = get_order_suppliers(lines_df)

    def spy_join(df, *args, original_join=dataframe_cls.join):
        joined_df = original_join(df, *args)
        row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    assert collect_rows(
        partner_counts(order_suppliers_df).groupBy("partner_count").count()
    ) == [(199, 10_000)]
    assert max(row_counts) == 10_000


def compute_expected_ridge(source: str) -> dict[int, tuple]:
    required_columns = ("l_suppkey", "l_shipdate", "l_commitdate", "l_receiptdate")
    lines = [
        line
        for line in read_rows(source, "raw_lineitem")
        if all(line[name] is not None for name in required_columns)
    ]
    if not lines:
        return {}
    levels_by_line = [
        {line["l_suppkey"], line["l_shipmode"], line["l_shipdate"].replace(day=1)}
        for line in lines
    ]
    levels = list(set().union(*levels_by_line))
    design = np.array(
        [[level in line_levels for level in levels] for line_levels in levels_by_line],
        float,
    )
    on_time = np.array(
        [line["l_receiptdate"] <= line["l_commitdate"] for line in lines], float
    )
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (on_time - on_time.mean()),
    )
    return {
        level: pytest.approx(
            (
                indicator.sum(),
                indicator @ on_time / indicator.sum(),
                on_time.mean() + effect,
            ),
            abs=1e-8,
        )
        for level, indicator, effect in zip(levels, design.T, effects)
        if isinstance(level, int)
    }


def test_adjusted_rates_match_dense_solution(scenario):
    spark, source = scenario
    assert {
        row[0]: row[1:]
        for row in collect_rows(supplier_adjusted_on_time(spark, source))
    } == compute_expected_ridge(source)


def test_predicts_probability_for_every_holdout_shipment(scenario):
    spark, source = scenario
    predictions_df = late_delivery_classifier(spark, source)
    holdout_sql = f"FROM ({load_sql_definition('shipment_outcomes')}) WHERE ship_date >= '{CUTOFF_DATE}'"
    assert_matches_sql(predictions_df.drop("late_probability"), source, holdout_sql)
    assert all(0 <= row[-1] <= 1 for row in collect_rows(predictions_df))


@pytest.mark.parametrize("size", ["sample_source", "larger_source"])
def test_late_delivery_classifier_outperforms_base_rate(
    spark, warehouse, request, size
):
    source = request.getfixturevalue(size)
    predictions_pdf = (
        late_delivery_classifier(spark, source, warehouse).toPandas().dropna()
    )
    base_rate_sql = f"SELECT avg(is_late) FROM ({load_sql_definition('shipment_outcomes')}) WHERE ship_date < '{CUTOFF_DATE}'"
    base_rate = collect_rows(run_sql(source, base_rate_sql))[0][0]
    model_mse, baseline_mse = (
        ((y_pred - predictions_pdf.is_late) ** 2).mean()
        for y_pred in (predictions_pdf.late_probability, base_rate)
    )
    assert model_mse <= 0.7 * baseline_mse
    assert warehouse.read(
        f"{LATE_DELIVERY}_accuracy"
    ).first().error_ratio == pytest.approx(model_mse / baseline_mse)


def test_holdout_receipts_do_not_leak_into_probabilities(
    spark, sample_source, tmp_path
):
    def perturb_line(line: dict) -> dict:
        is_training = (
            line["l_suppkey"]
            and line["l_orderkey"]
            and (line["l_shipdate"] or CUTOFF_DATE) < CUTOFF_DATE
        )
        return (
            line
            if is_training
            else line
            | {"l_receiptdate": CUTOFF_DATE, "l_returnflag": "R", "l_linestatus": None}
        )

    sources = (
        sample_source,
        copy_source_with_modified_lines(sample_source, tmp_path, perturb_line),
    )
    before, after = (
        sorted(collect_rows(late_delivery_classifier(spark, source).drop("is_late")))
        for source in sources
    )
    assert before == after


def test_predicts_lead_time_for_every_holdout_delivery(scenario):
    spark, source = scenario
    predictions_df = lead_time_regression(spark, source)
    holdout_sql = f"SELECT * EXCLUDE (order_date) FROM ({load_sql_definition('delivery_days')}) WHERE order_date >= '{CUTOFF_DATE}'"
    assert_matches_sql(predictions_df.drop("predicted_days"), source, holdout_sql)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(predictions_df))


def test_lead_time_regression_outperforms_median_baseline(
    spark, larger_source, warehouse
):
    predictions_pdf = (
        lead_time_regression(spark, larger_source, warehouse).toPandas().dropna()
    )
    median_sql = f"SELECT median(actual_days) FROM ({load_sql_definition('delivery_days')}) WHERE order_date < '{CUTOFF_DATE}'"
    median = collect_rows(run_sql(larger_source, median_sql))[0][0]
    model_mae, baseline_mae = (
        (y_pred - predictions_pdf.actual_days).abs().mean()
        for y_pred in (predictions_pdf.predicted_days, median)
    )
    assert model_mae <= 0.9 * baseline_mae
    assert warehouse.read(f"{LEAD_TIME}_accuracy").first().error_ratio == pytest.approx(
        model_mae / baseline_mae
    )


def test_holdout_deliveries_do_not_leak_into_lead_times(spark, sample_source, tmp_path):
    training_sql = f"FROM ({load_sql_definition('delivery_days')}) WHERE order_date < '{CUTOFF_DATE}' AND actual_days NOT NULL"
    training_keys = {
        row[:2] for row in collect_rows(run_sql(sample_source, training_sql))
    }

    def perturb_line(line: dict) -> dict:
        is_training = (line["l_suppkey"], line["l_orderkey"]) in training_keys
        return (
            line
            if is_training
            else line | {"l_shipdate": None, "l_receiptdate": None, "l_returnflag": "R"}
        )

    sources = (
        sample_source,
        copy_source_with_modified_lines(sample_source, tmp_path, perturb_line),
    )
    before, after = (
        sorted(collect_rows(lead_time_regression(spark, source).drop("actual_days")))
        for source in sources
    )
    assert before == after


@pytest.mark.parametrize("cutoff", [date(2023, 1, 1), date(2024, 1, 20)])
def test_models_predict_with_little_or_no_training_data(spark, small_source, cutoff):
    for job in (late_delivery_classifier, lead_time_regression):
        predictions = [
            row[-1] for row in collect_rows(job(spark, small_source, cutoff=cutoff))
        ]
        assert predictions and all(
            0 <= prediction < math.inf for prediction in predictions
        )


def test_training_includes_extreme_lead_times(spark, tmp_path):
    order_date = date(2021, 1, 1)
    line = {
        "l_shipdate": order_date + timedelta(500),
        "l_commitdate": order_date,
        "l_receiptdate": order_date + timedelta(900),
    }
    tables = {
        "raw_lineitem": [line | {"l_orderkey": key, "l_suppkey": 1} for key in (1, 2)],
        "raw_orders": [
            {"o_orderkey": 1, "o_orderdate": order_date},
            {"o_orderkey": 2, "o_orderdate": CUTOFF_DATE},
        ],
    }
    source = write_tables(tmp_path, tables)
    assert lead_time_regression(spark, source).first().predicted_days == pytest.approx(
        900, rel=1e-3
    )
    assert build_shipment_features(
        read_table(spark, source, "lineitem"), CUTOFF_DATE
    ).first().log_transit == pytest.approx(math.log(401))


def test_segments_are_numbered_by_min_supplier_key(scenario):
    spark, source = scenario
    segments_df = supplier_segments(spark, source)
    assert_matches_sql(
        segments_df.drop("segment"), source, load_sql_definition("trading_profiles")
    )
    segment_ids = list(
        dict.fromkeys(
            row[-1] for row in collect_rows(segments_df.orderBy("supplier_key"))
        )
    )
    assert segment_ids == list(range(len(segment_ids)))


@pytest.mark.parametrize(("lots", "segments"), [("111", [0, 0, 0]), ("919", [0, 1, 0])])
def test_suppliers_with_identical_features_share_a_segment(
    spark, tmp_path, lots, segments
):
    lines = [
        {"l_suppkey": key, "l_quantity": f"0.{digit}"} for key, digit in enumerate(lots)
    ]
    segments_df = supplier_segments(
        spark, write_tables(tmp_path, {"raw_lineitem": lines * 20})
    )
    assert [
        row.segment for row in segments_df.orderBy("supplier_key").collect()
    ] == segments


def test_segments_are_compact(spark, larger_source):
    segments_pdf = supplier_segments(spark, larger_source).toPandas()
    features = segments_pdf[list(FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
    centroids = np.array(
        [points[segments_pdf.segment == segment].mean(0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), segments_pdf.segment].sum()
        <= 0.5 * (points**2).sum()
    )


def query_monthly_revenue(source: str) -> dict[tuple, float]:
    select_clause = "SELECT nation_key, date_trunc('month', ship_date)::DATE, coalesce(sum(net_revenue), 0)"
    query = f"{select_clause} FROM ({load_sql_definition('silver_line_facts')}) WHERE ship_date NOT NULL GROUP BY ALL"
    return {
        (nation, month): revenue
        for nation, month, revenue in collect_rows(run_sql(source, query))
    }


def test_holdout_revenue_does_not_leak_into_forecast(spark, sample_source, tmp_path):
    def perturb_line(line: dict) -> dict:
        return (
            line
            if (line["l_shipdate"] or CUTOFF_DATE) < CUTOFF_DATE
            else line | {"l_extendedprice": 1, "l_shipdate": CUTOFF_DATE}
        )

    sources = (
        sample_source,
        copy_source_with_modified_lines(sample_source, tmp_path, perturb_line),
    )
    assert_same_rows(
        *(
            collect_rows(nation_revenue_forecast(spark, source).drop("actual_revenue"))
            for source in sources
        )
    )


def test_volume_forecast_follows_seasonality_and_growth_and_ignores_placeholder_dates(
    spark,
):
    def run_forecast(history: dict[int, int], months: list[int]) -> dict[int, float]:
        return forecast_volume(
            create_local_dataframe(spark, history.items(), "month int, volume bigint"),
            months,
        )

    history = {month: (10 + month % 12) * 2 ** (month // 12) for month in range(24)}
    assert run_forecast(history | {-600: 1}, [24, 35]) == pytest.approx(
        {24: 40, 35: 84}
    )
    assert run_forecast({22: 10, 23: 20}, [24]) == pytest.approx({24: 20})


def test_forecast_uses_history_older_than_two_years(spark, sample_source, tmp_path):
    def perturb_line(line: dict) -> dict:
        return (
            line | {"l_extendedprice": 0}
            if (line["l_shipdate"] or CUTOFF_DATE) < date(2022, 7, 1)
            else line
        )

    sources = (
        sample_source,
        copy_source_with_modified_lines(sample_source, tmp_path, perturb_line),
    )
    before, after = (
        sum(row[-1] for row in collect_rows(nation_revenue_forecast(spark, source)))
        for source in sources
    )
    assert after < before


def test_every_line_is_ranked_by_anomaly_score(scenario):
    spark, source = scenario
    ranked_df = line_anomaly_scores(spark, source)
    key_columns = ["l_orderkey", "l_linenumber", "l_suppkey", "l_partkey"]
    assert_matches_sql(
        ranked_df.select(*key_columns),
        source,
        f"SELECT {', '.join(key_columns)} FROM raw_lineitem",
    )
    scores_pdf = ranked_df.toPandas()
    assert list(scores_pdf.anomaly_rank) == list(
        scores_pdf.anomaly_score.rank(method="min", ascending=False)
    )


def test_unit_price_score_decreases_with_product_sample_size(spark, tmp_path):
    base_line = make_small_tables()["raw_lineitem"][0] | {"l_partkey": 0}
    expensive_lines = [
        base_line | {"l_partkey": count, "l_extendedprice": 9_000}
        for count in range(1, 8)
        for _ in range(count)
    ]
    scored_df = line_anomaly_scores(
        spark,
        write_tables(tmp_path, {"raw_lineitem": [base_line] * 200 + expensive_lines}),
    )
    scores = [
        score
        for _, score in sorted(
            set(collect_rows(scored_df.select("l_partkey", "unit_price_score")))
        )[1:]
    ]
    assert all(
        0.5 * previous < current < previous for previous, current in pairwise(scores)
    )


def test_injected_anomalies_rank_highest_with_expected_reason(spark, tmp_path):
    base_line = make_small_tables()["raw_lineitem"][0]

    def make_lineitem(line_number: int, **overrides) -> dict:
        part_key = line_number % 2
        quantity = 8 + line_number % 5
        price = quantity * (1_000 if part_key else 10) + line_number % 3
        receipt_date = date(2024, 1, 14) + timedelta(line_number % 4)
        values = {
            "l_partkey": part_key,
            "l_quantity": quantity,
            "l_extendedprice": price,
            "l_receiptdate": receipt_date,
        }
        return base_line | values | {"l_linenumber": line_number} | overrides

    # The anomalies are synthetic test data. The first price would be normal for the other product.
    anomalies = {
        "unit_price": make_lineitem(100, l_extendedprice=8_000),
        "quantity": make_lineitem(102, l_quantity=1_000, l_extendedprice=10_000),
        "discount": make_lineitem(103, l_discount=5),
        "tax": make_lineitem(104, l_tax=-1),
        "transit_days": make_lineitem(105, l_receiptdate="2024-01-01"),
        "promised_days": make_lineitem(106, l_commitdate="2099-12-31"),
    }
    source = write_tables(
        tmp_path,
        {"raw_lineitem": [*map(make_lineitem, range(60)), *anomalies.values()]},
    )
    top_df = (
        line_anomaly_scores(spark, source)
        .where("anomaly_rank <= 6")
        .select("reason", "l_linenumber")
    )
    assert dict(collect_rows(top_df)) == {
        reason: row["l_linenumber"] for reason, row in anomalies.items()
    }
