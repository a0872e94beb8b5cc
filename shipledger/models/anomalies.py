"""Rank order lines by their deviation from the baseline for their supplier and product.

Scores are robust z-scores, centered on the median and scaled by a standard deviation estimated from the
interquartile range, so outliers cannot mask themselves by inflating the scale. The fewer lines a supplier
or product has, the more its quartiles are shrunk toward the global quartiles.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    lit,
    percentile_approx,
    rint,
    struct,
    when,
)

from shipledger.functions.numbers import all_not_null, or_zero, ratio
from shipledger.operators.frames import limit_sketch_partitions
from shipledger.operators.joins import HotKeys, lookup
from shipledger.operators.keys import count_by_key
from shipledger.operators.ordered import with_running_aggregates, running_sum
from shipledger.scratch import staged
from shipledger.sources.tables import SourceLike, read_table

_LINE_KEY_COLUMNS = ("l_orderkey", "l_linenumber", "l_suppkey", "l_partkey")
# The sample size at which a supplier's or product's quartiles get the same weight as the global quartiles.
_EVEN_PEERS = 3
_QUARTILE_ACCURACY = 200
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


class AnomalyFeature(NamedTuple):
    """A feature of an order line, scored against the lines with the same ``peers`` grouping key."""

    value: Column
    peers: str
    # Lower bound on the standard deviation, for peer groups whose values are nearly constant.
    min_spread: float


def build_line_features() -> dict[str, AnomalyFeature]:
    """Return the features to score, keyed by name.

    Amounts and durations are compared as ratios using asinh, a log-like scale that handles zero and negative values.
    """
    return {
        "unit_price": AnomalyFeature(
            asinh(100 * ratio("l_extendedprice", "l_quantity")), "l_partkey", 0.1
        ),
        "quantity": AnomalyFeature(asinh(100 * col("l_quantity")), "l_suppkey", 0.5),
        "discount": AnomalyFeature(col("l_discount").cast("double"), "l_suppkey", 0.02),
        "tax": AnomalyFeature(col("l_tax").cast("double"), "l_suppkey", 0.02),
        "transit_days": AnomalyFeature(
            asinh(datediff("l_receiptdate", "l_shipdate")), "l_suppkey", 0.5
        ),
        "promised_days": AnomalyFeature(
            asinh(datediff("l_commitdate", "l_shipdate") / 7), "l_suppkey", 0.5
        ),
    }


def _norm(name: str) -> Column:
    """Aggregate a column's non-null count and approximate quartiles into a ``<name>_norm`` struct."""
    quartiles = percentile_approx(name, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    return struct(count(name).alias("values"), quartiles.alias("quartiles")).alias(
        f"{name}_norm"
    )


def compute_deviation_scores(
    lines: DataFrame, features: Mapping[str, AnomalyFeature]
) -> DataFrame:
    """Return each line's keys and a signed ``<feature>_score`` per feature, which is null where the value is null."""
    feature_values = lines.select(
        *_LINE_KEY_COLUMNS,
        *(feature.value.alias(name) for name, feature in features.items()),
    )
    global_stats = (
        limit_sketch_partitions(feature_values).agg(*map(_norm, features)).first()
    )

    with_stats = feature_values
    for group_key in sorted({feature.peers for feature in features.values()}):
        feature_names = [
            name for name, feature in features.items() if feature.peers == group_key
        ]
        group_stats = staged(
            feature_values.where(all_not_null(group_key))
            .groupBy(group_key)
            .agg(*map(_norm, feature_names))
        )
        with_stats = lookup(
            with_stats,
            group_stats,
            [group_key],
            "left",
            hot=HotKeys(feature_values, [group_key]),
        )

    def robust_z_score(name: str, feature: AnomalyFeature) -> Column:
        stats = col(f"{name}_norm")
        global_quartiles = global_stats[f"{name}_norm"].quartiles or [0.0] * 3
        group_weight = stats["values"] ** 2 / (stats["values"] ** 2 + _EVEN_PEERS**2)
        quartiles = [
            prior + or_zero(group_weight * (stats["quartiles"][index] - prior))
            for index, prior in enumerate(global_quartiles)
        ]
        scale = greatest(
            (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(feature.min_spread)
        )
        return (rint(100 * (col(name) - quartiles[1]) / scale) / 100).alias(
            f"{name}_score"
        )

    return with_stats.select(
        *_LINE_KEY_COLUMNS,
        *(robust_z_score(name, feature) for name, feature in features.items()),
    )


def rank_anomalies(lines: DataFrame) -> DataFrame:
    """Rank lines by ``anomaly_score``, their largest absolute feature score, and report that feature as ``reason``.

    Ties share a rank. Ranks are computed from a histogram of the scores to avoid a global sort of the lines.
    """
    features = build_line_features()
    abs_scores = {name: F.abs(f"{name}_score") for name in features}
    scored = staged(
        compute_deviation_scores(lines, features).withColumn(
            "anomaly_score", or_zero(greatest(*abs_scores.values()))
        )
    )

    histogram = count_by_key(scored, ["anomaly_score"])
    cumulative_counts = with_running_aggregates(
        histogram, [], [desc("anomaly_score")], {"at_least": running_sum("rows")}
    )
    ranks = staged(
        cumulative_counts.select(
            "anomaly_score", (col("at_least") - col("rows") + 1).alias("anomaly_rank")
        )
    )
    reason = coalesce(
        *(
            when(abs_score == col("anomaly_score"), name)
            for name, abs_score in abs_scores.items()
        )
    )
    return lookup(scored, ranks, ["anomaly_score"]).select(
        *_LINE_KEY_COLUMNS,
        "anomaly_rank",
        "anomaly_score",
        reason.alias("reason"),
        *(f"{name}_score" for name in features),
    )


def line_anomaly_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Rank all order lines by how anomalous their price, quantity, rates and dates are."""
    return rank_anomalies(read_table(spark, source, "lineitem"))
