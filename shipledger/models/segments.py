"""Segment suppliers with k-means on late rate, discount, return rate and lot size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    lit,
    stddev_pop,
    when,
)

from shipledger.functions.measures import is_late
from shipledger.functions.numbers import all_not_null, or_zero, ratio
from shipledger.scratch import stage_with_metrics
from shipledger.session import run_concurrently
from shipledger.sources.tables import SourceLike, read_table

FEATURES = ("late_rate", "average_discount", "return_rate", "average_quantity")

# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 6


def trading_profiles(lines: DataFrame, min_lines: int) -> DataFrame:
    """Compute ``FEATURES`` for suppliers with at least ``min_lines`` lines. Discounts outside [0, 1] are ignored."""
    valid_discount = when(col("l_discount").between(0, 1), col("l_discount"))
    return (
        lines.where(all_not_null("l_suppkey"))
        .groupBy(col("l_suppkey").alias("supplier_key"))
        .agg(
            F.count("*").alias("lines"),
            avg(is_late().cast("int")).alias("late_rate"),
            ratio(F.sum(valid_discount), F.count(valid_discount)).alias(
                "average_discount"
            ),
            ratio(count_if(col("l_returnflag") == "R"), F.count("*")).alias(
                "return_rate"
            ),
            ratio(F.sum("l_quantity"), F.count("l_quantity")).alias("average_quantity"),
        )
        .where(col("lines") >= min_lines)
        .drop("lines")
    )


def assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add a ``segment`` from k-means on the standardised features, numbered in order of smallest supplier key."""
    profiles, stats = stage_with_metrics(
        profiles,
        **{f"{name}_mean": avg(name) for name in FEATURES},
        **{
            f"{name}_deviation": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in FEATURES
        },
    )
    if not any(stats[f"{name}_deviation"] for name in FEATURES):
        return profiles.withColumn("segment", lit(0))

    z_scores = (
        ratio(col(name) - stats[f"{name}_mean"], lit(stats[f"{name}_deviation"]))
        for name in FEATURES
    )
    feature_array = array(*map(or_zero, z_scores))
    points = profiles.withColumn("features", array_to_vector(feature_array))
    # Cap k at the number of distinct points: MLlib fails if initialization finds fewer than k.
    num_clusters = profiles.select(feature_array).distinct().limit(num_segments).count()

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=num_segments, maxIter=100, tol=1e-3
        ).fit(points)

    models = run_concurrently(points.sparkSession, fit, range(_NUM_RESTARTS))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    sorted_clusters = (
        clustered.groupBy("prediction")
        .agg(F.min("supplier_key").alias("first"))
        .orderBy("first")
        .collect()
    )
    segment = (
        array_position(
            lit([row.prediction for row in sorted_clusters]), col("prediction")
        )
        - 1
    )
    return clustered.select(*profiles.columns, segment.cast("int").alias("segment"))


def supplier_segments(
    spark: SparkSession, source: SourceLike, *, count: int = 4, min_lines: int = 20
) -> DataFrame:
    """Cluster the suppliers into segments by lateness, discounts, returns and lot size."""
    return assign_segments(
        trading_profiles(read_table(spark, source, "lineitem"), min_lines), count
    )
