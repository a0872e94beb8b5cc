"""Predict, as of the ship date, whether a shipment will arrive late.

A shipment is late when its transit time exceeds the days left until the commit date. A logistic regression
therefore combines those days with the historical transit times for its ship mode, season and supplier.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    month,
    when,
)

from shipledger.functions.measures import is_late
from shipledger.functions.numbers import all_not_null, or_zero
from shipledger.functions.text import encode_code_as_number
from shipledger.models.learning import (
    quantize,
    fit_linear_score,
    report_accuracy,
    with_target_encodings,
)
from shipledger.scratch import stage_with_metrics
from shipledger.sources.tables import SourceLike, read_table
from shipledger.sources.warehouse import Target, Warehouse

LATE_DELIVERY = "models.late_delivery"

_SHIPMENT_KEY_ALIASES = {
    "l_suppkey": "supplier_key",
    "l_orderkey": "order_key",
    "l_shipdate": "ship_date",
}
_CATEGORICAL_FEATURES = ("ship_mode", "season", "supplier_key")


def build_shipment_features(lines: DataFrame, cutoff: date) -> DataFrame:
    """Build one feature row per supplier, order and ship date.

    ``label`` and ``log_transit`` are populated only for shipments before ``cutoff``.
    """
    is_training = col("ship_date") < cutoff
    late_flag = F.max(is_late()).cast("int")
    transit_days = datediff(F.max("l_receiptdate"), "ship_date")
    has_valid_transit = is_training & late_flag.isNotNull() & (transit_days >= 0)
    return (
        lines.where(all_not_null(*_SHIPMENT_KEY_ALIASES))
        .withColumnsRenamed(_SHIPMENT_KEY_ALIASES)
        .groupBy(*_SHIPMENT_KEY_ALIASES.values())
        .agg(
            late_flag.alias("is_late"),
            when(is_training, late_flag).alias("label"),
            when(has_valid_transit, log1p(transit_days)).alias("log_transit"),
            datediff(F.min("l_commitdate"), "ship_date").alias("days_left"),
            F.max(encode_code_as_number("l_shipmode")).alias("ship_mode"),
            month("ship_date").alias("season"),
        )
    )


def _squared_error(probability: Column) -> Column:
    return (probability - col("is_late")) ** 2


def late_delivery_classifier(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Train on shipments before ``cutoff`` and predict the probability of late delivery for the rest.

    The mean squared error, compared with a baseline that always predicts the training set's late rate, is stored
    as ``models.late_delivery_accuracy``.
    """
    warehouse = Warehouse.of(spark, target)
    shipments, train_stats = stage_with_metrics(
        build_shipment_features(read_table(spark, source, "lineitem"), cutoff),
        late_share=coalesce(avg("label"), lit(0.5)),
        both_outcomes=F.min("label") < F.max("label"),
        usual_transit=or_zero(avg(quantize(col("log_transit")))),
    )
    probability = lit(train_stats["late_share"])
    if train_stats["both_outcomes"]:
        shipments = with_target_encodings(
            shipments,
            col("log_transit") - train_stats["usual_transit"],
            _CATEGORICAL_FEATURES,
        )
        days_left = col("days_left")
        features = [log1p(greatest(days_left, lit(0))), days_left <= 0]
        features += [col(f"{name}_record") for name in _CATEGORICAL_FEATURES]
        log_odds = fit_linear_score(
            LogisticRegression(regParam=1e-4, tol=1e-4),
            shipments,
            col("label"),
            features,
        )
        probability = when(days_left.isNull(), probability).otherwise(
            1 / (1 + exp(-log_odds))
        )

    predictions = shipments.where(col("ship_date") >= cutoff).withColumn(
        "late_probability", probability
    )
    warehouse.refresh(
        LATE_DELIVERY,
        predictions.select(
            *_SHIPMENT_KEY_ALIASES.values(), "is_late", "late_probability"
        ),
    )
    report_accuracy(
        warehouse,
        LATE_DELIVERY,
        _squared_error,
        "late_probability",
        train_stats["late_share"],
    )
    return warehouse.read(LATE_DELIVERY)
