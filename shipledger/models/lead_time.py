"""Predict each supplier's lead time in days for an order, as of the order date.

The regression is fitted on a log scale with Huber sample weights. This uses every labeled sample, limits the influence
of placeholder dates, and keeps predictions close to the median, which minimizes absolute error.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    month,
    percentile,
    when,
    xxhash64,
)

from shipledger.functions.numbers import all_not_null, or_zero
from shipledger.functions.text import encode_code_as_number
from shipledger.models.learning import (
    quantize,
    fit_linear_score,
    report_accuracy,
    with_target_encodings,
)
from shipledger.operators.joins import (
    estimate_partition_count,
    repartition_for_aggregation,
    lookup,
)
from shipledger.operators.keys import count_by_key
from shipledger.scratch import stage_with_metrics
from shipledger.sources.tables import SourceLike, read_tables_concurrently
from shipledger.sources.warehouse import Target, Warehouse

LEAD_TIME = "models.lead_time"

_CATEGORICAL_FEATURES = ("ship_modes", "priority", "season", "supplier_key")
# Both on a log scale: the residual at which a sample's influence is capped, and the deviation from the mean lead time
# at which the committed lead time feature is halved. Deviations of decades, from placeholder dates, shrink to near zero.
_HUBER_DELTA = 0.5
_COMMIT_OUTLIER_THRESHOLD = 2.5


def deliveries(lineitems: DataFrame, orders: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per supplier and dated order. The ``log_days`` label is only set for orders before ``cutoff``."""
    num_partitions = estimate_partition_count(lineitems)
    deduplicated_orders = (
        repartition_for_aggregation(
            orders.where(all_not_null("o_orderkey", "o_orderdate")),
            ["o_orderkey"],
            num_partitions,
        )
        .groupBy(col("o_orderkey").alias("l_orderkey"))
        .agg(
            F.min("o_orderdate").alias("order_date"),
            F.max(encode_code_as_number("o_orderpriority")).alias("priority"),
        )
    )
    valid_lineitems = lineitems.where(all_not_null("l_orderkey", "l_suppkey")).select(
        "l_orderkey",
        "l_suppkey",
        "l_commitdate",
        "l_receiptdate",
        encode_code_as_number("l_shipmode").alias("mode"),
    )
    receipt_days, commit_days = (
        datediff(F.max(col_name), "order_date")
        for col_name in ("l_receiptdate", "l_commitdate")
    )
    actual_days = when(
        (count("l_receiptdate") == count("*")) & (receipt_days >= 0), receipt_days
    )
    return (
        lookup(
            valid_lineitems,
            deduplicated_orders,
            ["l_orderkey"],
            partitions=num_partitions,
        )
        .withColumnsRenamed({"l_suppkey": "supplier_key", "l_orderkey": "order_key"})
        .groupBy("supplier_key", "order_key", "order_date", "priority")
        .agg(
            actual_days.alias("actual_days"),
            when(col("order_date") < cutoff, log1p(actual_days)).alias("log_days"),
            when(commit_days >= 0, log1p(commit_days)).alias("log_promised"),
            log(count("*")).alias("log_lines"),
            xxhash64(F.min("mode"), F.max("mode")).alias("ship_modes"),
            month("order_date").alias("season"),
        )
    )


def _absolute_error(days: Column) -> Column:
    return F.abs(days - col("actual_days"))


def lead_time_regression(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    cutoff: date = date(2024, 7, 1),
) -> DataFrame:
    """Train on orders placed before ``cutoff`` and predict supplier lead times for orders placed on or after it.

    The mean absolute errors of the model and a training-median baseline are written to ``models.lead_time_accuracy``.
    """
    warehouse = Warehouse.of(spark, target)
    is_training = col("order_date") < cutoff
    samples, label_stats = stage_with_metrics(
        deliveries(
            *read_tables_concurrently(spark, source, ["lineitem", "orders"]), cutoff
        ),
        usual=or_zero(avg(quantize(col("log_days")))),
        varies=F.min("log_days") < F.max("log_days"),
    )
    histogram = count_by_key(samples.where(is_training), ["actual_days"])
    median_days = histogram.agg(
        or_zero(percentile("actual_days", 0.5, col("rows")))
    ).first()[0]

    log_prediction = lit(label_stats["usual"])
    if label_stats["varies"]:
        samples = with_target_encodings(
            samples, col("log_days") - label_stats["usual"], _CATEGORICAL_FEATURES
        )
        commit_deviation = col("log_promised") - label_stats["usual"]
        features = [
            commit_deviation
            / (1 + (commit_deviation / _COMMIT_OUTLIER_THRESHOLD) ** 4),
            commit_deviation.isNull(),
            col("log_lines"),
        ]
        features += [col(f"{col_name}_record") for col_name in _CATEGORICAL_FEATURES]
        regression = LinearRegression(
            regParam=1e-4, solver="normal", weightCol="weight"
        )
        abs_residual = F.abs(
            col("log_days")
            - fit_linear_score(regression, samples, col("log_days"), features)
        )
        huber_weight = _HUBER_DELTA / greatest(abs_residual, lit(_HUBER_DELTA))
        log_prediction = fit_linear_score(
            regression, samples, col("log_days"), features, huber_weight
        )

    predicted_days = greatest(expm1(log_prediction), lit(0))
    predictions = samples.where(~is_training).withColumn(
        "predicted_days", predicted_days
    )
    warehouse.refresh(
        LEAD_TIME,
        predictions.select(
            "supplier_key", "order_key", "actual_days", "predicted_days"
        ),
    )
    report_accuracy(
        warehouse, LEAD_TIME, _absolute_error, "predicted_days", median_days
    )
    return warehouse.read(LEAD_TIME)
