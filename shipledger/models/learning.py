"""Shared utilities for the predictive models: target encoding, model fitting and accuracy reports.

Only training samples are passed to these functions with a non-null label, so the labels of later
samples cannot leak into a model.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, rint

from shipledger.functions.numbers import all_not_null, or_zero, ratio
from shipledger.operators.joins import HotKeys, lookup
from shipledger.scratch import staged
from shipledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Pseudo-count of average samples added to each category, which shrinks rare categories towards the mean.
_SMOOTHING_WEIGHT = 5
# Fitted coefficients are rounded so that predictions do not depend on row order.
_DECIMAL_PLACES = 6


def quantize(value: Column) -> Column:
    """Round to a multiple of 1/1024 so that floating-point sums are order-independent."""
    return rint(value * 1024) / 1024


def with_target_encodings(
    samples: DataFrame, residual: Column, categorical_columns: Sequence[str]
) -> DataFrame:
    """Add a ``<column>_record`` target encoding per column: the category's smoothed leave-one-out mean ``residual``.

    Each column is encoded on the residual left by the previous ones. Unseen and null categories are encoded as 0.
    """
    encoded = samples.withColumn("_left", quantize(residual))
    for name in categorical_columns:
        training = encoded.where(all_not_null(name, "_left"))
        totals = staged(
            training.groupBy(name).agg(
                F.sum("_left").alias("_sum"), count("*").alias("_cases")
            )
        )
        leave_one_out_count = col("_cases") - col("_left").isNotNull().cast("int")
        encoding = or_zero(
            ratio(
                col("_sum") - or_zero("_left"), leave_one_out_count + _SMOOTHING_WEIGHT
            )
        )
        encoded = (
            lookup(encoded, totals, [name], "left", hot=HotKeys(samples, [name]))
            .withColumns(
                {f"{name}_record": encoding, "_left": quantize(col("_left") - encoding)}
            )
            .drop("_sum", "_cases")
        )
    return staged(encoded.drop("_left"))


def fit_linear_score(
    estimator: Estimator,
    samples: DataFrame,
    label: Column,
    features: Sequence[Column],
    weight: Column | float = 1.0,
) -> Column:
    """Fit a linear MLlib model on samples with a non-null ``label`` and return its score as a column expression."""
    inputs = [or_zero(feature.cast("double")) for feature in features]
    training = samples.select(
        label.cast("double"), array_to_vector(array(*inputs)), lit(weight)
    )
    model = estimator.fit(
        training.toDF("label", "features", "weight").where(all_not_null("label"))
    )
    coefficients = (round(float(coef), _DECIMAL_PLACES) for coef in model.coefficients)
    return sum(
        (coef * x for coef, x in zip(coefficients, inputs)),
        lit(round(model.intercept, _DECIMAL_PLACES)),
    )


def report_accuracy(
    warehouse: Warehouse,
    table: str,
    loss: Callable[[Column], Column],
    prediction_column: str,
    baseline: float,
) -> None:
    """Write the mean loss of the stored predictions and of a constant baseline to ``<table>_accuracy``, and log it."""
    error = avg(loss(col(prediction_column)))
    baseline_error = avg(loss(lit(baseline)))
    accuracy = warehouse.read(table).agg(
        count(loss(col(prediction_column))).alias("cases"),
        error.alias("error"),
        lit(float(baseline)).alias("baseline"),
        baseline_error.alias("baseline_error"),
        ratio(error, baseline_error).alias("error_ratio"),
    )
    warehouse.refresh(f"{table}_accuracy", accuracy)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Accuracy of %s: %s",
            table,
            warehouse.read(f"{table}_accuracy").first().asDict(),
        )
