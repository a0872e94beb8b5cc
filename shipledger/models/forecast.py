"""Forecast each supplier nation's monthly net revenue.

A single nation's monthly revenue is too noisy to estimate seasonality, and one mistyped price can double it.
Seasonality and growth are therefore estimated from *volume*, the fact row count across all nations. The only
per-nation parameter is *yield*: the nation's revenue per unit of that volume. All three are medians over all past
months, weighted by row count, so months that contain only placeholder dates have negligible influence.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    log,
    map_from_arrays,
    percentile,
    when,
)

from shipledger.functions.dates import month_from_index, month_index
from shipledger.functions.numbers import all_not_null, or_zero, ratio
from shipledger.operators.joins import lookup
from shipledger.plans.silver import FactSource, read_facts
from shipledger.scratch import staged, stage_with_metrics

_MONTHS_PER_YEAR = 12


def _weighted_median(value: Column | str, weight: Column | str) -> Column:
    return percentile(value, 0.5, col(weight) if isinstance(weight, str) else weight)


def forecast_volume(history: DataFrame, months: Sequence[int]) -> dict[int, float]:
    """Forecast the volume for each of ``months`` from historical ``month`` and ``volume`` rows.

    Extrapolates the same calendar month of earlier years at the median year-over-year growth rate. Falls back to
    the weighted median of all months if that calendar month has no history.
    """
    month, volume = col("month"), col("volume")
    prior_year = history.select(
        (month + _MONTHS_PER_YEAR).alias("month"), volume.alias("earlier")
    )
    median_log_growth = _weighted_median(
        log(volume / col("earlier")), least(volume, "earlier")
    )
    growth = (
        history.join(prior_year, "month").agg(or_zero(median_log_growth)).first()[0]
    )

    def project_volume(target_month: int) -> Column:
        log_projection = when(
            (target_month - month) % _MONTHS_PER_YEAR == 0,
            log(volume) + growth * (target_month - month) / _MONTHS_PER_YEAR,
        )
        return or_zero(
            exp(
                coalesce(
                    _weighted_median(log_projection, volume),
                    _weighted_median(log(volume), volume),
                )
            )
        )

    return dict(zip(months, history.agg(*map(project_volume, months)).first()))


def forecast_revenue(facts: DataFrame, first_month: date, horizon: int) -> DataFrame:
    """Return forecast and actual revenue over ``horizon`` months for each nation with facts before ``first_month``."""
    start_month = first_month.year * _MONTHS_PER_YEAR + first_month.month - 1
    monthly = staged(
        facts.where(all_not_null("ship_date"))
        .groupBy("nation_key", month_index("ship_date").alias("month"))
        .agg(count("*").alias("facts"), or_zero(F.sum("net_revenue")).alias("revenue"))
    )
    nation_history = monthly.where(col("month") < start_month)
    volumes = nation_history.groupBy("month").agg(F.sum("facts").alias("volume"))
    volume_history, totals = stage_with_metrics(volumes, all=or_zero(F.sum("volume")))

    active_months = lookup(nation_history, volume_history, ["month"]).select(
        "nation_key", ratio("revenue", "volume").alias("yield"), "volume"
    )
    # Collapse all months in which a nation had no shipments into one row with a yield of 0.
    inactive_months = active_months.groupBy("nation_key").agg(
        lit(0.0), totals["all"] - F.sum("volume")
    )
    yields = (
        active_months.union(inactive_months)
        .groupBy("nation_key")
        .agg(_weighted_median("yield", "volume").alias("yield"))
    )

    volume_forecast = forecast_volume(
        volume_history, range(start_month, start_month + horizon)
    )
    volume_by_month = map_from_arrays(
        lit(list(volume_forecast)), lit(list(volume_forecast.values()))
    )
    return (
        yields.select("*", explode(volume_by_month).alias("month", "volume"))
        .join(monthly, ["nation_key", "month"], "left")
        .select(
            "nation_key",
            month_from_index("month").alias("forecast_month"),
            or_zero("revenue").alias("actual_revenue"),
            (col("yield") * col("volume")).alias("forecast_revenue"),
        )
    )


def nation_revenue_forecast(
    spark: SparkSession,
    source: FactSource,
    *,
    first_month: date = date(2024, 7, 1),
    horizon: int = 6,
) -> DataFrame:
    """Forecast each supplier nation's monthly net revenue and compare it with actuals."""
    return forecast_revenue(read_facts(spark, source), first_month, horizon)
