"""Estimate adjusted on-time rates using ridge regression with one effect per supplier, ship mode and ship month.

Line items are first aggregated into *cells*, one per supplier, mode and month. Ship mode and ship month
are the control variables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    struct,
)

from shipledger.functions.dates import month_start
from shipledger.functions.measures import on_time_flag
from shipledger.functions.numbers import all_not_null, or_zero, ratio
from shipledger.operators.joins import HotKeys, estimate_partition_count, lookup
from shipledger.operators.linear import conjugate_gradient
from shipledger.scratch import staged, stage_with_metrics
from shipledger.session import cached
from shipledger.sources.tables import SourceLike, read_table

_CONTROL_VARIABLES = ("mode", "month")
_TOLERANCE = 1e-9


def compute_adjusted_on_time_rates(lines: DataFrame, penalty: float) -> DataFrame:
    """Return each supplier's raw on-time rate and its adjusted rate (the overall rate plus the supplier effect).

    ``penalty`` acts as a pseudo-count of average lines, shrinking suppliers with few lines towards the overall rate.
    """
    cells, metrics = stage_with_metrics(
        lines.where(
            all_not_null("l_suppkey", "l_shipdate", "l_commitdate", "l_receiptdate")
        )
        .groupBy("l_suppkey", "l_shipmode", month_start("l_shipdate"))
        .agg(count("*"), F.sum(on_time_flag()))
        .toDF("supplier_key", *_CONTROL_VARIABLES, "lines", "on_time")
        .withColumns(
            {name: concat_ws(" ", lit(name), name) for name in _CONTROL_VARIABLES}
        ),
        rate=or_zero(ratio(F.sum("on_time"), F.sum("lines"))),
    )
    cells = cells.withColumn("surplus", col("on_time") - metrics["rate"] * col("lines"))

    effects = _solve_control_effects(cells, penalty)
    with_effects = cells
    for name in _CONTROL_VARIABLES:
        with_effects = lookup(
            with_effects,
            effects.toDF(name, f"{name}_effect"),
            [name],
            hot=HotKeys(cells, [name]),
        )
    residual_sum = F.sum(
        col("surplus") - col("lines") * (col("mode_effect") + col("month_effect"))
    )
    return with_effects.groupBy("supplier_key").agg(
        F.sum("lines").alias("line_items"),
        ratio(F.sum("on_time"), F.sum("lines")).alias("on_time_rate"),
        (metrics["rate"] + residual_sum / (F.sum("lines") + penalty)).alias(
            "adjusted_on_time_rate"
        ),
    )


def _solve_control_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve for the effect of each control level, even when inconsistent spellings make ship mode high-cardinality.

    Given the control effects, a supplier's effect depends only on its own cells. Substituting it out leaves the
    control effects as the only unknowns, so cells stay partitioned by supplier and no iteration shuffles
    per-supplier data.
    """
    hot_keys = dict(
        zip(
            _CONTROL_VARIABLES,
            HotKeys.together(cells, *([name] for name in _CONTROL_VARIABLES)),
        )
    )
    line_count = col("lines")
    window = Window.partitionBy("supplier_key")
    num_partitions = (
        estimate_partition_count(cells)
        or cells.sparkSession.sparkContext.defaultParallelism
    )
    weighted = cells.repartition(num_partitions, "supplier_key").withColumn(
        "weight", F.sum(line_count).over(window) + penalty
    )

    def estimate_supplier_effect(residual: Column) -> Column:
        return F.sum(residual).over(window) / col("weight")

    with cached(weighted.drop("on_time")) as cached_cells:

        def multiply_cross_terms(vector: DataFrame) -> DataFrame:
            joined = cached_cells
            values = vector.select("level", "value")
            for name in _CONTROL_VARIABLES:
                joined = lookup(
                    joined,
                    values.toDF(name, f"{name}_value"),
                    [name],
                    hot=hot_keys[name],
                )
            fitted = sum(col(f"{name}_value") for name in _CONTROL_VARIABLES)
            joined = joined.withColumn(
                "net", fitted - estimate_supplier_effect(line_count * fitted)
            )
            terms = (
                struct(col(var).alias("level"), col("net") - col(f"{var}_value"))
                for var in _CONTROL_VARIABLES
            )
            exploded = joined.select(
                line_count, inline(array(*terms)).alias("level", "others")
            )
            return exploded.groupBy("level").agg(
                F.sum(line_count * col("others")).alias("product")
            )

        system = (
            cached_cells.withColumn(
                "left",
                col("surplus") - line_count * estimate_supplier_effect(col("surplus")),
            )
            .withColumn("level", explode(array(*_CONTROL_VARIABLES)))
            .groupBy("level")
            .agg(
                (F.sum(line_count) + penalty).alias("diagonal"),
                F.sum("left").alias("target"),
            )
        )
        solution = conjugate_gradient(
            staged(system),
            "level",
            multiply_cross_terms,
            tolerance=_TOLERANCE * penalty,
        )
    return solution.select("level", "solution")


def supplier_adjusted_on_time(
    spark: SparkSession, source: SourceLike, *, penalty: float = 10.0
) -> DataFrame:
    """Compute supplier on-time rates adjusted for ship mode and ship month."""
    return compute_adjusted_on_time_rates(
        read_table(spark, source, "lineitem"), penalty
    )
