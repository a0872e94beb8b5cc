"""Solve a linear system stored as a DataFrame with one row per unknown."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shipledger.functions.numbers import or_zero
from shipledger.scratch import release, stage_with_metrics


class NotConvergedError(ArithmeticError):
    """Raised when an iterative solver fails to converge to its tolerance."""


def conjugate_gradient(
    system: DataFrame,
    key: str,
    off_diagonal_matvec: Callable[[DataFrame], DataFrame],
    *,
    tolerance: float,
    max_steps: int = 1_000,
) -> DataFrame:
    """Solve a symmetric positive definite system and add the result as a ``solution`` column.

    ``system`` has one row per ``key`` with the equation's ``diagonal`` entry and right-hand side ``target``. The rest
    of the matrix is never materialized: ``off_diagonal_matvec`` receives these rows with a ``value`` column and returns
    ``key`` and ``product``. Iteration stops when the maximum absolute residual is at most ``tolerance``.

    This uses the Chronopoulos and Gear (1989) variant, whose inner products can all be computed while an iteration is
    written. Each iteration is therefore one Spark action and returns only three scalars to the driver. At most two
    iterations are staged on disk at a time.
    """
    residual = col("residual")
    preconditioned = col("residual") / col("diagonal")
    zero = lit(0.0)
    state = system.withColumns(
        {"solution": zero, "residual": col("target"), "direction": zero, "image": zero}
    )
    step_size = 1.0
    previous_norm = None
    staged_states = []

    for _ in range(max_steps):
        products = off_diagonal_matvec(
            state.select(*system.columns, preconditioned.alias("value"))
        )
        state, metrics = stage_with_metrics(
            state.join(products, key, "left").withColumn(
                "product", residual + or_zero("product")
            ),
            norm=F.sum(residual * preconditioned),
            curvature=F.sum(col("product") * preconditioned),
            error=or_zero(F.max(F.abs(residual))),
        )
        release(*staged_states)
        staged_states = [state]
        if metrics["error"] <= tolerance:
            return state.select(*system.columns, "solution")

        beta = metrics["norm"] / previous_norm if previous_norm else 0.0
        step_size = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / step_size
        )
        previous_norm = metrics["norm"]
        direction = preconditioned + beta * col("direction")
        direction_matvec = col("product") + beta * col("image")
        state = state.select(
            *system.columns,
            (col("solution") + step_size * direction).alias("solution"),
            (residual - step_size * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("image"),
        )
    raise NotConvergedError(
        f"The system is not solved to within {tolerance} after {max_steps} steps."
    )
