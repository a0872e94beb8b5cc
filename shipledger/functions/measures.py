"""Revenue and delivery measures for a single line item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, greatest, lit


def net_revenue(
    price_col: str = "l_extendedprice", discount_col: str = "l_discount"
) -> Column:
    """Return the exact discounted price before tax, or null if either input is null."""
    return col(price_col) * (1 - col(discount_col))


def delay_days(
    receipt_col: str = "l_receiptdate",
    commit_col: str = "l_commitdate",
    *,
    clamp: bool = False,
) -> Column:
    """Return the number of calendar days from the commit date to the receipt date.

    The delay is negative for early deliveries and null if either date is missing. With ``clamp``, both
    cases become 0, so early deliveries cannot offset late ones in an average.
    """
    days = datediff(receipt_col, commit_col)
    return greatest(days, lit(0)) if clamp else days


def is_late(
    receipt_col: str = "l_receiptdate", commit_col: str = "l_commitdate"
) -> Column:
    """Return whether the line item was received after its commit date, or null if either date is missing."""
    return delay_days(receipt_col, commit_col) > 0


def late_flag(
    receipt_col: str = "l_receiptdate", commit_col: str = "l_commitdate"
) -> Column:
    """Return 1 if the line item is late, otherwise 0."""
    return is_late(receipt_col, commit_col).eqNullSafe(True).cast("int")


def on_time_flag(
    receipt_col: str = "l_receiptdate", commit_col: str = "l_commitdate"
) -> Column:
    """Return 1 if received by the commit date, otherwise 0. A line item missing a date is neither on time nor late."""
    return is_late(receipt_col, commit_col).eqNullSafe(False).cast("int")
