"""Date and time bucketing. Timestamps are truncated in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by 1."""
    return year(date_col) * 12 + month(date_col) - 1


def month_from_index(index_col: str) -> Column:
    """Convert a ``month_index`` value to the first day of that month."""
    return add_months(lit("2000-01-01").cast("date"), col(index_col) - 2000 * 12)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``bucket_seconds`` from the epoch."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(bucket_seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
