"""Counting, division and numeric casts that behave the same with ANSI mode on or off."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_xor,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    raise_error,
    shiftright,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DecimalType

_MAX_PRECISION = 38
_MEAN_EXTRA_SCALE = 4
_EXACT_MEAN_PRECISION = 12


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def weighted_count_if(condition: Column, weight: Column | int = 1) -> Column:
    """Sum ``weight`` over the rows that satisfy ``condition``.

    Unlike ``count_if``, this returns null on empty input, which distinguishes "no rows checked" from
    "no violations".
    """
    return F.sum(condition.eqNullSafe(True).cast("bigint") * weight)


def exact_mean(value: Column, data_type: DataType) -> Column:
    """Average a column of ``data_type``, rounding decimals half away from zero at the input scale plus four.

    Spark averages low-precision decimals as doubles, which can round ties incorrectly. Widening
    the input forces decimal arithmetic, and the result is cast to the type that ``avg`` would return.
    """
    if (
        not isinstance(data_type, DecimalType)
        or data_type.precision >= _EXACT_MEAN_PRECISION
    ):
        return avg(value)
    mean = avg(value.cast(DecimalType(_EXACT_MEAN_PRECISION, data_type.scale)))
    return mean.cast(
        DecimalType(
            data_type.precision + _MEAN_EXTRA_SCALE, data_type.scale + _MEAN_EXTRA_SCALE
        )
    )


def exact_difference(
    minuend: Column | str, subtrahend: Column | str, scale: int
) -> Column:
    """Subtract two decimal sums exactly. At precision 38, Spark would drop one digit of scale for the carry."""
    operand_type = DecimalType(_MAX_PRECISION - 1, scale)
    return as_column(minuend).cast(operand_type) - as_column(subtrahend).cast(
        operand_type
    )


def strict_cast(column: str, sql_type: str) -> Column:
    """Cast a column, failing the job with an error that names the column if a value cannot be cast."""
    value = col(column)
    error_message = concat(
        lit(f"{column} does not fit {sql_type}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(sql_type), when(value.isNotNull(), raise_error(error_message))
    )


def power_of_two_floor(value: Column | str) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return call_function("shiftleft", lit(1).cast("bigint"), length(F.bin(value)) - 1)


def set_digest(value: Column) -> Column:
    """Aggregate distinct values into an order-independent 128-bit digest, ignoring nulls."""
    hashes = (
        bit_xor(when(value.isNotNull(), xxhash64(lit(salt), value)))
        for salt in range(2)
    )
    return concat_ws(" ", *map(F.hex, hashes))


def bitmap_word_index(key: Column | str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the bit for an integer key."""
    return shiftright(as_column(key).cast("bigint"), 6)


def bitmap_bit_mask(key: Column | str) -> Column:
    """Return a 64-bit mask with only the key's bit set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), as_column(key).bitwiseAND(63).cast("int")
    )
