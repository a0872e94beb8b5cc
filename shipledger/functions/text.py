"""Normalize inconsistently formatted codes and contact details."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
    xxhash64,
)


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_code(code: Column | str) -> Column:
    """Trim and uppercase a code, returning null if it is blank."""
    trimmed = trim(code)
    # Skip Spark's upper() for ASCII codes: it takes seconds to load its Unicode tables in each JVM.
    ascii_upper = translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return _null_if_empty(
        when(octet_length(trimmed) == length(trimmed), ascii_upper).otherwise(
            upper(trimmed)
        )
    )


def encode_code_as_number(code: Column | str) -> Column:
    """Hash the normalized code to a long, which unlike a string can be aggregated without sorting."""
    return when(trim(code) != "", xxhash64(normalize_code(code)))


def extract_phone_digits(phone: Column | str) -> Column:
    """Extract the ASCII digits from a phone number, returning null if there are none."""
    return _null_if_empty(regexp_replace(phone, "[^0-9]+", ""))


def normalize_address(address: Column | str) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim an address, returning null if it is blank."""
    lowercased = translate(address, string.ascii_uppercase, string.ascii_lowercase)
    return _null_if_empty(trim(regexp_replace(lowercased, " +", " ")))
