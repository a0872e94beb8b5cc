"""Parse delimited text into typed columns and record a rejection reason for each malformed line.

Spark's CSV reader is too lenient for this: it accepts exponents, signs and partial dates, and it
cannot report which column failed to parse. This module uses only built-in expressions and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    nullif,
    size,
    struct,
    trim,
    when,
)

ACCEPTED = "accepted"
WRONG_FIELD_COUNT = "field_count"

# Required text format for each SQL type. Year 0000 is not a valid calendar year.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_field(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to ``sql_type``, returning null if it is malformed or overflows.

    Decimals round half away from zero.
    """
    if sql_type == "string":
        return text
    is_well_formed = text.rlike(rf"\A{_TYPE_PATTERNS[sql_type.partition('(')[0]]}\z")
    return when(is_well_formed, text.try_cast(sql_type))


def parse_lines(
    records: DataFrame,
    text_column: str,
    columns: Mapping[str, str],
    separator: str = "|",
) -> DataFrame:
    """Add the typed ``columns`` and an ``outcome`` to every record.

    Quoting is not supported, surrounding spaces are trimmed and empty fields become null. The outcome is, in order
    of precedence, ``field_count`` for a wrong number of fields, the first column that fails to parse, or ``accepted``.
    """
    raw_cols = {name: f"_text_{name}" for name in columns}
    split = records.withColumn("_fields", F.split(text_column, re.escape(separator)))
    trimmed = split.withColumns(
        {
            raw_col: nullif(trim(get("_fields", i)), lit(""))
            for i, raw_col in enumerate(raw_cols.values())
        }
    )
    typed = trimmed.withColumns(
        {
            name: parse_field(col(raw_cols[name]), dtype)
            for name, dtype in columns.items()
        }
    )

    outcome = when(~size("_fields").eqNullSafe(len(columns)), WRONG_FIELD_COUNT)
    for name, raw_col in raw_cols.items():
        outcome = outcome.when(col(raw_col).isNotNull() & col(name).isNull(), name)
    parsed = struct(*columns, outcome.otherwise(ACCEPTED).alias("outcome"))
    # The generator blocks predicate pushdown. Without it, a filter on the outcome would re-parse each line
    # for every field it references.
    return typed.select(*records.columns, inline(array(parsed)))
