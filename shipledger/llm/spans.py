"""Column expressions for text spans: structs with a zero-based ``start`` and an exclusive ``end``.

All expressions are subquadratic in the number of spans, and none requires a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark otherwise re-evaluates each reference inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches, each with its ``value`` and its span in code points."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    matched_values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matched_values,
        lambda values: when(size(values) > 0, add_offsets(values)).otherwise(array()),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start offset."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        return zip_with(
            F.filter(
                starts,
                lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
            ),
            F.filter(
                ends,
                lambda end, index: coalesce(end < get(starts, index + 1), lit(True)),
            ),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(bounds, merge_sorted_bounds)


def total_span_length(spans: Column | str) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def listed(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries. The spans must have a ``kind`` field."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes, doubling the stride each pass (Hillis and Steele, 1986)."""

    def add_shifted_totals(totals: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values)))), values, add_shifted_totals
        )

    return let(numbers, scan)
