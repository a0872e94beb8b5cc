"""Row-level validation and deduplication of order lines. Rejected rows are quarantined, never dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    least,
    lit,
    struct,
    when,
)

from shipledger.functions.numbers import all_not_null, or_zero
from shipledger.operators.frames import summarize
from shipledger.operators.joins import lookup
from shipledger.operators.keys import deduplicate_by_key
from shipledger.scratch import staged_briefly
from shipledger.session import run_concurrently
from shipledger.sources.schemas import FEED_KEYS, LINEITEM
from shipledger.sources.tables import SourceLike, read_tables_concurrently, read_table
from shipledger.sources.warehouse import Target, Warehouse

VALIDATED_LINES = "quality.validated_lines"
RULE_COUNTS = "quality.line_rule_counts"
RULE_VIOLATIONS = "quarantine.rule_violations"
DEDUPLICATED_LINES = "quality.unique_lines"
NULL_KEY_LINES = "quarantine.unkeyed_lines"

_CHECKED_COLUMNS = (
    "l_orderkey",
    "l_quantity",
    "l_extendedprice",
    "l_discount",
    "l_tax",
    "l_shipdate",
    "l_receiptdate",
)


def line_rules() -> dict[str, Column]:
    """Return the validation rules for an order line. A rule evaluates to null (unknown) if an input is null."""
    return {
        "quantity_positive": col("l_quantity") > 0,
        "price_positive": col("l_extendedprice") > 0,
        "discount_fraction": col("l_discount").between(0, 1),
        "tax_fraction": col("l_tax").between(0, 1),
        "receipt_not_before_ship": col("l_receiptdate") >= col("l_shipdate"),
        "ship_not_before_order": col("l_shipdate") >= col("order_date"),
    }


def get_earliest_order_dates(orders: DataFrame) -> DataFrame:
    """Return the earliest ``order_date`` for each ``l_orderkey``. One row per key prevents join fan-out."""
    return orders.groupBy(col("o_orderkey").alias("l_orderkey")).agg(
        F.min("o_orderdate").alias("order_date")
    )


def failed_rules(rule_names: Sequence[str]) -> Column:
    """Return an array with the names of the rule columns that are false."""
    return array_compact(array(*(when(~col(name), name) for name in rule_names)))


def count_outcome_combinations(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Count ``lines`` by combination of rule outcomes. Only the columns that the rules read are shuffled.

    Lines shipped before their order date are also grouped by ``l_orderkey`` and ``order_date``.
    """
    rules = line_rules()
    order_columns = ("l_orderkey", "order_date")
    checked = lookup(
        lines.select(*_CHECKED_COLUMNS),
        get_earliest_order_dates(orders),
        ["l_orderkey"],
        "left",
    ).withColumns(rules)
    violation_keys = (
        when(~col("ship_not_before_order"), col(name)).alias(name)
        for name in order_columns
    )
    return checked.groupBy(*rules, *violation_keys).agg(count("*").alias("lines"))


def count_outcomes_by_rule(outcomes: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Return one row per rule with its passed, failed and unknown line counts."""

    def count_lines_where(condition: Column) -> Column:
        return or_zero(F.sum(when(condition, col("lines"))))

    counts = (
        struct(
            lit(name).alias("rule_name"),
            count_lines_where(col(name)).alias("passed_rows"),
            count_lines_where(~col(name)).alias("failed_rows"),
            count_lines_where(col(name).isNull()).alias("unknown_rows"),
        )
        for name in rule_names
    )
    return summarize(outcomes, counts)


def _refresh_all(warehouse: Warehouse, datasets: Mapping[str, DataFrame]) -> None:
    run_concurrently(
        warehouse.spark, lambda name: warehouse.refresh(name, datasets[name]), datasets
    )


def line_rule_checks(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Validate the amounts and dates of every order line, and count the outcomes per rule.

    Each failing line is quarantined once, with all of its failed rules. The rest are stored as validated.
    Full-width lines are joined only to orders with a ship-before-order violation, which avoids a shuffle
    as long as those orders are small enough to broadcast.
    """
    warehouse = Warehouse.of(spark, target)
    rules = line_rules()
    lines, orders = read_tables_concurrently(spark, source, ["lineitem", "orders"])
    is_invalid = least(*rules).eqNullSafe(False)
    with staged_briefly(count_outcome_combinations(lines, orders)) as outcomes:
        violating_orders = (
            outcomes.select("l_orderkey", "order_date").dropna().distinct()
        )
        checked = lookup(
            lines.select(*LINEITEM), violating_orders, ["l_orderkey"], "left"
        ).withColumns(rules)
        _refresh_all(
            warehouse,
            {
                VALIDATED_LINES: checked.where(~is_invalid).select(*LINEITEM),
                RULE_VIOLATIONS: checked.where(is_invalid).select(
                    *LINEITEM, failed_rules(rules).alias("failed_rules")
                ),
                RULE_COUNTS: count_outcomes_by_rule(outcomes, rules),
            },
        )
    return warehouse.read(RULE_COUNTS)


def lineitem_deduplicate(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Deduplicate order lines by order key and line number, keeping the row with the latest receipt date.

    Lines with a null in either key column cannot be deduplicated and are quarantined.
    """
    warehouse = Warehouse.of(spark, target)
    keys = FEED_KEYS["lineitem"]
    lines = read_table(spark, source, "lineitem").select(*LINEITEM)
    has_key = all_not_null(*keys)
    deduplicated = deduplicate_by_key(
        lines.where(has_key), keys, prefer=["l_receiptdate"]
    )
    _refresh_all(
        warehouse,
        {DEDUPLICATED_LINES: deduplicated, NULL_KEY_LINES: lines.where(~has_key)},
    )
    return warehouse.read(DEDUPLICATED_LINES)
