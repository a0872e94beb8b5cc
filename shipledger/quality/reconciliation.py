"""Reconcile totals across datasets and classify the discrepancies."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, struct, when

from shipledger.functions.dates import month_start
from shipledger.functions.measures import net_revenue
from shipledger.functions.numbers import or_zero, ratio
from shipledger.operators.frames import union_by_name
from shipledger.operators.joins import HotKeys, lookup, stage_for_broadcast
from shipledger.operators.keys import count_by_key
from shipledger.plans.conformed import conform_tables
from shipledger.plans.gold import GOLD, GOLD_KEYS, roll_up
from shipledger.plans.silver import line_facts, with_geography
from shipledger.profiling.preview import build_preview_facts
from shipledger.sources.tables import (
    SourceLike,
    Tables,
    read_tables_concurrently,
    read_tables,
)
from shipledger.sources.warehouse import Warehouse


def reconcile_source_to_gold(tables: Tables, gold: DataFrame) -> DataFrame:
    """Reconcile line counts and gross revenue between source and gold for each ship month.

    The source, dropped (unmatched) and extra (join fan-out) totals come from counting each line's join
    matches, while the gold totals come from ``gold`` itself. As a result, source - dropped + extra
    equals gold only if gold is up to date.
    """
    lines, orders, suppliers, nations, regions = conform_tables(tables)
    supplier_matches = count_by_key(
        with_geography(suppliers, nations, regions), ["supplier_key"], "paths"
    )
    joined = lookup(
        lines, count_by_key(orders, ["order_key"], "orders"), ["order_key"], "left"
    )
    joined = lookup(
        joined,
        stage_for_broadcast(supplier_matches),
        ["supplier_key"],
        "left",
        hot=HotKeys(lines, ["supplier_key"]),
    )

    month = month_start("ship_date").alias("ship_month")
    source_agg = joined.groupBy(
        month, or_zero(col("orders") * col("paths")).alias("facts")
    ).agg(count("*").alias("lines"), F.sum("extended_price").alias("gross"))
    gold_agg = gold.groupBy(month).agg(
        F.sum("total_line_items").alias("lines"), F.sum("gross_revenue").alias("gross")
    )

    fanout = col("facts")
    weights = {
        "source": when(fanout.isNotNull(), 1),
        "dropped": when(fanout == 0, 1),
        "extra": when(fanout > 1, fanout - 1),
        "gold": when(fanout.isNull(), 1),
    }
    totals = [
        or_zero(F.sum(col(measure) * weight)).cast(dtype).alias(f"{category}_{measure}")
        for measure, dtype in (("lines", "bigint"), ("gross", "decimal(38,2)"))
        for category, weight in weights.items()
    ]
    return union_by_name([source_agg, gold_agg]).groupBy("ship_month").agg(*totals)


def find_rollup_differences(
    gold_facts: DataFrame, preview_facts: DataFrame
) -> DataFrame:
    """Return the groups whose line count or delay differs between the gold and preview rollups.

    Both inputs are aggregated in one shuffle. Mean delays are cross-multiplied to avoid floating-point error.
    """
    sides = {"gold": gold_facts, "preview": preview_facts}
    facts = union_by_name(
        df.select(*GOLD_KEYS, "ship_delay_days", lit(side).alias("side"))
        for side, df in sides.items()
    )

    def build_measures(side: str) -> Column:
        delay = when(col("side") == side, col("ship_delay_days"))
        return struct(
            nullif(count_if(col("side") == side), lit(0)).alias("line_items"),
            ratio(F.sum(delay), count(delay)).alias("average_delay"),
            F.max(delay).alias("maximum_delay"),
            F.sum(delay).cast("decimal(19,0)").alias("days"),
            count(delay).alias("dated"),
        ).alias(side)

    gold, preview = col("gold"), col("preview")
    same_mean = gold.days * preview.dated == preview.days * gold.dated
    same_delay = (same_mean & (gold.maximum_delay == preview.maximum_delay)).eqNullSafe(
        True
    )
    difference = (
        when(gold.line_items.isNull(), "preview_only")
        .when(~gold.line_items.eqNullSafe(preview.line_items), "line_count")
        .when(~same_delay, "delay")
    )
    output_measures = ("line_items", "average_delay", "maximum_delay")
    aggregated = facts.groupBy(*GOLD_KEYS).agg(*map(build_measures, sides))
    return aggregated.select(
        *GOLD_KEYS,
        difference.alias("difference"),
        *(
            col(side)[measure].alias(f"{side}_{measure}")
            for measure in output_measures
            for side in sides
        ),
    ).dropna(subset="difference")


def find_unreconciled_orders(
    orders: DataFrame, lines: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return order totals flagged as ``no_lines``, ``incomplete`` or a ``mismatch`` exceeding ``tolerance``."""
    billed_amount = net_revenue() * (1 + col("l_tax"))
    line_totals = lines.groupBy(col("l_orderkey").alias("o_orderkey")).agg(
        count("*").alias("line_count"),
        count(billed_amount).alias("priced_lines"),
        F.sum(billed_amount).cast("decimal(38,6)").alias("line_total"),
    )
    totals = orders.select("o_orderkey", "o_totalprice").where(
        col("o_orderkey").isNotNull()
    )
    joined = lookup(
        totals.distinct(),
        line_totals,
        ["o_orderkey"],
        "left",
        hot=HotKeys(totals, ["o_orderkey"]),
    )

    difference = (col("o_totalprice") - col("line_total")).cast("decimal(38,6)")
    issue = (
        when(col("line_count").isNull(), "no_lines")
        .when(
            col("o_totalprice").isNull() | (col("priced_lines") < col("line_count")),
            "incomplete",
        )
        .when(F.abs(difference) > lit(tolerance), "mismatch")
    )
    return joined.select(
        *totals.columns,
        issue.alias("issue"),
        or_zero("line_count").alias("line_count"),
        "line_total",
        difference.alias("difference"),
    ).dropna(subset="issue")


def revenue_reconciliation(
    spark: SparkSession, source: SourceLike, target: str | Warehouse | None = None
) -> DataFrame:
    """Reconcile source to gold by month, accounting for lines that the joins drop or duplicate.

    If ``target`` contains a gold table, it is checked and stale months fail to reconcile. Otherwise gold is computed.
    """
    tables = read_tables(spark, source)
    warehouse = target and Warehouse.of(spark, target)
    gold_exists = warehouse and warehouse.exists(GOLD)
    return reconcile_source_to_gold(
        tables, warehouse.read(GOLD) if gold_exists else roll_up(line_facts(tables))
    )


def gold_preview_diff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find and classify the differences between the exploration preview and gold."""
    tables = read_tables(spark, source)
    preview_facts = build_preview_facts(
        tables.lineitem, tables.supplier, tables.nation, tables.region
    )
    return find_rollup_differences(line_facts(tables), preview_facts)


def order_total_reconciliation(
    spark: SparkSession, source: SourceLike, *, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Find orders whose billed total does not match the sum of their lines after discount and tax."""
    return find_unreconciled_orders(
        *read_tables_concurrently(spark, source, ["orders", "lineitem"]), tolerance
    )
