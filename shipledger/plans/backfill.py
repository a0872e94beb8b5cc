"""Backfill selected ship months in gold, leaving all other partitions unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last_day, lit

from shipledger.functions.dates import month_start, month_range
from shipledger.plans.gold import BY_SHIP_MONTH, GOLD, roll_up
from shipledger.plans.medallion import after_changes
from shipledger.plans.silver import line_facts
from shipledger.sources.tables import Feeds, SourceLike, Tables, read_feeds, read_tables
from shipledger.sources.warehouse import Target, Warehouse


def restate_months(
    warehouse: Warehouse,
    snapshot: Tables,
    feeds: Feeds,
    first_month: date,
    last_month: date,
) -> None:
    """Rebuild the gold partitions from ``first_month`` through ``last_month`` with the change feeds applied.

    Only lines shipped in these months are joined, and no other partitions are written. Bronze and silver are not
    updated, so the restated rows persist only until a refresh re-aggregates their orders.
    """
    months = month_range(first_month, last_month)
    if not months:
        raise ValueError(
            f"The first month {first_month:%Y-%m} is after the last month {last_month:%Y-%m}."
        )
    shipped_in_range = col("ship_date").between(months[0], last_day(lit(months[-1])))
    facts = line_facts(
        after_changes(snapshot, feeds), only=shipped_in_range, skew_like=snapshot
    )
    warehouse.restate(
        GOLD, roll_up(facts), BY_SHIP_MONTH, {month.isoformat() for month in months}
    )


def gold_month_backfill(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    first_month: date = date(2024, 10, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Backfill selected ship months in gold from the corrected sources and return totals by month and region."""
    warehouse = Warehouse.of(spark, target)
    snapshot = read_tables(spark, source)
    if not warehouse.exists(GOLD):
        warehouse.refresh(GOLD, roll_up(line_facts(snapshot)), layout=BY_SHIP_MONTH)
    restate_months(
        warehouse, snapshot, read_feeds(spark, source), first_month, last_month
    )

    in_range = col("ship_month").between(first_month.replace(day=1), last_month)
    return (
        warehouse.read(GOLD)
        .withColumn("ship_month", month_start("ship_date"))
        .groupBy("ship_month", "region_key")
        .agg(
            in_range.eqNullSafe(True).alias("restated"),
            count("*").alias("gold_rows"),
            *(
                F.sum(name).alias(name)
                for name in ("total_line_items", "net_revenue", "late_shipments")
            ),
        )
    )
