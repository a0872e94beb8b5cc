"""The gold layer: revenue and delivery measures per supplier, order and ship date, partitioned by ship month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from shipledger.functions.numbers import exact_mean
from shipledger.operators.changes import compare_by_month
from shipledger.operators.joins import HotKeys, estimate_partition_count
from shipledger.plans.bronze import ensure_bronze
from shipledger.plans.silver import (
    SILVER,
    STORED_FACTS,
    FactSource,
    ensure_silver,
    read_facts,
)
from shipledger.sources.tables import SourceLike
from shipledger.sources.versions import PartitionLayout
from shipledger.sources.warehouse import Watermarks, Target, Warehouse

GOLD = "gold.supplier_rollup"
GOLD_KEYS = ("supplier_key", "order_key", "ship_date", "nation_key", "region_key")
BY_SHIP_MONTH = PartitionLayout("ship_month", "trunc({}, 'month')", "ship_date")
_DATE_SORT_KEYS = ("ship_date", "order_key", "supplier_key")


def gold_measures(facts: DataFrame, only: Column | None = None) -> dict[str, Column]:
    """Build the aggregate expressions for a gold group, optionally restricted to facts matching ``only``.

    ``order_key`` is a grouping key, so ``total_orders`` needs no distinct count. It is not additive
    across rows; ``reports.geography`` counts orders at a coarser grain.
    """

    def filtered_col(name: str) -> Column:
        return col(name) if only is None else when(only, col(name))

    return {
        "total_line_items": count("*") if only is None else count_if(only),
        "total_orders": col("order_key").isNotNull().cast("bigint"),
        "total_quantity": F.sum(filtered_col("quantity")),
        "gross_revenue": F.sum(filtered_col("gross_revenue")),
        "net_revenue": F.sum(filtered_col("net_revenue")),
        "average_discount": exact_mean(
            filtered_col("discount"), facts.schema["discount"].dataType
        ),
        "average_tax": exact_mean(filtered_col("tax"), facts.schema["tax"].dataType),
        "on_time_shipments": F.sum(filtered_col("on_time_flag")),
        "late_shipments": F.sum(filtered_col("late_flag")),
        "average_ship_delay_days": avg(filtered_col("ship_delay_days")),
        "maximum_ship_delay_days": F.max(filtered_col("ship_delay_days")),
    }


def roll_up(facts: DataFrame, **extra_measures: Column) -> DataFrame:
    """Aggregate the gold measures and any ``extra_measures`` by ``GOLD_KEYS``. Null ship dates form their own group."""
    measures = gold_measures(facts) | extra_measures
    return facts.groupBy(*GOLD_KEYS).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def roll_up_by_date(facts: DataFrame) -> DataFrame:
    """Apply ``roll_up`` to stored facts, range-partitioned by ship date so the write needs no further shuffle.

    Most groups contain few facts, so one shuffle serves both the aggregation and the output layout. Facts are
    aggregated before repartitioning only if a group is too large for one task.
    """
    if HotKeys(facts, _DATE_SORT_KEYS).exist:
        return roll_up(facts).repartitionByRange(*_DATE_SORT_KEYS)
    if partitions := estimate_partition_count(facts):
        return roll_up(facts.repartitionByRange(partitions, *_DATE_SORT_KEYS))
    return roll_up(facts.repartitionByRange(*_DATE_SORT_KEYS))


def write_gold(warehouse: Warehouse, marks: Watermarks | None = None) -> None:
    """Fully rebuild gold from stored silver and record the silver version as a watermark."""
    silver_version = warehouse.version(SILVER)
    gold_df = roll_up_by_date(warehouse.read(SILVER, version=silver_version))
    marks = {**(marks or {}), SILVER: silver_version.number}
    warehouse.refresh(GOLD, gold_df, layout=BY_SHIP_MONTH, marks=marks, arranged=True)


def refresh_gold_incrementally(warehouse: Warehouse) -> None:
    """Re-aggregate the silver key ranges that changed since gold was built, and overwrite the affected months."""
    current_version = warehouse.version(SILVER)
    watermark = warehouse.mark(GOLD, SILVER)
    if watermark == current_version.number:
        return
    previous_version = watermark and warehouse.version(SILVER, watermark)
    if not previous_version or previous_version.layout != current_version.layout:
        write_gold(warehouse)
        return
    changed_ranges = current_version.changed_since(previous_version)
    before, after = (
        warehouse.read(SILVER, changed_ranges, version=version)
        for version in (previous_version, current_version)
    )
    stale_months = BY_SHIP_MONTH.on("ship_month").labels_of(
        compare_by_month(before, after).where("is_stale")
    )
    unchanged_df = warehouse.read(GOLD, stale_months).where(
        ~current_version.layout.label.isin(*changed_ranges)
    )
    gold_df = unchanged_df.repartitionByRange(*_DATE_SORT_KEYS).unionByName(
        roll_up_by_date(after)
    )
    warehouse.restate(
        GOLD,
        gold_df,
        BY_SHIP_MONTH,
        stale_months,
        marks={SILVER: current_version.number},
        arranged=True,
    )


def ensure_gold(warehouse: Warehouse, source: SourceLike) -> None:
    """Build any of the bronze, silver and gold layers that are missing from the warehouse."""
    ensure_silver(warehouse, source)
    if not warehouse.exists(GOLD):
        write_gold(warehouse)


def gold_supplier_rollup(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Create or refresh the gold rollup, first building silver or bringing it up to date with bronze."""
    warehouse = Warehouse.of(spark, target)
    ensure_bronze(warehouse, source)
    STORED_FACTS.catch_up(warehouse)
    write_gold(warehouse)
    return warehouse.read(GOLD)


def supplier_rollup(spark: SparkSession, source: FactSource) -> DataFrame:
    """Return the gold rollup as a single lazy query, without materializing any layer."""
    return roll_up(read_facts(spark, source))
