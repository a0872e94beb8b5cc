"""The silver layer: one fact row per order line, enriched with its order, supplier, nation and region.

All four joins are inner joins. Lines with a null or unmatched join key are dropped, and duplicate parent
keys cause fan-out. ``plans.quarantine`` and ``quality.reconciliation`` account for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from shipledger.operators.joins import (
    HotKeys,
    LabelPartitioner,
    estimate_partition_count,
    fits_broadcast,
    join_many_to_many,
    prefilter_parent,
)
from shipledger.plans.bronze import ensure_bronze
from shipledger.plans.conformed import (
    conform_lineitem,
    conform_orders,
    conform_supplier,
    conformed,
    conform_tables,
    with_line_measures,
)
from shipledger.plans.derived import Derived
from shipledger.sources.tables import (
    SourceLike,
    Tables,
    read_tables_concurrently,
    read_table,
    read_tables,
)
from shipledger.sources.warehouse import Target, Warehouse

SILVER = "silver.line_facts"

# Output columns of the fact table, in order. The order total is repeated on each line: never sum it.
FACT_COLUMNS = (
    "supplier_key",
    "order_key",
    "ship_date",
    "nation_key",
    "region_key",
    "supplier_name",
    "nation_name",
    "region_name",
    "customer_key",
    "order_status",
    "order_total_price",
    "order_date",
    "order_priority",
    "clerk",
    "ship_priority",
    "quantity",
    "gross_revenue",
    "net_revenue",
    "discount",
    "tax",
    "return_flag",
    "line_status",
    "ship_instruct",
    "ship_mode",
    "commit_date",
    "receipt_date",
    "on_time_flag",
    "late_flag",
    "ship_delay_days",
)
_UNUSED_SUPPLIER_COLUMNS = ("supplier_phone", "supplier_account_balance")

FactSource = SourceLike | Warehouse


def with_geography(df: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Join the conformed nations on ``nation_key``, then the regions on ``region_key``."""
    return join_many_to_many(
        join_many_to_many(df, nations, ["nation_key"]), regions, ["region_key"]
    )


def with_supplier_geography(
    lines: DataFrame,
    suppliers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join the conformed suppliers on ``supplier_key``, along with their nation and region.

    A small supplier table is broadcast, so the lines are not shuffled. A large one is joined to nation and
    region first, so the lines are shuffled once and never on the low-cardinality nation key.
    """
    suppliers = suppliers.drop(*_UNUSED_SUPPLIER_COLUMNS)
    if fits_broadcast(suppliers):
        return with_geography(
            join_many_to_many(lines, suppliers, ["supplier_key"]), nations, regions
        )
    return join_many_to_many(
        lines,
        with_geography(suppliers, nations, regions),
        ["supplier_key"],
        hot=hot_keys,
    )


def join_conformed(
    tables: Tables, skew_like: Tables, partitions: int | LabelPartitioner | None = None
) -> DataFrame:
    """Join the conformed lines to their four parent tables and add the line measures."""
    hot_supplier_keys, hot_order_keys = HotKeys.together(
        skew_like.lineitem, ["supplier_key"], ["order_key"]
    )
    hot_parent_keys = HotKeys(skew_like.orders, ["order_key"])
    suppliers = tables.supplier.drop(*_UNUSED_SUPPLIER_COLUMNS)

    def join_orders(lines: DataFrame) -> DataFrame:
        return join_many_to_many(
            lines,
            tables.orders,
            ["order_key"],
            hot=hot_order_keys,
            hot_parents=hot_parent_keys,
            partitions=partitions,
        )

    def join_suppliers(lines: DataFrame) -> DataFrame:
        return join_many_to_many(
            lines, suppliers, ["supplier_key"], hot=hot_supplier_keys
        )

    # Make orders the last shuffle join, so its wide columns are shuffled only once and downstream aggregations
    # by order reuse its partitioning. Broadcast joins come afterwards, so their name columns are never shuffled.
    if not (fits_broadcast(tables.nation) and fits_broadcast(tables.region)):
        enriched_lines = with_supplier_geography(
            tables.lineitem, suppliers, tables.nation, tables.region, hot_supplier_keys
        )
        return with_line_measures(join_orders(enriched_lines))
    first_join, second_join = (
        (join_orders, join_suppliers)
        if fits_broadcast(suppliers)
        else (join_suppliers, join_orders)
    )
    return with_line_measures(
        with_geography(
            second_join(first_join(tables.lineitem)), tables.nation, tables.region
        )
    )


def line_facts(
    tables: Tables,
    *,
    only: Column | str | None = None,
    skew_like: Tables | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Build the line facts from one snapshot of the five tables.

    ``only`` is a predicate on the conformed lines, e.g. on ``ship_date``. It is pushed down to the scan, whereas a
    filter on the result is not once a hot key is salted. Hot keys are detected in ``skew_like``, which defaults to
    ``tables``. If those are expensive to compute, pass materialized tables with a similar key distribution.
    ``bounded`` limits the task size of the orders join, for callers that aggregate the facts within each order.
    """
    conformed_tables = conform_tables(tables)
    if only is not None:
        conformed_tables = conformed_tables._replace(
            lineitem=conformed_tables.lineitem.where(only)
        )
    skew_reference = conform_tables(skew_like) if skew_like else conformed_tables
    num_partitions = (
        estimate_partition_count(skew_reference.lineitem) if bounded else None
    )
    return join_conformed(conformed_tables, skew_reference, num_partitions).select(
        *FACT_COLUMNS
    )


def build_sparse_line_facts(tables: Tables) -> DataFrame:
    """Build ``line_facts`` for a potentially small set of lines, prefiltering the parents to avoid a full shuffle."""
    return line_facts(
        tables._replace(
            orders=prefilter_parent(
                tables.orders, tables.lineitem.select("l_orderkey").toDF("o_orderkey")
            ),
            supplier=prefilter_parent(
                tables.supplier, tables.lineitem.select("l_suppkey").toDF("s_suppkey")
            ),
        )
    )


def facts_by_range(tables: Tables, key_range: Column) -> DataFrame | None:
    """Build ``line_facts`` partitioned by ``key_range`` in the orders shuffle, or None if orders can be broadcast."""
    conformed_tables = conform_tables(tables)
    if fits_broadcast(conformed_tables.orders):
        return None
    return join_conformed(
        conformed_tables,
        conformed_tables,
        LabelPartitioner(conformed_tables.lineitem, key_range),
    ).select(*FACT_COLUMNS)


STORED_FACTS = Derived(SILVER, "order_key", line_facts, facts_by_range)


def ensure_silver(warehouse: Warehouse, source: SourceLike) -> None:
    """Build any bronze or silver datasets that are missing from the warehouse."""
    ensure_bronze(warehouse, source)
    if not warehouse.exists(SILVER):
        STORED_FACTS.rebuild(warehouse)


def silver_line_facts(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Create or refresh the silver line facts from bronze, ingesting any missing bronze tables first."""
    warehouse = Warehouse.of(spark, target)
    ensure_bronze(warehouse, source)
    STORED_FACTS.rebuild(warehouse)
    return warehouse.read(SILVER)


def read_facts(
    spark: SparkSession,
    source: FactSource,
    *,
    only: str | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Read the line facts from a warehouse's silver layer, or compute them from the source. Nothing is written.

    ``only`` is a SQL predicate on the line's own keys, dates or codes, and is applied before the joins.
    For ``bounded``, see ``line_facts``.
    """
    if isinstance(source, Warehouse):
        return source.read(SILVER).where(only or "true")
    return line_facts(read_tables(spark, source), only=only, bounded=bounded)


def lines_with_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Inner join order lines to orders, without requiring a matching supplier."""
    return join_many_to_many(
        conform_lineitem(spark, source), conform_orders(spark, source), ["order_key"]
    )


def lines_with_suppliers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Inner join order lines to suppliers, without requiring a matching order."""
    return join_many_to_many(
        conform_lineitem(spark, source),
        conform_supplier(spark, source),
        ["supplier_key"],
    )


def suppliers_with_nations(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Inner join suppliers to nations."""
    nations = conformed("nation", read_table(spark, source, "nation"))
    return join_many_to_many(conform_supplier(spark, source), nations, ["nation_key"])


def suppliers_with_regions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Inner join suppliers to nations and regions."""
    geography_tables = ["nation", "region"]
    nations, regions = map(
        conformed,
        geography_tables,
        read_tables_concurrently(spark, source, geography_tables),
    )
    return with_geography(conform_supplier(spark, source), nations, regions)
