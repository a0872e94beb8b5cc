"""Supplier history (SCD Type 2) and point-in-time lookups, for tracking relocations and renames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shipledger.operators.changes import is_delete, build_version_history
from shipledger.operators.joins import HotKeys, lookup
from shipledger.operators.ordered import join_as_of
from shipledger.sources.schemas import FEED_KEYS, SUPPLIER
from shipledger.sources.tables import SourceLike, feed_name, read_tables_concurrently
from shipledger.sources.warehouse import Target, Warehouse

SUPPLIER_HISTORY = "silver.supplier_history"


def supplier_history(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Write every version of each supplier with its validity period.

    The history is rebuilt from the snapshot and the full change feed, so late-arriving changes are ordered
    correctly and replayed changes create no duplicates.
    """
    warehouse = Warehouse.of(spark, target)
    snapshot, feed = read_tables_concurrently(
        spark, source, ["supplier", feed_name("supplier")]
    )
    warehouse.refresh(
        SUPPLIER_HISTORY,
        build_version_history(snapshot.select(*SUPPLIER), feed, FEED_KEYS["supplier"]),
    )
    return warehouse.read(SUPPLIER_HISTORY)


def lookup_nation_as_of_change(
    line_feed: DataFrame, supplier_feed: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Look up the supplier's ``nation_key`` as of each line insert or update.

    ``basis`` records the source of the value: the supplier's latest ``change`` at that time, or the ``snapshot``
    if there was none. ``nation_key`` is null when ``basis`` is ``deleted`` or ``unknown``.
    """
    supplier_key = col("s_suppkey").alias("l_suppkey")
    line_changes = (
        line_feed.where(~is_delete())
        .select("change_id", "changed_at", "l_suppkey")
        .distinct()
    )
    supplier_changes = supplier_feed.select(
        supplier_key,
        "changed_at",
        "change_id",
        is_delete().alias("deleted"),
        "s_nationkey",
    )
    initial_nations = snapshot.groupBy(supplier_key).agg(
        F.min("s_nationkey").alias("first_nation"), lit(True).alias("listed")
    )

    resolved = join_as_of(
        line_changes,
        supplier_changes.distinct(),
        ["l_suppkey"],
        "changed_at",
        "change_id",
        into="move",
    )
    resolved = lookup(
        resolved,
        initial_nations,
        ["l_suppkey"],
        "left",
        hot=HotKeys(line_feed, ["l_suppkey"]),
    )
    unchanged = col("move").isNull()
    deleted = col("move.deleted")
    basis = (
        when(deleted, "deleted")
        .when(~unchanged, "change")
        .when(col("listed"), "snapshot")
    )
    return resolved.select(
        *line_changes.columns,
        basis.otherwise("unknown").alias("basis"),
        col("move.change_id").alias("supplier_change_id"),
        when(unchanged, col("first_nation"))
        .when(~deleted, col("move.s_nationkey"))
        .alias("nation_key"),
    )


def line_changes_as_of_supplier(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Attribute each line change to its supplier's nation at the time of the change."""
    return lookup_nation_as_of_change(
        *read_tables_concurrently(
            spark, source, [feed_name("lineitem"), feed_name("supplier"), "supplier"]
        )
    )
