"""Compute the changes a refresh would make to gold, so consumers can avoid a full reload.

Each source row is tagged with a bitmask showing whether it exists before the change feeds are applied, after, or both.
A single pass through the joins then covers both states, so gold is not built twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from shipledger.operators.changes import AFTER, BEFORE, tag_before_and_after
from shipledger.operators.joins import HotKeys, lookup
from shipledger.plans.conformed import conformed, conform_tables
from shipledger.plans.gold import GOLD_KEYS, gold_measures
from shipledger.plans.silver import join_conformed
from shipledger.sources.schemas import FEED_KEYS
from shipledger.sources.tables import Feeds, SourceLike, Tables, read_feeds, read_tables

_STATE_FLAGS = {"old": BEFORE, "new": AFTER}
_REPORTED_MEASURES = {
    "line_items": "total_line_items",
    "net_revenue": "net_revenue",
    "late_shipments": "late_shipments",
}


def _get_affected_facts(tables: Tables, feeds: Feeds) -> DataFrame:
    """Return the before and after facts, tagged in ``states``, for every order and supplier in the change feeds."""

    def tag_and_conform(table: str) -> DataFrame:
        state_col = f"{table}_states"
        tagged_df = tag_before_and_after(
            getattr(tables, table), getattr(feeds, table), FEED_KEYS[table], state_col
        )
        return conformed(table, tagged_df, keep=[state_col])

    snapshot = conform_tables(tables)
    changed_order_keys = feeds.lineitem.groupBy(
        col("l_orderkey").alias("order_key")
    ).agg(lit(True).alias("has_changed_line"))
    orders = lookup(
        tag_and_conform("orders"),
        changed_order_keys,
        ["order_key"],
        "left",
        hot=HotKeys(snapshot.orders, ["order_key"]),
    )
    tagged_tables = snapshot._replace(
        lineitem=tag_and_conform("lineitem"),
        orders=orders,
        supplier=tag_and_conform("supplier"),
    )

    parent_states = col("orders_states").bitwiseAND(col("supplier_states"))
    return (
        join_conformed(tagged_tables, skew_like=snapshot)
        .where(col("has_changed_line") | (parent_states != (BEFORE | AFTER)))
        .withColumn("states", parent_states.bitwiseAND(col("lineitem_states")))
    )


def compute_gold_delta(tables: Tables, feeds: Feeds) -> DataFrame:
    """Return the gold groups whose measures change when ``feeds`` are applied, as inserts, updates and deletes."""
    facts = _get_affected_facts(tables, feeds)

    def aggregate_state(state: str) -> Column:
        measures = gold_measures(
            facts, only=col("states").bitwiseAND(_STATE_FLAGS[state]) != 0
        )
        measures_struct = struct(
            *(measure.alias(label) for label, measure in measures.items())
        )
        return when(measures["total_line_items"] > 0, measures_struct).alias(state)

    old, new = col("old"), col("new")
    return (
        facts.groupBy(*GOLD_KEYS)
        .agg(*map(aggregate_state, _STATE_FLAGS))
        .where(~old.eqNullSafe(new))
        .select(
            *GOLD_KEYS,
            when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            *(
                col(state)[measure].alias(f"{state}_{label}")
                for label, measure in _REPORTED_MEASURES.items()
                for state in _STATE_FLAGS
            ),
        )
    )


def gold_refresh_delta(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the gold rows that the change feeds insert, update or delete."""
    return compute_gold_delta(read_tables(spark, source), read_feeds(spark, source))
