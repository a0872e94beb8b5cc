"""Supplier graph analysis: duplicate supplier detection, and centrality based on shared orders."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    when,
)

from shipledger.functions.numbers import (
    all_not_null,
    bitmap_bit_mask,
    bitmap_word_index,
    or_zero,
    set_digest,
)
from shipledger.functions.text import extract_phone_digits, normalize_address
from shipledger.operators.components import connected_components_by_attribute
from shipledger.operators.frames import union_by_name
from shipledger.operators.joins import (
    HotKeys,
    join_many_to_many,
    lookup,
    repeated_lookup,
)
from shipledger.operators.keys import count_by_key
from shipledger.operators.linear import conjugate_gradient
from shipledger.scratch import release, staged, staged_briefly, stage_with_metrics
from shipledger.session import run_concurrently
from shipledger.sources.tables import SourceLike, read_table

# Orders with more suppliers are counted by supplier group. Both paths are exact; this bounds the rows per supplier and order.
_MAX_NARROW_ORDER_WIDTH = 32
# Orders with more suppliers are aggregated per order instead of being exploded into edges. Both paths are exact.
_MAX_COLLECTED_ORDER_WIDTH = 8
# Maximum relative error of each centrality score.
_CENTRALITY_TOLERANCE = 1e-9


def find_duplicate_groups(supplier: DataFrame) -> DataFrame:
    """Group suppliers connected by phone or address, and return each key with its group's smallest key and size."""
    nodes = supplier.where(all_not_null("s_suppkey")).withColumnRenamed(
        "s_suppkey", "node"
    )
    contacts = array(
        concat(lit("phone "), extract_phone_digits("s_phone")),
        concat(lit("address "), normalize_address("s_address")),
    )
    roots = connected_components_by_attribute(
        nodes.select("node", explode(contacts).alias("trait"))
    )
    grouped = (
        nodes.select("node")
        .distinct()
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    with_sizes = lookup(
        grouped,
        count_by_key(roots, ["root"], "others"),
        ["root"],
        "left",
        hot=HotKeys(roots, ["root"]),
    )
    return with_sizes.select("node", "root", or_zero("others") + 1).toDF(
        "supplier_key", "group_key", "group_size"
    )


def get_order_suppliers(lines: DataFrame) -> DataFrame:
    """Return the distinct order-supplier pairs of multi-supplier orders, with the supplier count as ``width``.

    An order with n suppliers implies n * (n - 1) edges. These are never materialized for wide orders: the
    metrics below aggregate from suppliers to those orders and join back.
    """
    valid_keys = lines.where(all_not_null("l_orderkey", "l_suppkey")).select(
        "l_orderkey", "l_suppkey"
    )
    with staged_briefly(
        valid_keys.toDF("order_key", "supplier_key").distinct()
    ) as order_suppliers:
        multi_supplier_orders = count_by_key(
            order_suppliers, ["order_key"], "width"
        ).where(col("width") > 1)
        return staged(lookup(order_suppliers, multi_supplier_orders, ["order_key"]))


def partner_counts(
    members: DataFrame, narrow: int = _MAX_NARROW_ORDER_WIDTH
) -> DataFrame:
    """Return each supplier's exact number of distinct partners as ``partner_count``.

    Suppliers with the same set of wide orders form a group (the ``circle`` column) and have the same partners in
    those orders. These are counted once per group, by summing the sizes of the groups it shares an order with.
    The cost of wide orders therefore scales with their row count and overlaps, not quadratically with their width.
    """
    is_wide = col("width") > narrow
    wide_orders_digest = set_digest(when(is_wide, col("order_key")))
    with staged_briefly(
        members.groupBy("supplier_key").agg(wide_orders_digest.alias("digest"))
    ) as digests:
        # Every edge holds two group IDs, so use the smallest supplier key as the ID instead of the long digest.
        group_ids = digests.groupBy("digest").agg(F.min("supplier_key").alias("circle"))
        supplier_groups = staged(lookup(digests, group_ids, ["digest"]).drop("digest"))
    members_with_group = staged(lookup(members, supplier_groups, ["supplier_key"]))

    group_sizes = count_by_key(
        members_with_group.where(is_wide), ["order_key", "circle"], "size"
    )
    pairs = join_many_to_many(
        group_sizes.drop("size"),
        group_sizes.withColumnRenamed("circle", "their_circle"),
        ["order_key"],
    )
    overlaps = staged(pairs.select("circle", "their_circle", "size").distinct())
    wide_counts = lookup(
        supplier_groups,
        overlaps.groupBy("circle").agg(F.sum("size").alias("met")),
        ["circle"],
    )

    # Count narrow-order partners with per-order supplier bitmaps, excluding those already counted in a wide order.
    narrow_members = members_with_group.where(~is_wide).drop("width")
    word_index = bitmap_word_index("supplier_key").alias("word")
    by_word = narrow_members.groupBy(
        "order_key", col("circle").alias("their_circle"), word_index
    )
    bitmaps = narrow_members.join(
        by_word.agg(bit_or(bitmap_bit_mask("supplier_key")).alias("bits")), "order_key"
    )
    merged_bitmaps = bitmaps.groupBy(
        "supplier_key", "circle", "their_circle", "word"
    ).agg(bit_or("bits").alias("bits"))
    narrow_counts = (
        lookup(merged_bitmaps, overlaps, ["circle", "their_circle"], "anti")
        .groupBy("supplier_key")
        .agg(F.sum(bit_count("bits")).alias("met"))
    )
    # Each supplier counts itself exactly once: in its wide orders if it has any, otherwise in the narrow ones.
    partner_count = (F.sum("met") - 1).alias("partner_count")
    counts = staged(
        union_by_name([wide_counts, narrow_counts])
        .groupBy("supplier_key")
        .agg(partner_count)
    )
    release(supplier_groups, members_with_group, overlaps)
    return counts


def _build_weighted_edges(order_suppliers: DataFrame) -> DataFrame:
    """Build edges from ``supplier_key`` to ``partner``, with the number of shared narrow orders as ``weight``."""
    orders = order_suppliers.groupBy("order_key").agg(
        collect_list("supplier_key").alias("suppliers")
    )
    pairs = orders.withColumn("supplier_key", explode("suppliers")).withColumn(
        "partner", explode("suppliers")
    )
    return count_by_key(
        pairs.where(col("supplier_key") != col("partner")),
        ["supplier_key", "partner"],
        "weight",
    )


def page_rank(
    members: DataFrame, damping: float, listed: int = _MAX_COLLECTED_ORDER_WIDTH
) -> DataFrame:
    """Compute each supplier's weighted degree as ``total_weight`` and its weighted PageRank as ``centrality``.

    The graph is undirected, so the linear system is symmetric in centrality per unit of weight. The conjugate
    gradient method solves it in far fewer passes over the orders than power iteration. Edges from orders with
    up to ``listed`` suppliers are pre-aggregated, so an iteration shuffles no rows for those orders.
    """
    edges = staged(_build_weighted_edges(members.where(col("width") <= listed)))
    wide_members = staged(
        members.where(col("width") > listed).select("order_key", "supplier_key")
    )
    suppliers, metrics = stage_with_metrics(
        members.groupBy("supplier_key").agg(
            F.sum(col("width") - 1).alias("diagonal"),
            count_if(col("width") > listed).alias("pools"),
        ),
        suppliers=count("*"),
    )

    with (
        repeated_lookup(edges, ["supplier_key"]) as join_edges,
        repeated_lookup(wide_members, ["supplier_key"]) as join_wide_on_supplier,
        repeated_lookup(wide_members, ["order_key"]) as join_wide_on_order,
    ):
        has_wide_orders = not wide_members.isEmpty()

        def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
            values = vector.select("supplier_key", "value")
            contribs = (
                join_edges(values)
                .select("partner", col("weight") * col("value"))
                .toDF(*values.columns)
            )
            if has_wide_orders:
                order_sums = (
                    join_wide_on_supplier(values).groupBy("order_key").sum("value")
                )
                contribs = contribs.union(
                    join_wide_on_order(order_sums.toDF("order_key", "value")).select(
                        *values.columns
                    )
                )
            self_loop_offset = vector.select(
                "supplier_key", -col("pools") * col("value")
            )
            return (
                contribs.union(self_loop_offset)
                .groupBy("supplier_key")
                .agg((-damping * F.sum("value")).alias("product"))
            )

        system = suppliers.withColumn("target", lit(1.0))
        solution = conjugate_gradient(
            system,
            "supplier_key",
            multiply_off_diagonal,
            tolerance=_CENTRALITY_TOLERANCE,
        )
    release(suppliers, edges, wide_members)
    centrality = (
        col("solution") * col("diagonal") * (1 - damping) / metrics["suppliers"]
    )
    return solution.select(
        "supplier_key",
        col("diagonal").alias("total_weight"),
        centrality.alias("centrality"),
    )


def supplier_duplicate_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group the supplier keys that share a phone number or an address, directly or transitively."""
    return find_duplicate_groups(read_table(spark, source, "supplier"))


def supplier_centrality(
    spark: SparkSession, source: SourceLike, *, damping: float = 0.85
) -> DataFrame:
    """Compute partner counts and PageRank to identify suppliers whose failure would delay the most shared orders."""
    members = get_order_suppliers(read_table(spark, source, "lineitem"))
    metric_fns = (partner_counts, partial(page_rank, damping=damping))
    partners, ranks = run_concurrently(
        spark, lambda metric_fn: metric_fn(members), metric_fns
    )
    release(members)
    return partners.join(ranks, "supplier_key")
