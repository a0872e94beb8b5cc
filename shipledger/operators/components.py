"""Connected components of graphs defined by explicit edges or shared attribute values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from shipledger.operators.joins import HotKeys, lookup
from shipledger.scratch import release, staged, stage_with_metrics


def connected_components_by_attribute(attributes: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given ``node`` and ``trait`` rows.

    Nodes with the same non-null ``trait`` are connected, transitively. Root nodes are omitted from the result. Each
    node gets an edge only to the smallest node with that value, so common values cause no pairwise explosion.
    """
    non_null = attributes.where(col("trait").isNotNull())
    node_ranges = non_null.groupBy("trait").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    shared_attributes = node_ranges.where(col("root") < col("last")).drop("last")
    return connected_components_from_edges(
        lookup(non_null, shared_attributes, ["trait"]).select("node", "root")
    )


def connected_components_from_edges(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    src, dst = edge_list.columns
    directed_edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = staged(directed_edges.where(col("node") != col("root")).distinct())
    while True:
        compressed, metrics = stage_with_metrics(
            _compress_paths(edges.drop("moved")), moved=count_if("moved")
        )
        release(edges)
        edges = compressed
        if not metrics["moved"]:
            return edges.drop("moved")


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Run one round of path compression on edges that point from a larger node to a smaller one.

    A node's parent is its smallest neighbour. The edge to the parent is redirected to the grandparent, and any other
    edge moves to the parents of its endpoints. Path lengths halve in each round (Liu and Tarjan, 2019).
    """
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    with_parents = lookup(edges, parents, ["node"])
    with_parents = lookup(
        with_parents,
        parents.toDF("root", "onward"),
        ["root"],
        "left",
        hot=HotKeys(edges, ["root"]),
    )

    new_src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    new_dst = coalesce("onward", "root")
    return (
        with_parents.where(new_src != new_dst)
        .groupBy(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
        )
        .agg(
            bool_or((new_src != col("node")) | (new_dst != col("root"))).alias("moved")
        )
    )
