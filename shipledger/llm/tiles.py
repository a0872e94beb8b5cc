"""Run pairwise comparisons within groups of any size without materializing the pairs as rows.

A large group is split into blocks of bounded weight, and each pair of blocks forms a tile that one task compares in
memory. Every pair of members is compared in exactly one tile. A tile emits at most one row per member: its counts,
and an edge to the first member of its component. These edges preserve the connected components of the full pair graph.

The number of tiles is still quadratic in the group size, so the members of a large group are first compared with a
single member, the leader. Members similar to the leader, its followers, need not be compared with each other, which
makes the cost linear for a huge group of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shipledger.llm.arrays import split_by_size, parent_indices, concat_ranges
from shipledger.llm.tasks import (
    Columns,
    find_group_bounds,
    map_groups,
    map_text_chunks,
    stage_with_shuffle_cleanup,
)
from shipledger.operators.joins import HotKeys, lookup
from shipledger.scratch import release

TILE_KEYS = ("group", "tile")

# A member's side in its tile: the only block of a single-block tile, or the first or second block of a two-block tile.
_ALONE, _FIRST, _SECOND = range(3)
_PAIRS_PER_BATCH = 100_000


def assign_group_leaders(
    members: DataFrame,
    contents: DataFrame,
    weight: Column,
    capacity: int,
    match_pairs: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the ``group``, id and ``leader`` of each member that is similar to its group's leader.

    Only groups whose total weight exceeds ``capacity`` get a leader, which is the member with the smallest id.
    ``contents`` has two columns: the member id, then its text or bytes. ``match_pairs`` takes an array of contents
    and pairs of row indices, and returns the left indices of the matching pairs.
    """
    (id_col, id_type), _ = contents.dtypes
    contents = contents.toDF(id_col, "text")
    group_weights = members.groupBy("group").agg(
        F.min(id_col).alias(id_col), F.sum(weight).alias("weight")
    )
    large_groups = stage_with_shuffle_cleanup(
        group_weights.where(col("weight") > capacity).drop("weight")
    )
    if large_groups.isEmpty():
        return large_groups.withColumn("leader", col(id_col))

    def filter_followers(batch: pa.RecordBatch) -> Columns:
        leader_texts = batch["leader_text"].dictionary_encode()
        all_texts = pa.concat_arrays([batch["text"], leader_texts.dictionary])
        matched_rows = match_pairs(
            all_texts,
            np.arange(len(batch)),
            len(batch) + leader_texts.indices.to_numpy(),
        )
        return batch.select(["group", id_col, "leader"]).take(matched_rows).columns

    leaders = stage_with_shuffle_cleanup(
        large_groups.join(contents, id_col).toDF("leader", "group", "leader_text")
    )
    candidates = lookup(
        members.select("group", id_col), large_groups.select("group"), ["group"], "semi"
    ).join(contents, id_col)
    pairs = lookup(candidates, leaders, ["group"], hot=HotKeys(members, ["group"]))
    followers = stage_with_shuffle_cleanup(
        map_text_chunks(
            pairs,
            filter_followers,
            f"`group` long, {id_col} {id_type}, leader {id_type}",
        )
    )
    release(large_groups, leaders)
    return followers


def assign_tiles(
    members: DataFrame,
    id_col: str,
    weight: Column,
    capacity: int,
    followers: DataFrame | None = None,
) -> DataFrame:
    """Replicate each member of a ``group`` to every ``tile`` it belongs to, tagged with its ``side`` in that tile.

    Members are hashed on ``id_col`` into blocks with a total ``weight`` of about ``capacity``. The ``followers``
    returned by ``assign_group_leaders`` go into separate blocks, which are paired only with non-follower blocks.
    """
    columns = members.columns
    is_unmatched = lit(True)
    hot_keys = HotKeys(members, ["group"])
    if followers is not None:
        members = members.join(followers, ["group", id_col], "left")
        is_unmatched = col("leader").isNull()

    def count_blocks(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, weight)) / capacity), count_if(condition)
        )

    block_counts = members.groupBy("group").agg(
        count_blocks(is_unmatched).alias("open"),
        count_blocks(~is_unmatched).alias("closed"),
    )
    large_groups = stage_with_shuffle_cleanup(
        block_counts.where((col("open") > 1) | (col("closed") > 0))
    )
    unmatched_blocks = coalesce("open", lit(1))
    follower_blocks = coalesce("closed", lit(0))
    num_blocks = unmatched_blocks + follower_blocks
    id_hash = xxhash64(id_col)
    other_block = col("other")
    block = when(is_unmatched, pmod(id_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + pmod(id_hash, follower_blocks)
    )
    num_tiles = when(is_unmatched, num_blocks).otherwise(unmatched_blocks)
    return (
        lookup(members, large_groups, ["group"], "left", hot=hot_keys)
        .withColumn(
            "other", explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
        )
        .select(
            *columns,
            (
                least(block, other_block) * num_blocks + greatest(block, other_block)
            ).alias("tile"),
            when(block < other_block, _FIRST)
            .when(block > other_block, _SECOND)
            .otherwise(_ALONE)
            .alias("side"),
        )
    )


def map_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles."""
    return map_groups(members, TILE_KEYS, compare, schema, order=["side"])


def split_tiles(
    batch: pa.RecordBatch, weights: np.ndarray, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at tile boundaries into slices whose row ``weights`` sum to about ``target_weight``."""
    first_rows, last_rows = find_group_bounds(batch, TILE_KEYS)
    for start, end in split_by_size(
        np.add.reduceat(weights, first_rows), target_weight
    ):
        yield batch.slice(first_rows[start], last_rows[end - 1] + 1 - first_rows[start])


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare in each tile, in bounded batches ordered by left row."""
    first_rows, last_rows = find_group_bounds(batch, TILE_KEYS)
    side = batch["side"].to_numpy()
    tile_indices = parent_indices(last_rows - first_rows + 1)
    tile_ends = last_rows[tile_indices] + 1
    second_block_sizes = np.add.reduceat(side == _SECOND, first_rows, dtype=np.int64)[
        tile_indices
    ]
    pair_counts = np.select(
        [side == _ALONE, side == _FIRST],
        [tile_ends - np.arange(len(side)) - 1, second_block_sizes],
    )
    for start, stop in split_by_size(pair_counts, _PAIRS_PER_BATCH):
        counts = pair_counts[start:stop]
        yield start + parent_indices(counts), concat_ranges(
            tile_ends[start:stop] - counts, counts
        )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair in place (union-find).

    Before and after the call, ``roots`` maps each row to the smallest row index in its component.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def get_spanning_edges(nodes: pa.Array | np.ndarray, roots: np.ndarray) -> Columns:
    """Return an edge from each non-root node to its root."""
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return nodes.take(non_roots), nodes.take(roots[non_roots])
