"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Documents with identical word sequences are deduplicated into one text with a copy count.
2. Texts that share a band of their MinHash signatures are candidates. Their signatures are compared incrementally,
   and a pair is pruned once its posterior probability of meeting the threshold falls below the tolerance.
3. The connected components of the remaining pairs form candidate groups. Only then are the full texts shuffled to
   their groups, where every pair that survives pruning is verified against its two shingle sets.

Buckets and candidate groups are compared in tiles, so a very large group of near-duplicates is spread over many
tasks and its pairs are counted rather than materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from shipledger.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    find_run_bounds,
)
from shipledger.llm.corpus import with_unique_key, drop_by_key
from shipledger.llm.minhash import (
    BayesianPruner,
    compute_band_keys,
    to_signature_matrix,
    compute_signatures,
)
from shipledger.llm.tasks import Columns, map_text_chunks, stage_with_shuffle_cleanup
from shipledger.llm.tiles import (
    union_pairs,
    assign_group_leaders,
    map_tiles,
    get_spanning_edges,
    split_tiles,
    iter_tile_pairs,
    assign_tiles,
)
from shipledger.llm.words import TokenizedTexts
from shipledger.operators.components import connected_components_from_edges
from shipledger.operators.joins import HotKeys, lookup
from shipledger.scratch import release

_SIGNATURE_WEIGHT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``shingle``-word shingles have a Jaccard similarity of at least ``threshold``.

    LSH banding misses a pair of similarity s with probability ``(1 - s ** rows) ** bands``, and pruning with at most
    a small multiple of ``tolerance``. The defaults miss about 1 in 50,000 pairs exactly at the threshold, and far
    fewer above it. A lower threshold needs fewer ``rows``. ``block_bytes`` limits the work per task and never changes
    the result.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 32
    rows: int = 5
    tolerance: float = 1e-6
    block_bytes: int = 2**20

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle, self.bands, self.rows, self.block_bytes) < 1
        ):
            raise ValueError(
                "threshold must be above 0 and at most 1, and all sizes positive."
            )

    @cached_property
    def pruner(self) -> BayesianPruner:
        return BayesianPruner(self.bands * self.rows, self.threshold, self.tolerance)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_links`` (the number of other documents linked to it), and
    ``class_id`` (the smallest id in its connected component).

    A text shorter than the shingle size counts as one shingle. A text that is null or has no words has no links.
    Duplicate rows are linked to each other. Shingles are compared by their 64-bit hashes.
    """
    # Jaccard distance is a metric, so texts within half the maximum distance of a third are linked to each other.
    clusters = _cluster_documents(
        with_unique_key(docs), config, settled_from=(1 + config.threshold) / 2
    )
    return clusters.select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` cluster: the one with the smallest id."""
    keyed_docs = with_unique_key(docs)
    clusters = _cluster_documents(keyed_docs, config, settled_from=config.threshold)
    return drop_by_key(
        keyed_docs,
        stage_with_shuffle_cleanup(
            clusters.where(col("key") != col("root")).select("key")
        ),
    )


def _cluster_documents(
    keyed_docs: DataFrame, config: SimilarityConfig, settled_from: float
) -> DataFrame:
    """Assign each document to a cluster of near-duplicates and count its links.

    Texts with a similarity of at least ``settled_from`` to their group leader are assumed to be linked to each other.
    """
    sketches = stage_with_shuffle_cleanup(_compute_sketches(keyed_docs, config))
    distinct_texts = stage_with_shuffle_cleanup(
        sketches.where(col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min(struct("key", "doc_id", "size", "signature")).alias("first"),
            count("*").alias("copies"),
        )
        .select("content", "first.*", "copies")
    )
    verified = _verify_candidates(
        keyed_docs,
        distinct_texts,
        _find_candidate_groups(distinct_texts, config),
        config,
        settled_from,
    )
    roots = connected_components_from_edges(verified.select("key", "linked")).toDF(
        "key", "root"
    )
    link_counts = verified.groupBy("key").agg(F.sum("links").alias("links"))

    clusters = (
        distinct_texts.join(link_counts.join(roots, "key", "left"), "key", "left")
        .fillna(0, ["links"])
        .select(
            "content",
            coalesce("root", "key").alias("root"),
            expr("links + copies - 1").alias("n_links"),
        )
    )
    clusters = stage_with_shuffle_cleanup(clusters)
    release(verified)
    clusters_with_ids = stage_with_shuffle_cleanup(
        lookup(
            clusters,
            distinct_texts.select(
                col("key").alias("root"), col("doc_id").alias("class_id")
            ),
            ["root"],
        )
    )
    release(clusters, distinct_texts)
    return lookup(
        sketches.select("key", "doc_id", "content"),
        clusters_with_ids,
        ["content"],
        "left",
    ).select(
        "key",
        "doc_id",
        coalesce("root", "key").alias("root"),
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``signature``, ``size`` in bytes, and ``content`` (a digest of its words, if any)."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        tokens = TokenizedTexts(batch["text"])
        hashes_by_text = np.split(tokens.hashes, tokens.offsets[1:-1])
        return (
            batch["key"],
            batch["doc_id"],
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in hashes_by_text
            ],
            np.diff(tokens.text_starts),
            compute_signatures(tokens, config.shingle, config.bands * config.rows),
        )

    schema = "key long, doc_id long, content binary, size long, signature binary"
    return map_text_chunks(
        keyed_docs.select("key", "doc_id", "text"), sketch_batch, schema
    )


def _find_candidate_groups(
    distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``group`` of each ``key`` with at least one candidate pair that survives pruning."""

    def prune_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
        signature_matrix = to_signature_matrix(batch["signature"])
        roots = np.arange(len(batch))
        for left, right in iter_tile_pairs(batch):
            is_unconnected = roots[left] != roots[right]
            union_pairs(
                roots,
                *config.pruner.survivors(
                    signature_matrix, left[is_unconnected], right[is_unconnected]
                ),
            )
        yield get_spanning_edges(batch["key"], roots)

    def match_leaders(
        signature_array: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return config.pruner.survivors(
            to_signature_matrix(signature_array), left, right
        )[0]

    band_keys = distinct_texts.select(
        "key",
        explode(compute_band_keys("signature", config.bands, config.rows)).alias(
            "group"
        ),
    )
    # Near-duplicates collide in most bands, so deduplicate buckets that have the same members.
    candidate_buckets = stage_with_shuffle_cleanup(
        band_keys.groupBy("group")
        .agg(
            count("*").alias("size"),
            F.min("key").alias("first"),
            bit_xor(xxhash64("key")).alias("members"),
        )
        .where(col("size") > 1)
        .groupBy("first", "members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = stage_with_shuffle_cleanup(
        lookup(band_keys, candidate_buckets, ["group"], "semi")
    )
    signatures = distinct_texts.select("key", "signature")
    weight = lit(_SIGNATURE_WEIGHT)
    leader_matches = assign_group_leaders(
        members, signatures, weight, config.block_bytes, match_leaders
    )
    tiles = assign_tiles(members, "key", weight, config.block_bytes, leader_matches)
    edges = stage_with_shuffle_cleanup(
        map_tiles(
            tiles.join(signatures, "key"), prune_candidates, "key long, linked long"
        ).union(leader_matches.drop("group"))
    )
    components = connected_components_from_edges(edges).toDF("key", "group")
    release(candidate_buckets, members, edges)
    return components.union(components.select("group", "group").distinct())


def _verify_candidates(
    keyed_docs: DataFrame,
    distinct_texts: DataFrame,
    candidate_groups: DataFrame,
    config: SimilarityConfig,
    settled_from: float,
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    Returns a row per tile and matched text, with its count of linked documents (``links``) and the key of a text in
    the same component (``linked``).
    """

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in split_tiles(
            batch, pc.binary_length(batch["text"]).to_numpy(), config.block_bytes
        ):
            signature_matrix = to_signature_matrix(chunk["signature"])
            copies = chunk["copies"].to_numpy()
            shingle_sets = _ShingleSets(chunk["text"], config.shingle)
            link_counts = np.zeros(len(chunk), np.int64)
            roots = np.arange(len(chunk))
            for pairs in iter_tile_pairs(chunk):
                left, right = shingle_sets.similar(
                    *config.pruner.survivors(signature_matrix, *pairs), config.threshold
                )
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                union_pairs(roots, left, right)
            linked_rows = np.flatnonzero(link_counts)
            yield chunk["key"].take(linked_rows), chunk["key"].take(
                roots[linked_rows]
            ), link_counts[linked_rows]

    def match_leaders(
        texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return _ShingleSets(texts, config.shingle).similar(left, right, settled_from)[0]

    candidate_sketches = candidate_groups.join(
        distinct_texts.select("key", "size", "copies", "signature"), "key"
    )
    members = stage_with_shuffle_cleanup(
        candidate_sketches.join(keyed_docs.select("key", "text"), "key")
    )
    weight = col("size") + _SIGNATURE_WEIGHT
    leader_matches = assign_group_leaders(
        members,
        members.select("key", "text"),
        weight,
        config.block_bytes,
        match_leaders,
    )
    tiles = assign_tiles(members, "key", weight, config.block_bytes, leader_matches)

    clique_members = leader_matches.join(members.select("key", "copies"), "key")
    clique_sizes = clique_members.groupBy("group").agg(F.sum("copies").alias("all"))
    with_clique_sizes = lookup(
        clique_members, clique_sizes, ["group"], hot=HotKeys(leader_matches, ["group"])
    )
    clique_links = with_clique_sizes.select("key", "leader", col("all") - col("copies"))
    verified = stage_with_shuffle_cleanup(
        map_tiles(tiles, verify_batch, "key long, linked long, links long").union(
            clique_links
        )
    )
    release(members)
    return verified


class _ShingleSets:
    """The distinct shingles of each text in a batch, encoded as integer ids starting at 0."""

    def __init__(self, texts: pa.Array, shingle: int):
        tokens = TokenizedTexts(texts)
        hashes, shingle_starts = tokens.shingles(shingle, keep_short=True)
        distinct_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        entries = np.sort(
            tokens.text_of[shingle_starts] * len(distinct_hashes) + shingle_ids
        )
        text_indices, self._members = np.divmod(
            entries[run_start_mask(entries)], len(distinct_hashes)
        )
        self._sizes = np.bincount(text_indices, minlength=len(texts))
        self._offsets = sizes_to_offsets(self._sizes)
        self._marked = np.zeros(len(distinct_hashes), bool)

    def similar(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs with a Jaccard similarity of at least ``threshold``. Pairs must be sorted by ``left``."""
        intersection_sizes = np.zeros(len(left), np.int64)
        for first, last in zip(*find_run_bounds(run_start_mask(left))):
            left_shingles = self._of(left[first : first + 1])
            right_indices = right[first : last + 1]
            self._marked[left_shingles] = True
            starts = sizes_to_offsets(self._sizes[right_indices])[:-1]
            intersection_sizes[first : last + 1] = np.add.reduceat(
                self._marked[self._of(right_indices)], starts, dtype=np.int64
            )
            self._marked[left_shingles] = False
        meets_threshold = (
            intersection_sizes
            / (self._sizes[left] + self._sizes[right] - intersection_sizes)
            >= threshold
        )
        return left[meets_threshold], right[meets_threshold]

    def _of(self, text_indices: np.ndarray) -> np.ndarray:
        return self._members[
            concat_ranges(self._offsets[text_indices], self._sizes[text_indices])
        ]
