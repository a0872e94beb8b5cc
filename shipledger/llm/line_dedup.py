"""Remove exact and near-duplicate lines across a corpus.

Each line is normalized to its lowercased words joined by single spaces (the ``form`` column). Lines whose normalized
forms have high edit similarity share an edge, and only the first occurrence in each connected component is kept.

Similar lines have similar lengths, so the distinct normalized lines are bucketed by length. ``edit_join`` searches
each bucket, along with any shorter lines that could match it, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    lit,
    log,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shipledger.llm.arrays import to_binary_array, concat_ranges
from shipledger.llm.corpus import with_unique_key
from shipledger.llm.edit_join import cluster_similar_strings
from shipledger.llm.spans import let
from shipledger.llm.tasks import Columns, map_text_chunks, stage_with_shuffle_cleanup
from shipledger.llm.tiles import (
    map_tiles,
    get_spanning_edges,
    split_tiles,
    assign_tiles,
)
from shipledger.llm.words import WORD_CHAR_PATTERN, TokenizedTexts
from shipledger.operators.components import connected_components_from_edges
from shipledger.scratch import release

_LINE_WEIGHT = 256
_MIN_LENGTH_BUCKET_RATIO = 1.25
# Process buckets in this many passes to limit disk usage: only one pass's tiles are on disk at a time.
_TURNS = 3
# Flag bit, separate from the tile side bits, for lines replicated from a shorter bucket. These lines are already
# compared with each other in their own bucket.
_GUEST = 4


def deduplicate_lines(
    docs: DataFrame, *, min_similarity: float = 0.8, block_bytes: int = 2**27
) -> DataFrame:
    """Return one row per document with ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Two lines match if ``1 - edits / longer length`` is at least ``min_similarity``; see
    ``edit_join`` for recall guarantees. The earliest occurrence in the document with the smallest ID is kept. Lines
    without words are always kept, so a null text becomes one empty line. Among duplicate rows, only one keeps its
    lines. ``block_bytes`` bounds the work per task; lines that share a band are compared regardless of its value.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    keyed_docs = with_unique_key(docs)
    distinct_lines = stage_with_shuffle_cleanup(
        map_text_chunks(
            keyed_docs.select("key", "text"),
            _extract_normalized_lines,
            "key long, line int, form string",
        )
        .groupBy("form")
        .agg(F.min(struct("key", "line")).alias("first"))
        .withColumns({"length": F.length("form"), "size": octet_length("form")})
    )
    bucketed_lines = _assign_weights(
        _assign_length_buckets(distinct_lines, min_similarity), block_bytes
    )
    passes = (
        bucketed_lines.where(col("group") % _TURNS == pass_idx)
        for pass_idx in range(_TURNS)
    )
    edges = [
        _find_similarity_edges(pass_lines, min_similarity, block_bytes)
        for pass_lines in passes
    ]
    duplicates = connected_components_from_edges(reduce(DataFrame.union, edges))
    retained = stage_with_shuffle_cleanup(
        _collect_retained_lines(
            distinct_lines.select("first.*"), duplicates.select("node.*")
        )
    )
    release(distinct_lines, *edges)
    return keyed_docs.join(retained, "key", "left").select(
        "doc_id", inline(array(let(split("text", "\n"), _rebuild_text)))
    )


def _extract_normalized_lines(batch: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(batch["text"], "\n")
    words = TokenizedTexts(pc.utf8_lower(lines.flatten()))
    data, word_starts = words.spaced
    lines_with_words = np.flatnonzero(words.counts)
    return (
        batch["key"].take(pc.list_parent_indices(lines).take(lines_with_words)),
        concat_ranges(0, pc.list_value_length(lines).to_numpy())[lines_with_words],
        pc.binary_slice(
            to_binary_array(data, word_starts[words.offsets]).take(lines_with_words),
            0,
            -1,
        ),
    )


def _get_length_bucket_ratio(min_similarity: float) -> float:
    return max(1 / min_similarity, _MIN_LENGTH_BUCKET_RATIO)


def _assign_length_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Assign each line a length bucket (``group``) and replicate it to longer buckets it could match (``guest``)."""
    max_length = floor((col("length") + 1e-6) / min_similarity)
    bucket, max_bucket = (
        floor(log(length) / math.log(_get_length_bucket_ratio(min_similarity)))
        for length in ("length", max_length)
    )
    return lines.withColumn("group", explode(sequence(bucket, max_bucket))).withColumn(
        "guest", col("group") != bucket
    )


def _assign_weights(bucketed_lines: DataFrame, block_bytes: int) -> DataFrame:
    """Add a ``weight`` column. Buckets that fit in one tile (two blocks) get zero weight so they are not split."""
    weight = col("size") + _LINE_WEIGHT
    bucket_weights = bucketed_lines.groupBy("group").agg(F.sum(weight)).collect()
    is_large = col("group").isin(
        [bucket for bucket, total in bucket_weights if total > 2 * block_bytes]
    )
    return bucketed_lines.withColumn(
        "weight", when(is_large, weight).otherwise(0)
    ).drop("length", "size")


def _find_similarity_edges(
    bucketed_lines: DataFrame, min_similarity: float, block_bytes: int
) -> DataFrame:
    """Return edges connecting the first occurrences of similar lines within each length bucket."""

    def find_tile_edges(batch: pa.RecordBatch) -> Iterator[Columns]:
        for tile in split_tiles(batch, np.ones(len(batch), int), 1):
            # Materializing a tile leaves about the same amount of unused memory in Arrow's pool.
            pa.default_memory_pool().release_unused()
            length = int(
                _get_length_bucket_ratio(min_similarity) ** tile["group"][0].as_py()
            )
            exclusion_masks = tile["side"].to_numpy() | _GUEST * tile["guest"].to_numpy(
                zero_copy_only=False
            )
            roots = cluster_similar_strings(
                tile["form"], exclusion_masks.astype(np.uint8), length, min_similarity
            )
            yield get_spanning_edges(tile["first"], roots)

    tiles = assign_tiles(bucketed_lines, "first", col("weight"), block_bytes).drop(
        "weight"
    )
    return stage_with_shuffle_cleanup(
        map_tiles(
            tiles,
            find_tile_edges,
            "first struct<key: long, line: int>, linked struct<key: long, line: int>",
        )
    )


def _collect_retained_lines(
    first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Collect each ``key``'s ``first_occurrences`` that are not in ``duplicates``, using one shuffle and no join."""
    combined = first_occurrences.unionByName(
        duplicates.withColumnRenamed("line", "later"), allowMissingColumns=True
    )
    retained = array_except(collect_list("line"), collect_list("later"))
    # A document's lines are spread across all partitions, so map-side aggregation would not reduce the shuffle.
    return combined.repartition("key").groupBy("key").agg(retained.alias("kept"))


def _rebuild_text(lines: Column) -> Column:
    retained_indices = coalesce("kept", array())
    other_indices = array_except(sequence(lit(0), size(lines) - 1), retained_indices)
    no_word_indices = F.filter(
        other_indices, lambda i: ~lines[i].rlike(WORD_CHAR_PATTERN)
    )
    return let(
        sort_array(concat(retained_indices, no_word_indices)),
        lambda output_indices: struct(
            array_join(transform(output_indices, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            size(lines).cast("long").alias("n_lines"),
            (size(lines) - size(output_indices)).cast("long").alias("n_removed"),
        ),
    )
