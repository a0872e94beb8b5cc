"""Build a generalised suffix array with the DC3 (skew) algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

Each string is a row with a unique ``string`` ID and a non-empty array of integer ``symbols``. Every step is a
distributed sort or a shuffle by string, as in Kulla and Sanders (2007):

1. Sample the positions that are 1 or 2 modulo 3, sort the triples that start there, and assign lexicographic names.
2. The names for each of the two remainders form a reduced string a third as long. Recursively sort the suffixes of
   the reduced strings to rank the sampled suffixes.
3. Merge in the remaining suffixes. Any two suffixes both reach sampled positions within an offset of two symbols.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from shipledger.llm.arrays import sizes_to_offsets
from shipledger.llm.bundles import sum_row_counts
from shipledger.llm.sorting import (
    POSITION_COLUMNS,
    Finalizer,
    SuffixRows,
    compare_adjacent_rows,
    count_preceding_rows,
    assign_lexicographic_names,
)
from shipledger.llm.tasks import Columns, stage_with_shuffle_cleanup
from shipledger.scratch import release

# Sentinel for positions past the end of a string. A later sort column distinguishes it from an equal real symbol.
_INT64_MIN = np.iinfo(np.int64).min

# The merge sorts two lists at once: remainder 0 (kind 0) with remainder 1 (kind 1), and remainder 0 (kind 2) with
# remainder 2 (kind 3). Entry k lists the kinds of preceding rows that count towards the rank of a row of kind k.
_MERGE_COUNTS = ((0, 1), (0,), (3,), (2,))


def compute_suffix_ranks(strings_df: DataFrame, depth: int) -> DataFrame:
    """Return the global suffix ``ranks`` for each ``string``, comparing suffixes by their first ``depth`` symbols.

    Recursion stops at that depth. Suffixes that share a prefix of that length get ranks, possibly tied, within the
    range their group occupies in the full suffix array.
    """
    strings_df, total_symbols = strings_df.select(
        col("string").cast("long"), "symbols"
    ), sum_row_counts(strings_df, size("symbols"))
    return _rank_suffixes_recursive(
        strings_df,
        depth,
        total_symbols,
        lambda *location: location,
        lambda ranks_df: ranks_df.toDF("string", "ranks"),
    )


def compute_lcp_lengths(strings_df: DataFrame, depth: int) -> DataFrame:
    """Compute the longest common prefix (LCP) length between each suffix and its suffix array neighbours.

    For each ``string``, ``behind`` and ``ahead`` hold the LCP with the previous and next suffix. No other suffix has
    a longer LCP than the larger of the two. The input also needs a ``reaches`` array with the number of symbols to
    compare for each suffix, at most ``depth``. Equal prefixes must have equal ``reaches`` values.
    """
    ranks_df = compute_suffix_ranks(strings_df.select("string", "symbols"), depth)
    ranked_strings_df = stage_with_shuffle_cleanup(
        strings_df.select("string", "symbols", "reaches").join(ranks_df, "string")
    )
    release(ranks_df)
    position = col("position")
    suffixes_df = ranked_strings_df.select(
        "*", posexplode("ranks").alias("position", "rank")
    ).select(
        "rank",
        *POSITION_COLUMNS,
        F.slice("symbols", position + 1, col("reaches")[position]).alias("prefix"),
    )
    num_suffixes = sum_row_counts(ranked_strings_df, size("reaches"))
    lcp_df = compare_adjacent_rows(
        suffixes_df,
        ["rank", *POSITION_COLUMNS],
        _compute_adjacent_lcp,
        ["behind", "ahead"],
        num_suffixes,
    )
    release(ranked_strings_df)
    return lcp_df


def _rank_suffixes_recursive(
    strings_df: DataFrame,
    depth: int,
    total_symbols: float,
    moved: Callable[..., Columns],
    finalize: Finalizer,
) -> DataFrame:
    """Rank the suffixes and pass the rank arrays to ``finalize``.

    ``moved`` maps a suffix's string ID and position to the string ID and position where its rank is written.
    """

    def build_base_case_rows(
        batch: pa.RecordBatch, owner: np.ndarray, position: np.ndarray
    ) -> Columns:
        location = moved(batch["string"].to_numpy()[owner], position)
        zeros = np.zeros_like(position)
        return *_build_triples(batch, owner, position), *location, zeros, zeros

    def build_sample_rows(
        batch: pa.RecordBatch, owner: np.ndarray, position: np.ndarray
    ) -> Columns:
        sample_indices = np.flatnonzero(position % 3)
        owner = owner[sample_indices]
        position = position[sample_indices]
        reduced_position, remainder = np.divmod(position, 3)
        return (
            *_build_triples(batch, owner, position),
            2 * batch["string"].to_numpy()[owner] + remainder - 1,
            reduced_position,
        )

    def to_sample_location(string_id: np.ndarray, position: np.ndarray) -> Columns:
        return string_id >> 1, 2 * position + (string_id & 1)

    def join_sample_ranks(ranks_df: DataFrame) -> DataFrame:
        # Use a left join because a single-symbol string has no sampled positions.
        return strings_df.join(ranks_df.toDF("string", "sample"), "string", "left")

    if depth <= 3:
        return count_preceding_rows(
            SuffixRows(strings_df, total_symbols, build_base_case_rows, 4),
            [(0,)],
            finalize,
        )
    reduced_df = assign_lexicographic_names(
        SuffixRows(strings_df, total_symbols, build_sample_rows, 4)
    )
    sample_ranks_df = _rank_suffixes_recursive(
        reduced_df.toDF("string", "symbols"),
        math.ceil(depth / 3),
        total_symbols * 2 / 3,
        to_sample_location,
        join_sample_ranks,
    )
    release(reduced_df)
    merged_df = count_preceding_rows(
        SuffixRows(
            sample_ranks_df, total_symbols, partial(_build_merge_keys, moved), 4
        ),
        _MERGE_COUNTS,
        finalize,
    )
    release(sample_ranks_df)
    return merged_df


def _build_triples(
    batch: pa.RecordBatch, owner: np.ndarray, position: np.ndarray
) -> Columns:
    """Return the three symbols starting at each position, followed by the triple's unpadded length."""
    remaining = pc.list_value_length(batch["symbols"]).to_numpy()[owner] - position
    return *(
        _get_or_default(batch["symbols"], owner, position + offset, _INT64_MIN)
        for offset in range(3)
    ), np.minimum(remaining, 3)


def _build_merge_keys(
    moved: Callable[..., Columns],
    batch: pa.RecordBatch,
    owner: np.ndarray,
    position: np.ndarray,
) -> Columns:
    """Build merge rows keyed by (symbol, next rank) in the first list and (symbol, symbol, next rank) in the second."""
    remainder = position % 3
    non_sample_indices = np.flatnonzero(remainder == 0)
    kind = np.append(remainder + (remainder == 2), np.full(len(non_sample_indices), 2))
    owner, position, in_second_list = (
        np.append(owner, owner[non_sample_indices]),
        np.append(position, position[non_sample_indices]),
        kind >= 2,
    )
    symbols = [
        _get_or_default(batch["symbols"], owner, position + offset, _INT64_MIN)
        for offset in range(2)
    ]
    ranks = [
        _get_or_default(
            batch["sample"], owner, position + offset - 1 - (position + offset) // 3, -1
        )
        for offset in range(3)
    ]
    is_last = position + 1 == pc.list_value_length(batch["symbols"]).to_numpy()[owner]
    return (
        symbols[0],
        in_second_list,
        np.where(in_second_list, symbols[1], ranks[1]),
        np.where(in_second_list, ranks[2] - is_last, 0),
        *moved(batch["string"].to_numpy()[owner], position),
        kind,
        np.where(kind & 1, ranks[0], 0),
    )


def _get_or_default(
    lists: pa.Array, owner: np.ndarray, position: np.ndarray, default: int
) -> np.ndarray:
    """Look up ``lists[owner][position]`` element-wise, returning ``default`` for out-of-bounds positions."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    flat_indices = np.where(
        (position >= 0) & (position < sizes[owner]),
        sizes_to_offsets(sizes)[owner] + position,
        -1,
    )
    return np.append(lists.flatten().to_numpy().astype(np.int64), default).take(
        flat_indices
    )


def _compute_adjacent_lcp(batch: pa.RecordBatch) -> Columns:
    lengths = pc.list_value_length(batch["prefix"]).to_numpy()
    symbols = batch["prefix"].flatten().to_numpy()
    offsets = sizes_to_offsets(lengths)
    max_lcp = np.minimum(lengths[:-1], lengths[1:])
    lcp = np.zeros(len(batch) - 1, np.int64)
    pairs = np.flatnonzero(max_lcp)
    while len(pairs):
        pairs = pairs[
            symbols[offsets[pairs] + lcp[pairs]]
            == symbols[offsets[pairs + 1] + lcp[pairs]]
        ]
        lcp[pairs] += 1
        pairs = pairs[lcp[pairs] < max_lcp[pairs]]
    return np.append(0, lcp), np.append(lcp, 0)
