"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles with their offsets. Shingles are ranked by corpus frequency.
Any passage that meets the containment threshold must contain one of the window's rarest shingles (its prefix), so
only those are joined (Xiao et al., 2008). Length and position filters prune candidates where the window cannot fit,
and the remaining candidates are verified word by word.

Document texts are never shuffled. A bounded-size bitmap filters out non-matching shingles on the map side, so the
benchmark can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
)

from shipledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    hash_spans,
)
from shipledger.llm.corpus import with_unique_key, text_or_empty, drop_by_key
from shipledger.llm.spans import merge_spans, total_span_length
from shipledger.llm.tasks import Columns, map_text_chunks, stage_with_shuffle_cleanup
from shipledger.llm.words import TokenizedTexts
from shipledger.operators.frames import require_columns
from shipledger.operators.joins import join_many_to_many, lookup
from shipledger.scratch import release, stage_with_metrics

_BITS_PER_TOKEN = 1024
_MAX_BITMAP_BITS = 2**28


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, the word ``spans`` that match benchmark windows,
    their total length ``n_hit``, the sorted ``item_ids`` of the matched windows, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A window is ``window`` consecutive words of an item, or
    the whole item if it is shorter. It matches when the fraction of its shingles found at the same relative offsets is
    at least ``containment``; a value of 1 requires an exact match, regardless of ``shingle``. Documents and items
    whose text is null or has no words never match. Rows that share an ``item_id`` are treated as one item. Items with
    a null id still produce matches but are omitted from ``item_ids``.
    """
    return _compute_contamination(
        with_unique_key(docs), benchmark, window, shingle, containment
    ).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shingle: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated."""
    keyed_df = with_unique_key(docs)
    contamination_df = _compute_contamination(
        keyed_df, benchmark, window, shingle, containment
    )
    return drop_by_key(
        keyed_df,
        stage_with_shuffle_cleanup(
            contamination_df.where("contaminated").select("key")
        ),
    )


def _compute_contamination(
    keyed_df: DataFrame,
    benchmark: DataFrame,
    window: int,
    shingle: int,
    containment: float,
) -> DataFrame:
    require_columns(benchmark, ["item_id", "text"], "The benchmark")
    if min(window, shingle) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle must be positive, and containment above 0 and at most 1."
        )
    windows_df, metrics = stage_with_metrics(
        _build_benchmark_windows(benchmark, window, shingle),
        widths=collect_set("width"),
        count=count("*"),
    )
    widths = sorted(metrics["widths"])
    num_bits = min(_MAX_BITMAP_BITS, _BITS_PER_TOKEN << metrics["count"].bit_length())

    min_overlap = ceil(F.round(containment * size("tokens"), 9))
    tokens_df = windows_df.select(
        "*", min_overlap.alias("needed"), posexplode("tokens").alias("offset", "token")
    )
    frequencies_df = stage_with_shuffle_cleanup(
        _count_shingle_frequencies(
            keyed_df, _broadcast_token_bitmap(tokens_df, num_bits), widths
        )
    )
    prefixes_df = stage_with_shuffle_cleanup(
        _select_prefix_shingles(tokens_df, frequencies_df)
    )
    release(windows_df, frequencies_df)

    scanned_df = stage_with_shuffle_cleanup(
        _build_probe_rows(
            keyed_df, _broadcast_token_bitmap(prefixes_df, num_bits), widths, window
        )
    )
    probes_df = scanned_df.where(col("token").isNotNull()).drop("doc_id")
    start = col("position") - col("offset")
    start_in_context = start - col("context_start") + 1
    matches_df = (
        join_many_to_many(probes_df, prefixes_df, ["token"])
        .where(col("n_words") >= size("words"))
        .where((start >= 0) & (start + size("words") <= col("n_words")))
        .withColumn(
            "found",
            F.slice(split("context", " "), greatest(start_in_context, lit(1)), window),
        )
        .where(_count_shared_shingles() >= col("needed"))
    )
    doc_matches_df = matches_df.groupBy("key").agg(
        collect_set(
            struct(start.alias("start"), (start + size("words")).alias("end"))
        ).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        scanned_df.where(col("token").isNull())
        .join(
            doc_matches_df.withColumn("spans", merge_spans(col("spans"))), "key", "left"
        )
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .select("key", "doc_id", "n_words", "spans", "item_ids")
        .withColumns(
            {"n_hit": total_span_length("spans"), "contaminated": size("spans") > 0}
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, shingle: int
) -> DataFrame:
    """Return each item's distinct windows with their ``words``, shingle ``width`` and shingle hashes (``tokens``)."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_indices = parent_indices(window_counts)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        window_sizes = np.minimum(words.counts, window)[item_indices]
        widths = np.minimum(window_sizes, shingle)
        starts = concat_ranges(window_starts, window_sizes - widths + 1)
        tokens = hash_spans(
            words.hashes, starts, starts + np.repeat(widths, window_sizes - widths + 1)
        ).view(np.int64)
        return (
            batch["item_id"].take(item_indices),
            _join_word_ranges(words, window_starts, window_starts + window_sizes),
            widths,
            to_list_array(tokens, sizes_to_offsets(window_sizes - widths + 1)),
        )

    items_df = benchmark.select("item_id", text_or_empty().alias("text"))
    schema = f"item_id {dict(items_df.dtypes)['item_id']}, words string, width int, tokens array<long>"
    return map_text_chunks(items_df, extract_windows, schema).distinct()


def _count_shingle_frequencies(
    docs: DataFrame, token_bitmap: Broadcast, widths: Sequence[int]
) -> DataFrame:
    """Count how often each benchmark shingle occurs in the corpus."""

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        tokens, _ = _filter_shingles_by_bitmap(
            TokenizedTexts(batch["text"]), token_bitmap.value, widths
        )
        return np.unique(tokens, return_counts=True)

    partial_counts_df = map_text_chunks(
        docs.select("text"), count_shingles, "token long, frequency long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    tokens_df: DataFrame, frequencies_df: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles (allowed mismatches plus one), then drop those absent from the corpus."""
    rank_window = Window.partitionBy("item_id", "words").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    ranked_df = lookup(tokens_df, frequencies_df, ["token"], "left").withColumn(
        "place", row_number().over(rank_window)
    )
    prefixes_df = ranked_df.where(
        (col("place") <= size("tokens") - col("needed") + 1)
        & col("frequency").isNotNull()
    )
    return prefixes_df.select(
        "token",
        "item_id",
        "offset",
        "width",
        "needed",
        split("words", " ").alias("words"),
    )


def _build_probe_rows(
    keyed_df: DataFrame, prefix_bitmap: Broadcast, widths: Sequence[int], window: int
) -> DataFrame:
    """Emit one null-token row per document, plus one row per prefix shingle occurrence with its surrounding words."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        tokens, positions = _filter_shingles_by_bitmap(
            words, prefix_bitmap.value, widths
        )
        doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
        doc_starts = words.offsets[doc_indices]
        starts = np.maximum(positions - window + 1, doc_starts)
        ends = np.minimum(positions + window, words.offsets[doc_indices + 1])
        probe_columns = (
            pa.array(tokens),
            pa.array(positions - doc_starts),
            pa.array(starts - doc_starts),
            _join_word_ranges(words, starts, ends),
        )
        row_indices = np.concatenate([np.arange(len(batch)), doc_indices])
        return (
            batch["key"].take(row_indices),
            batch["doc_id"].take(row_indices),
            words.counts[row_indices],
            *(
                pa.concat_arrays([pa.nulls(len(batch), column.type), column])
                for column in probe_columns
            ),
        )

    schema = "key long, doc_id long, n_words long, token long, position int, context_start int, context string"
    return map_text_chunks(keyed_df.select("key", "doc_id", "text"), scan_batch, schema)


def _count_shared_shingles() -> Column:
    """Count the shingles that match at the same offset in the window (``words``) and the candidate (``found``)."""
    offsets = sequence(lit(1), size("words") - col("width") + 1)
    return size(
        F.filter(
            offsets,
            lambda pos: F.slice("words", pos, "width")
            == F.slice("found", pos, "width"),
        )
    )


def _broadcast_token_bitmap(tokens_df: DataFrame, num_bits: int) -> Broadcast:
    """Broadcast a bitmap with a bit set for each ``token``. Saturation adds false positives, never false negatives."""
    bit_index = col("token").bitwiseAND(num_bits - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_words = (
        tokens_df.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return tokens_df.sparkSession.sparkContext.broadcast(bitmap)


def _filter_shingles_by_bitmap(
    words: TokenizedTexts, bitmap: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each shingle whose bit is set in ``bitmap``."""
    matches = [np.empty((2, 0), np.int64)]
    for width in widths:
        hashes, starts = words.shingles(width)
        tokens = hashes.view(np.int64)
        match_indices = np.flatnonzero(
            bitmap[(tokens >> 6) & (len(bitmap) - 1)] >> (tokens & 63) & 1
        )
        matches.append(np.stack([tokens[match_indices], starts[match_indices]]))
    return tuple(np.concatenate(matches, axis=1))


def _join_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join the words in each ``[start, end)`` range with single spaces."""
    word_indices = concat_ranges(starts, ends - starts)
    sizes = words.ends[word_indices] - words.starts[word_indices] + 1
    range_offsets = sizes_to_offsets(ends - starts)
    sizes[range_offsets[1:] - 1] -= 1
    return to_binary_array(
        words.folded[concat_ranges(words.starts[word_indices], sizes)],
        sizes_to_offsets(sizes)[range_offsets],
    )
