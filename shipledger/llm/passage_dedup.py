"""Exact substring deduplication: remove every repeated passage using a suffix array (Lee et al., 2022).

A byte-level suffix array would need many times the corpus size on disk. This one is built over phrases
(content-defined chunks) instead, and the result is still byte-exact:

1. A phrase that occurs only once cannot be part of a duplicate. Runs of the other phrases are the candidate passages.
2. The difference-cover algorithm sorts the suffixes of all passages, and adjacent suffixes are compared to find their
   longest common prefix (LCP). A byte window inside a common prefix is a duplicate. A window whose core is not inside
   any common prefix is unique.
3. The remaining windows extend beyond a common prefix by less than a phrase. They are verified by comparing their
   hashes with those of the windows that have the same core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from shipledger.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    coverage_mask,
    merge_intervals,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_run_bounds,
    hash_spans,
)
from shipledger.llm.bundles import (
    compute_num_buckets,
    build_bundle_schema,
    bundle_by_key,
    coalesce_batches,
    map_buckets,
    sum_row_counts,
    unpack_bundles,
)
from shipledger.llm.corpus import with_unique_key
from shipledger.llm.phrases import Phrases
from shipledger.llm.suffix_array import compute_lcp_lengths
from shipledger.llm.tasks import (
    Columns,
    iter_text_chunks,
    map_groups,
    map_partitions,
    map_text_chunks,
    stage_with_shuffle_cleanup,
)
from shipledger.operators.joins import lookup
from shipledger.scratch import release
from shipledger.session import overridden

# Number of phrases to sort suffixes by, about four windows. Windows with more phrases fall back to hash verification.
_SUFFIX_SORT_DEPTH = 27
# Typical number of phrases that start within a window. Used only to size tasks.
_PHRASES_PER_WINDOW = 6
# Hashes and ranks rarely repeat within a file, so Parquet would build a dictionary only to fall back to plain encoding.
_PLAIN_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}
_SPANS_SCHEMA = "key long, spans array<struct<start: long, end: long>>"

# State of a run of windows: known duplicate, needs verification, or known duplicate used as a reference for others.
_REPEATED, _DOUBTFUL, _WITNESS = range(3)


def remove_repeated_passages(docs: DataFrame, *, min_bytes: int = 200) -> DataFrame:
    """Remove repeated passages and return one row per document: ``doc_id``, its UTF-8 size ``n_bytes``, the maximal
    ``spans`` of removed bytes, and the remaining bytes in ``kept``.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs at another position, in the same
    or another document. All occurrences are removed, including overlapping ones, so duplicate rows of at least that
    length become empty. A span boundary can split a multi-byte character. Matches never cross documents, and nothing
    is removed from null, empty or shorter texts. Bytes are compared by 64-bit hashes.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2.")
    keyed_docs = with_unique_key(docs).select(
        "key", "doc_id", col("text").cast("binary")
    )
    with overridden(docs.sparkSession, _PLAIN_PARQUET_OPTIONS):
        passages = _find_candidate_passages(keyed_docs.drop("doc_id"), min_bytes)
        lcp_lengths = compute_lcp_lengths(passages, _SUFFIX_SORT_DEPTH)
        classified = stage_with_shuffle_cleanup(
            _classify_windows(
                passages.select("string", "key", "offset", "text").join(
                    lcp_lengths, "string"
                ),
                min_bytes,
            )
        )
        release(lcp_lengths)
        spans = _find_spans_to_remove(passages, classified, min_bytes)
        release(passages, classified)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_text_chunks(
        keyed_docs.join(spans, "key", "left").withColumn(
            "spans", coalesce("spans", array())
        ),
        _remove_spans,
        schema,
    )


def _find_candidate_passages(docs: DataFrame, window_size: int) -> DataFrame:
    """Find runs of duplicate phrases that can contain a window's core, each with the ``text`` of all such windows."""

    def hash_phrases(batch: pa.RecordBatch) -> Columns:
        phrases = Phrases(batch["text"], window_size)
        return (
            phrases.symbols(),
            batch["key"].take(phrases.text_of),
            concat_ranges(0, np.diff(phrases.offsets)),
        )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        phrases = Phrases(batch["text"], window_size)
        phrase_offsets = phrases.offsets[_list_parent_indices(batch["spans"])]
        bounds = (
            phrase_offsets + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        is_duplicate = coverage_mask(*bounds, len(phrases.start))
        first, last = find_run_bounds(run_start_mask(is_duplicate, phrases.text_of))
        is_candidate = is_duplicate[first] & (
            phrases.leads_from[first] < phrases.closes_until[last]
        )
        first = first[is_candidate]
        last = last[is_candidate]

        counts = last - first + 1
        text_idx = phrases.text_of[first]
        start = phrases.leads_from[first]
        sizes = phrases.closes_until[last] - 1 + window_size - start
        phrase_idx = concat_ranges(first, counts)
        # Compare each suffix up to the end of the last window that starts in its first phrase.
        furthest_idx = np.searchsorted(
            phrases.end, phrases.next_start[phrase_idx] - 1 + window_size
        )
        furthest_idx = np.minimum(furthest_idx, np.repeat(last, counts))
        return (
            batch["key"].take(text_idx),
            start - phrases.text_starts[text_idx],
            to_binary_array(
                phrases.data[concat_ranges(start, sizes)], sizes_to_offsets(sizes)
            ),
            to_list_array(phrases.symbols()[phrase_idx], sizes_to_offsets(counts)),
            to_list_array(
                np.minimum(furthest_idx - phrase_idx + 1, _SUFFIX_SORT_DEPTH),
                sizes_to_offsets(counts),
            ),
        )

    phrase_spans = stage_with_shuffle_cleanup(
        _find_duplicate_spans(
            docs,
            hash_phrases,
            length("text") / window_size * _PHRASES_PER_WINDOW,
            "key",
        )
    )
    schema = (
        "key long, offset long, text binary, symbols array<long>, reaches array<int>"
    )
    passages = map_text_chunks(docs.join(phrase_spans, "key"), extract_passages, schema)
    passages = stage_with_shuffle_cleanup(
        passages.withColumn("string", monotonically_increasing_id())
    )
    release(phrase_spans)
    return passages


def _find_duplicate_spans(
    df: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], Columns],
    hashes_per_row: Column,
    id_col: str,
) -> DataFrame:
    """Return, per document ``key``, the ``spans`` of positions whose hash occurs more than once.

    ``hash_fn`` returns a hash, a key and a position for about ``hashes_per_row`` positions in each row.
    ``id_col`` must uniquely identify a row.
    """
    num_buckets = compute_num_buckets(
        df.sparkSession, sum_row_counts(df, hashes_per_row)
    )

    def bucket_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for hashes, keys, positions in coalesce_batches(
            map(hash_fn, iter_text_chunks(batches))
        ):
            # Avoid skew from frequent hashes: bucketing one occurrence by hash is enough to match other batches.
            is_duplicate, is_representative = _flag_duplicates(hashes)
            yield bundle_by_key(
                [hashes, keys, 2 * positions + is_duplicate],
                np.where(is_representative, hashes, keys),
                num_buckets,
            )

    def find_duplicate_positions(batch: pa.RecordBatch) -> Iterator[Columns]:
        hashes, keys, flagged_positions = (
            unpack_bundles(batch[name]) for name in ("value", "key", "marked")
        )
        duplicate_idx = np.flatnonzero(
            flagged_positions & 1 | _flag_duplicates(hashes)[0]
        )
        keys = keys.take(duplicate_idx)
        yield bundle_by_key(
            [keys, flagged_positions.take(duplicate_idx) >> 1], keys, num_buckets
        )

    def merge_positions(batch: pa.RecordBatch) -> Iterator[Columns]:
        positions = unpack_bundles(batch["place"])
        yield _merge_spans_by_key(
            pa.array(unpack_bundles(batch["key"])), positions, positions + 1
        )

    # Sort so that a retried task assigns the same buckets regardless of input row order.
    bucketed = map_partitions(
        df.sortWithinPartitions(id_col),
        bucket_hashes,
        build_bundle_schema("value", "key", "marked"),
    )
    duplicate_positions = map_buckets(
        bucketed,
        num_buckets,
        find_duplicate_positions,
        build_bundle_schema("key", "place"),
    )
    return map_buckets(duplicate_positions, num_buckets, merge_positions, _SPANS_SCHEMA)


def _flag_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: values that occur more than once, and one representative of each distinct value."""
    order = np.argsort(values)
    repeat_idx = np.flatnonzero(~run_start_mask(values.take(order)))
    is_representative = np.ones(len(values), bool)
    is_representative[order.take(repeat_idx)] = False
    is_duplicate = ~is_representative
    is_duplicate[order.take(repeat_idx - 1)] = True
    return is_duplicate, is_representative


def _merge_spans_by_key(keys: pa.Array, start: np.ndarray, end: np.ndarray) -> Columns:
    """Return each distinct key with its overlapping and adjacent spans merged."""
    keys = keys.dictionary_encode()
    # Texts are shorter than 2 ** 32 bytes, so this offset prevents merging spans across documents.
    key_offsets = keys.indices.to_numpy().astype(np.int64) << 32
    start, end = merge_intervals(key_offsets + start, key_offsets + end)
    spans = pa.StructArray.from_arrays([start % 2**32, end % 2**32], ["start", "end"])
    return keys.dictionary, to_list_array(
        spans, np.searchsorted(start >> 32, np.arange(len(keys.dictionary) + 1))
    )


def _classify_windows(passages: DataFrame, window_size: int) -> DataFrame:
    """Return runs of windows as document offsets ``[start, end)``, with a ``state`` derived from the LCP lengths."""

    def classify_batch(batch: pa.RecordBatch) -> Columns:
        phrases = Phrases(batch["text"], window_size)
        num_bytes = len(phrases.data)
        prev_lcp = batch["behind"].flatten().to_numpy()
        max_lcp = np.maximum(prev_lcp, batch["ahead"].flatten().to_numpy())

        def take_at_prefix_end(
            prefix_lengths: np.ndarray, values: np.ndarray
        ) -> np.ndarray:
            return np.where(
                prefix_lengths > 0,
                values[np.arange(len(prefix_lengths)) + prefix_lengths - 1],
                0,
            )

        duplicate_runs = merge_intervals(
            phrases.start, take_at_prefix_end(max_lcp, phrases.end) - window_size + 1
        )
        is_duplicate = coverage_mask(*duplicate_runs, num_bytes)
        window_limit = phrases.text_starts[phrases.text_of + 1] - window_size + 1
        core_match_end = np.where(
            max_lcp == _SUFFIX_SORT_DEPTH,
            window_limit,
            take_at_prefix_end(max_lcp, phrases.closes_until),
        )
        is_unverified = (
            coverage_mask(
                phrases.leads_from,
                np.minimum(phrases.leads_until, core_match_end),
                num_bytes,
            )
            & ~is_duplicate
        )
        # Among identical windows in adjacent suffixes, only the first is needed as a reference.
        redundant_end = np.minimum(
            phrases.next_start,
            take_at_prefix_end(prev_lcp, phrases.end) - window_size + 1,
        )
        is_reference = is_duplicate & ~coverage_mask(
            phrases.start, redundant_end, num_bytes
        )

        is_run_start = run_start_mask(is_unverified, is_reference)
        is_run_start[phrases.leads_from] = is_run_start[
            np.maximum(phrases.closes_until, 0)
        ] = True
        first, last = find_run_bounds(is_run_start)
        keep_mask = (is_unverified | is_reference)[first]
        first, last = first[keep_mask], last[keep_mask]

        start = np.append(duplicate_runs[0], first)
        end = np.append(duplicate_runs[1], last + 1)
        state = np.append(
            np.full(len(duplicate_runs[0]), _REPEATED),
            np.where(is_unverified[first], _DOUBTFUL, _WITNESS),
        )
        core_hashes = np.append(np.zeros_like(duplicate_runs[0]), phrases.cores(first))
        passage_idx = np.searchsorted(phrases.text_starts, start, "right") - 1
        shift = (
            batch["offset"].to_numpy()[passage_idx] - phrases.text_starts[passage_idx]
        )
        return (
            batch["string"].take(passage_idx),
            batch["key"].take(passage_idx),
            start + shift,
            end + shift,
            state,
            core_hashes,
        )

    return map_text_chunks(
        passages,
        classify_batch,
        "string long, key long, start long, end long, state int, core long",
    )


def _find_spans_to_remove(
    passages: DataFrame, classified: DataFrame, window_size: int
) -> DataFrame:
    """Return, per document ``key``, the byte spans covered by known or hash-verified duplicate windows."""

    def hash_windows(batch: pa.RecordBatch) -> Columns:
        data, text_starts = to_ragged_bytes(batch["text"])
        start, end = (field.to_numpy() for field in batch["due"].flatten().flatten())
        passage_idx = np.repeat(_list_parent_indices(batch["due"]), end - start)
        doc_positions = concat_ranges(start, end - start)
        buffer_positions = (
            doc_positions + (text_starts[:-1] - batch["offset"].to_numpy())[passage_idx]
        )
        return (
            hash_spans(data, buffer_positions, buffer_positions + window_size).view(
                np.int64
            ),
            batch["key"].take(passage_idx),
            doc_positions,
        )

    def merge_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield _merge_spans_by_key(
            batch["key"],
            batch["start"].to_numpy(),
            batch["end"].to_numpy() - 1 + window_size,
        )

    unverified = classified.where(col("state") == _DOUBTFUL)
    references = lookup(
        classified.where(col("state") == _WITNESS),
        unverified.select("core").distinct(),
        ["core"],
        "semi",
    )
    runs_to_hash = (
        unverified.union(references)
        .groupBy("string")
        .agg(collect_list(struct("start", "end")).alias("due"))
    )
    runs_to_hash = stage_with_shuffle_cleanup(
        passages.select("string", "key", "offset", "text").join(runs_to_hash, "string")
    )
    num_windows = aggregate(
        "due", lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
    )
    verified_duplicates = _find_duplicate_spans(
        runs_to_hash, hash_windows, num_windows, "string"
    ).select("key", inline("spans"))
    known_duplicates = classified.where(col("state") == _REPEATED).select(
        "key", "start", "end"
    )
    spans = stage_with_shuffle_cleanup(
        map_groups(
            known_duplicates.union(verified_duplicates),
            ["key"],
            merge_windows,
            _SPANS_SCHEMA,
        )
    )
    release(runs_to_hash)
    return spans


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, text_starts = to_ragged_bytes(batch["text"])
    text_idx = _list_parent_indices(batch["spans"])
    start, end = (
        text_starts[text_idx] + field.to_numpy()
        for field in batch["spans"].flatten().flatten()
    )
    cumulative_removed = sizes_to_offsets(end - start)[
        np.searchsorted(text_idx, np.arange(len(batch) + 1))
    ]
    remaining_bytes = to_binary_array(
        data[~coverage_mask(start, end, len(data))], text_starts - cumulative_removed
    )
    return batch["doc_id"], np.diff(text_starts), batch["spans"], remaining_bytes


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return parent_indices(pc.list_value_length(lists).to_numpy())
