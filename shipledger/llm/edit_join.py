"""Cluster the strings of one task whose edit similarity, ``1 - edits / longer length``, meets a threshold.

Each string gets a MinHash signature of its character n-grams. Strings that match on a whole LSH band are candidates,
which are verified by edit distance. The bands are tuned for a pair exactly at the threshold with randomly placed
edits. Clustered edits, such as replaced words, change fewer n-grams and have higher recall. Evenly spaced edits
change more, and a pair with no n-gram left in common is missed.

Most band collisions are false positives. A prefilter on a few more MinHash values rejects them before full
signatures are compared. The band tuning accounts for that prefilter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shipledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_code_points,
    split_by_size,
    mix64,
    sizes_to_offsets,
    run_start_mask,
    find_run_bounds,
)
from shipledger.llm.levenshtein import may_be_within_edits, pairs_within_edits
from shipledger.llm.tiles import union_pairs

# Minimum string length -> (n-gram size, maximum parts per string, number of MinHash values). Long strings share
# short n-grams by chance, so they use longer n-grams that only match within the same part.
_SIGNATURE_PARAMS_BY_LENGTH = {
    0: (2, 1, 192),
    16: (3, 1, 192),
    32: (3, 2, 192),
    50: (4, 4, 192),
    130: (5, 4, 256),
    200: (7, 4, 256),
    640: (8, 4, 384),
    1500: (9, 4, 768),
    4000: (11, 4, 2048),
}
# Number of simulated pairs at the threshold, and the miss rates allowed for banding and for the full signature check.
_TRIALS, _BAND_MISS, _AGREEMENT_MISS = 4000, 0.005, 0.0005
# The fraction of n-grams changed by edits varies less for longer strings, so this cap is conservative.
_MAX_TRIAL_LENGTH = 1000
# Wider bands give fewer false positives, but more are needed. This limit determines the width, not the miss rate.
_MAX_BANDS = 3000
_MAX_BAND_WIDTH = 6
# MinHash values per panel (signature slice). Bands never span panels, so only one panel is transposed at a time.
_PANEL_SIZE = 32
_NUM_SAMPLED_BANDS = 40 * _PANEL_SIZE
# Maximum factor by which the band count may grow to offset a stricter prefilter. Does not affect the miss rate either.
_PREFILTER_COST = 1.4
# Approximate rows per bucketing batch, and the number of hash tables, each with one slot per 16-bit key.
_ROWS_AT_ONCE, _TABLES = 6000, 4
_CHARS_PER_BATCH = 2**17
_COMPARED_CHARACTERS, _PAIR_WEIGHT = 2**22, 2**8
_PAIRS_AT_ONCE, _WAITING_PAIRS = 2**13, 2**16
_VALUES_PER_BATCH = 2**17
_MAX_CACHED_PAIRS = 2**22
# Low hash bits that rank an n-gram within its bin. The higher bits record the densification passes that filled a bin.
_ORDER_BITS = 20
_EMPTY_BIN = np.uint32(2**32 - 1)
_HASH_MULTIPLIERS = mix64(
    np.arange(1, _PANEL_SIZE + 1, dtype=np.uint64) * GOLDEN_RATIO_64
) | np.uint64(1)

# The left and right row indices of a batch of pairs.
Pairs = list[np.ndarray]


class LshConfig(NamedTuple):
    gram: int
    parts: int
    values: int
    # Each band's value indices within a panel, with bands sorted by first index. All panels use the same bands.
    bands: np.ndarray
    # Minimum matching values for a candidate pair: in the next panel (the prefilter), and in the full signature.
    least_in_screen: int
    least_agreements: int


def choose_lsh_config(length: int, min_similarity: float) -> LshConfig:
    """Return the LSH config for strings of about ``length``. Falls back to all pairs if banding recall is too low."""
    gram, parts, values = _SIGNATURE_PARAMS_BY_LENGTH[
        max(start for start in _SIGNATURE_PARAMS_BY_LENGTH if start <= length)
    ]
    # A part must be longer than the largest shift that the edits can cause.
    while parts * (1 - min_similarity) > 1:
        parts //= 2
    return _tune_lsh_config(
        min(length, _MAX_TRIAL_LENGTH), min_similarity, gram, parts, values
    )


def cluster_similar_strings(
    texts: pa.Array, exclusion_masks: np.ndarray, length: int, min_similarity: float
) -> np.ndarray:
    """Cluster strings of about ``length`` and return the smallest row index in each string's connected component.

    A pair is skipped if its ``exclusion_masks`` share a bit or it is already connected.
    """
    config, lengths = (
        choose_lsh_config(length, min_similarity),
        pc.utf8_length(texts).to_numpy(),
    )
    low_bytes, high_bytes = _compute_signatures(texts, lengths, config)
    roots = np.arange(len(texts))
    max_edits_by_length = np.round(
        (1 - min_similarity) * np.arange(lengths.max(initial=0) + 1), 6
    ).astype(np.int32)
    # A pair can collide in many bands, so cache the checked pairs. Eviction only costs a repeated comparison.
    seen_pairs, pending_pairs = np.array([len(texts) ** 2]), []

    def get_max_edits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return max_edits_by_length.take(
            np.maximum(lengths.take(left), lengths.take(right))
        )

    def filter_unseen(pairs: np.ndarray) -> np.ndarray:
        return pairs[seen_pairs.take(np.searchsorted(seen_pairs, pairs)) != pairs]

    def filter_candidates(
        rows: np.ndarray, batch_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the pairs within ``rows`` that need an edit distance check, each encoded as one integer."""
        left_lengths = batch_lengths.take(left)
        right_lengths = batch_lengths.take(right)
        is_similar_length = abs(
            left_lengths - right_lengths
        ) <= max_edits_by_length.take(np.maximum(left_lengths, right_lengths))
        left, right = map(
            rows.take,
            _deduplicate_pairs(
                *_filter_by_mask(is_similar_length, left, right), len(rows)
            ),
        )
        is_eligible = (roots.take(left) != roots.take(right)) & (
            exclusion_masks.take(left) & exclusion_masks.take(right) == 0
        )
        (pairs,) = _filter_by_mask(
            is_eligible, np.minimum(left, right) * len(texts) + np.maximum(left, right)
        )
        # This many pairs indicates a shared substring, so they will recur. For fewer, the cache lookup is not worth it.
        if len(pairs) > min(2 * len(rows), _WAITING_PAIRS // 4):
            pairs = filter_unseen(pairs)
        return pairs[
            _agreements(low_bytes, *np.divmod(pairs, len(texts)))
            >= config.least_agreements
        ]

    def iter_unconnected_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[Pairs]:
        """Yield the pairs that are not yet connected, in batches bounded by character count."""
        left, right = _filter_by_mask(roots[left] != roots[right], left, right)
        for start, end in split_by_size(
            lengths[left] + _PAIR_WEIGHT, _COMPARED_CHARACTERS
        ):
            left_batch = left[start:end]
            right_batch = right[start:end]
            yield _filter_by_mask(
                roots[left_batch] != roots[right_batch], left_batch, right_batch
            )

    def union_similar_pairs(left: np.ndarray, right: np.ndarray) -> None:
        candidates = (
            _filter_by_mask(
                may_be_within_edits(texts, *batch, get_max_edits(*batch)), *batch
            )
            for batch in iter_unconnected_pairs(left, right)
        )
        for pairs in _coalesce_batches(candidates, _PAIRS_AT_ONCE):
            for left_batch, right_batch in iter_unconnected_pairs(*pairs):
                is_match = pairs_within_edits(
                    _to_python_strings(texts.take(left_batch)),
                    _to_python_strings(texts.take(right_batch)),
                    get_max_edits(left_batch, right_batch),
                )
                union_pairs(roots, left_batch[is_match], right_batch[is_match])

    def verify_pending_pairs() -> None:
        nonlocal seen_pairs
        if not pending_pairs:
            return
        pairs = filter_unseen(_sorted_unique(np.array(pending_pairs)))
        pending_pairs.clear()
        seen_pairs = _merge_sorted(
            seen_pairs if len(seen_pairs) < _MAX_CACHED_PAIRS else seen_pairs[-1:],
            pairs,
        )
        left, right = np.divmod(pairs, len(texts))
        # Verify one pair per string first. Among near-duplicates, this makes the remaining pairs redundant.
        is_first = np.zeros(len(right), bool)
        is_first[np.unique(right, return_index=True)[1]] = True
        for mask in (is_first, ~is_first):
            union_similar_pairs(*_filter_by_mask(mask, left, right))

    def refresh_labels(rows: np.ndarray) -> np.ndarray:
        verify_pending_pairs()
        labels[rows] = _kinds(rows, roots, exclusion_masks)
        return labels.take(rows)

    for panel, prefilter in _iter_panels(low_bytes, high_bytes):
        labels = _kinds(np.arange(len(texts)), roots, exclusion_masks)
        for rows, *buckets in _iter_bucket_batches(
            panel, config.bands, np.argsort(labels, kind="stable")
        ):
            batch_prefilter, batch_lengths = prefilter.take(rows, 0), lengths.take(rows)
            for candidate_batches in _iter_candidate_stages(
                *buckets, labels.take(rows), partial(refresh_labels, rows)
            ):
                for pairs in _coalesce_batches(
                    _prefilter_pairs(
                        candidate_batches, batch_prefilter, config.least_in_screen
                    ),
                    _WAITING_PAIRS,
                ):
                    pending_pairs.extend(
                        filter_candidates(rows, batch_lengths, *pairs).tolist()
                    )
                    if len(pending_pairs) >= _WAITING_PAIRS:
                        verify_pending_pairs()
        if len(pending_pairs) >= _PAIRS_AT_ONCE:
            verify_pending_pairs()
    verify_pending_pairs()
    return roots


@lru_cache
def _tune_lsh_config(
    length: int, min_similarity: float, gram: int, parts: int, values: int
) -> LshConfig:
    rng = np.random.RandomState(0)
    matches = _simulate_minhash_matches(
        rng, length, min_similarity, gram, parts, values
    ).reshape(-1, _PANEL_SIZE, _TRIALS)
    match_counts = matches.sum(axis=1)
    min_matches = int(
        np.quantile(match_counts.sum(axis=0), _AGREEMENT_MISS, method="lower")
    )
    # Pack each simulated pair into one bit. ``prefilter_masks`` holds the passing pairs for each prefilter threshold.
    panels = np.packbits(matches, axis=2)
    prefilter_masks = np.packbits(
        np.roll(match_counts, -1, axis=0) >= np.arange(_PANEL_SIZE + 1)[:, None, None],
        axis=2,
    )
    for width in range(_MAX_BAND_WIDTH, 0, -1):
        # Draw a band's values from different parts where possible, or one shared word could match the whole band.
        sort_keys = rng.random_sample(
            (_NUM_SAMPLED_BANDS, _PANEL_SIZE // parts + parts)
        )
        bin_indices = sort_keys[:, parts:].argsort()[:, :width]
        part_indices = sort_keys[:, :parts].argsort()[:, np.arange(width) % parts]
        bands = bin_indices * parts + part_indices
        bands = bands[
            np.sort(np.unique((1 << bands).sum(axis=1), return_index=True)[1])
        ]
        bands = bands[bands[:, 0].argsort(kind="stable")[: _MAX_BANDS // len(panels)]]
        collisions = np.bitwise_and.reduce(panels[:, bands], axis=2)
        if min_bands := _estimate_required_bands(collisions):
            band_counts = (
                _estimate_required_bands(collisions & mask[:, None])
                for mask in prefilter_masks
            )
            counts_within_budget = list(
                takewhile(
                    lambda count: 0 < count <= _PREFILTER_COST * min_bands, band_counts
                )
            )
            return LshConfig(
                gram,
                parts,
                values,
                bands[: counts_within_budget[-1]],
                len(counts_within_budget) - 1,
                min_matches,
            )
    return LshConfig(gram, parts, _PANEL_SIZE, np.zeros((1, 0), int), 0, 0)


def _estimate_required_bands(collisions: np.ndarray) -> int:
    """Return the number of bands needed to reach the target recall, or 0 if it is unreachable.

    ``collisions`` holds one bit per simulated pair for each panel and band.
    """
    num_found = np.bitwise_count(
        np.bitwise_or.accumulate(np.bitwise_or.reduce(collisions))
    ).sum(axis=1)
    meets_recall = _TRIALS - num_found <= _BAND_MISS * _TRIALS
    return int(meets_recall.argmax()) + 1 if meets_recall.any() else 0


def _simulate_minhash_matches(
    rng: np.random.RandomState,
    length: int,
    min_similarity: float,
    gram: int,
    parts: int,
    values: int,
) -> np.ndarray:
    """Return which MinHash values match in simulated pairs with the maximum allowed edits at random positions."""
    ngram_counts = np.full(_TRIALS, length + gram - 1)
    matches = []
    for start, end in split_by_size(ngram_counts + values, _CHARS_PER_BATCH):
        is_edited = rng.random_sample((end - start, length)).argsort() < round(
            (1 - min_similarity) * length, 6
        )
        cumulative_edits = np.pad(is_edited, [(0, 0), (gram, gram - 1)]).cumsum(axis=1)
        ngram_changed = (
            cumulative_edits[:, gram:] != cumulative_edits[:, :-gram]
        ).ravel()
        hashes, deltas = rng.randint(
            2**32, size=(2, len(ngram_changed)), dtype=np.uint32
        )
        original, edited = (
            _compute_minhashes(ngram_hashes, ngram_counts[start:end], parts, values)
            for ngram_hashes in (hashes, hashes + ngram_changed * deltas)
        )
        matches.append(original == edited)
    return np.concatenate(matches, axis=1)


def _compute_signatures(
    texts: pa.Array, lengths: np.ndarray, config: LshConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MinHash signatures as low bytes (one row per string) and high bytes (one column per string)."""
    low_bytes = np.empty((len(texts), config.values), np.uint8)
    high_bytes = np.empty((config.values, len(texts)), np.uint8)
    for start, end in split_by_size(lengths + config.values, _CHARS_PER_BATCH):
        hashes = _hash_ngrams(_to_python_strings(texts[start:end]), config.gram)
        minhashes = _compute_minhashes(
            hashes, lengths[start:end] + config.gram - 1, config.parts, config.values
        )
        low_bytes[start:end], high_bytes[:, start:end] = (
            minhashes.astype(np.uint8).T,
            minhashes >> 8,
        )
    return low_bytes, high_bytes


def _hash_ngrams(texts: list[str], gram: int) -> np.ndarray:
    """Return a flat array of n-gram hashes. Strings are padded so that every character is in equally many n-grams."""
    hashes = to_code_points(("\0" * (gram - 1)).join(["", *texts, ""]))
    span = 1
    multipliers = iter(_HASH_MULTIPLIERS.astype(np.uint32))
    while span < gram:
        step = min(span, gram - span)
        combined = hashes[:-step] * next(multipliers)
        combined += hashes[step:]
        hashes, span = combined, span + step
    hashes = hashes * next(multipliers)
    hashes ^= hashes >> 16
    hashes *= next(multipliers)
    return hashes


def _compute_minhashes(
    hashes: np.ndarray, ngram_counts: np.ndarray, parts: int, values: int
) -> np.ndarray:
    """Return one column of MinHash values per string, with the values of its parts interleaved.

    ``ngram_counts`` gives the number of ``hashes`` per string. This is densified one-permutation hashing: each n-gram
    goes to a single bin, and an empty bin copies the first non-empty one in a probe order shared by all strings. The
    match probability is the same as with a separate permutation per value (Shrivastava, 2017).
    """
    bins = values // parts
    num_strings = len(ngram_counts)
    part_sizes = np.diff(ngram_counts[:, None] * np.arange(parts + 1) // parts).ravel()
    indices = (
        np.arange(parts * num_strings, dtype=np.uint32)
        .reshape(parts, num_strings)
        .T.repeat(part_sizes)
    )
    indices += ((hashes >> _ORDER_BITS) * bins >> 32 - _ORDER_BITS) * (
        parts * num_strings
    )
    minhashes = np.full((bins, parts * num_strings), _EMPTY_BIN)
    np.minimum.at(
        minhashes.ravel(), indices.astype(np.intp), hashes & 2**_ORDER_BITS - 1
    )
    for bit, sources in enumerate(_get_densification_sources(bins), _ORDER_BITS):
        if minhashes.max() < _EMPTY_BIN:
            break
        fill_values = minhashes.take(sources, 0)
        fill_values |= 1 << bit
        np.minimum(minhashes, fill_values, out=minhashes)
    return minhashes.astype(np.uint16).reshape(values, num_strings)


@lru_cache
def _get_densification_sources(bins: int) -> np.ndarray:
    """Return, for each densification pass, the source bin that each bin copies if it is still empty."""
    return np.random.RandomState(0).random_sample((32 - _ORDER_BITS, bins)).argsort()


def _iter_panels(
    low_bytes: np.ndarray, high_bytes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each panel's values (one column per string) and its prefilter's low bytes (one row per string).

    Values are mixed with a per-position multiplier, so a band's key is the sum of its values. Both buffers are
    overwritten on the next iteration.
    """
    panel = np.empty((_PANEL_SIZE, len(low_bytes)), np.uint16)
    prefilter = low_bytes[:, :_PANEL_SIZE].copy()
    for offset in range(0, len(high_bytes), _PANEL_SIZE):
        np.left_shift(
            high_bytes[offset : offset + _PANEL_SIZE], 8, out=panel, dtype=np.uint16
        )
        for start in range(0, len(low_bytes), _ROWS_AT_ONCE):
            panel[:, start : start + _ROWS_AT_ONCE] |= prefilter[
                start : start + _ROWS_AT_ONCE
            ].T.copy()
        panel *= _HASH_MULTIPLIERS.astype(np.uint16)[:, None]
        next_offset = (offset + _PANEL_SIZE) % len(high_bytes)
        prefilter[:] = low_bytes[:, next_offset : next_offset + _PANEL_SIZE]
        yield panel, prefilter


def _agreements(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    match_bits = np.empty((len(left), values.shape[1] // 8), np.uint8)
    batch_size = _VALUES_PER_BATCH // values.shape[1]
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        match_bits[batch].ravel()[:] = np.packbits(
            values.take(left[batch], 0) == values.take(right[batch], 0)
        )
    return (
        np.bitwise_count(match_bits.view(np.uint32))
        .T.astype(np.uint16, order="C")
        .sum(0, np.uint16)
    )


def _iter_bucket_batches(
    panel: np.ndarray, bands: np.ndarray, rows: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield cache-sized batches of ``rows``, each with its ``_build_band_buckets`` result for a group of bands.

    Bands are grouped by their first value, and rows are partitioned by that value. Rows with equal values keep their
    order.
    """
    if not bands.size:
        members = np.arange(len(rows) - 1)
        yield [rows, members, np.full_like(members, len(members)), members == 0]
        return
    for band_group in np.split(
        bands, find_run_bounds(run_start_mask(bands[:, 0]))[0][1:]
    ):
        partition_ids = panel[band_group[0, 0]].astype(np.uint8).take(rows)
        partitioned_rows = rows.take(partition_ids.argsort(kind="stable"))
        partition_sizes = np.bincount(partition_ids)
        value_indices, band_group = np.unique(band_group, return_inverse=True)
        values = np.empty((len(value_indices), len(rows)), panel.dtype)
        offsets = sizes_to_offsets(partition_sizes).tolist()
        for value_index, value_row in zip(value_indices, values):
            panel[value_index].take(partitioned_rows, out=value_row, mode="wrap")
        for start, end in split_by_size(partition_sizes, _ROWS_AT_ONCE):
            batch = slice(offsets[start], offsets[end])
            yield [
                partitioned_rows[batch],
                *_build_band_buckets(values[:, batch].copy(), band_group),
            ]


def _build_band_buckets(values: np.ndarray, bands: np.ndarray) -> list[np.ndarray]:
    """Bucket strings by band key, with one string per bucket as its representative.

    Returns the other members sorted by bucket and row, each member's representative, and a mask of bucket starts.
    Every string writes its index to its key's hash table slot and reads it back, so only those that read a different
    index need sorting. Hash collisions only add candidates.
    """
    num_rows = values.shape[1]
    keys = values.take(bands[:, 0], 0)
    for column in bands.T[1:]:
        keys += values.take(column, 0)
    row_ids = np.arange(num_rows, dtype=np.min_scalar_type(num_rows))
    tables = np.empty(_TABLES << 16, row_ids.dtype)
    representatives = np.empty(keys.shape, row_ids.dtype)
    # The first value, shared by all these bands, selects the table. Each key overwrites the low bits of the slot.
    slots = values[bands[0, 0]].astype("<i8") % _TABLES << 16
    slot_low_bits = slots.view("<u2")[::4]
    for band_keys, band_representatives in zip(keys, representatives):
        slot_low_bits[:] = band_keys
        tables[slots] = row_ids
        tables.take(slots, out=band_representatives, mode="wrap")
    (indices,) = (representatives != row_ids).ravel().nonzero()
    # Each entry packs (band, representative, row) into one integer.
    row_bits = num_rows.bit_length()
    representatives = representatives.take(indices)
    indices = indices.astype(_choose_sort_dtype(len(bands) << 2 * row_bits))
    band_ids = indices // num_rows
    entries = np.sort(
        (band_ids << row_bits | representatives) << row_bits
        | indices - band_ids * num_rows
    )
    buckets = entries >> row_bits
    row_mask = (1 << row_bits) - 1
    return [
        (entries & row_mask).astype(np.intp),
        (buckets & row_mask).astype(np.intp),
        run_start_mask(buckets),
    ]


def _kinds(
    rows: np.ndarray, roots: np.ndarray, exclusion_masks: np.ndarray
) -> np.ndarray:
    """Label rows by connected component or lowest exclusion bit. Rows with the same label need no comparison."""
    roots = roots.take(rows).astype(np.int32)
    exclusion_masks = exclusion_masks.take(rows).astype(np.int32)
    return np.where(
        (roots == rows) & (exclusion_masks > 0),
        -(exclusion_masks & -exclusion_masks),
        roots,
    )


def _iter_candidate_stages(
    rows: np.ndarray,
    representatives: np.ndarray,
    is_bucket_start: np.ndarray,
    labels: np.ndarray,
    refresh_labels: Callable[[], np.ndarray],
) -> Iterator[Iterator[Pairs]]:
    """Yield the candidate pairs from ``_build_band_buckets`` in stages. Each stage must be consumed before the next.

    When there are many pairs, those with representatives and adjacent rows come first, and ``refresh_labels`` verifies
    them and returns the updated labels. This connects a large group of near-duplicates, so it yields no further pairs.
    """
    left, right = _filter_by_mask(
        labels.take(rows) != labels.take(representatives), rows, representatives
    )
    batches = (
        slice(start, start + _PAIRS_AT_ONCE)
        for start in range(0, len(left), _PAIRS_AT_ONCE)
    )
    representative_pairs = [[left[batch], right[batch]] for batch in batches]
    rows, is_bucket_start = _filter_by_mask(
        ~(is_bucket_start & np.append(is_bucket_start[1:], True)), rows, is_bucket_start
    )
    starts = _find_run_ends(is_bucket_start | run_start_mask(labels.take(rows)))
    ends = _find_run_ends(is_bucket_start)
    if (ends - starts).sum() > 64 * len(representatives):
        yield chain(
            representative_pairs,
            _iter_range_pairs(rows, starts, np.minimum(starts + 1, ends)),
        )
        representative_pairs = []
        labels = refresh_labels().take(rows)
        order = np.lexsort((labels, ends))
        rows = rows[order]
        starts = _find_run_ends(is_bucket_start | run_start_mask(labels[order]))
    yield chain(representative_pairs, _iter_range_pairs(rows, starts, ends))


def _iter_range_pairs(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[Pairs]:
    """Pair each ``rows[i]`` with every row in ``rows[starts[i]:ends[i]]``, yielding batches of bounded size."""
    counts = ends - starts
    offsets = sizes_to_offsets(counts)
    shifts = starts - offsets[:-1]
    batch_bounds = offsets.searchsorted(
        [*range(0, offsets[-1], _PAIRS_AT_ONCE), offsets[-1]]
    )
    for start, end in pairwise(dict.fromkeys(batch_bounds.tolist())):
        indices = shifts[start:end].repeat(counts[start:end])
        indices += np.arange(offsets[start], offsets[end])
        yield [rows[start:end].repeat(counts[start:end]), rows.take(indices)]


def _prefilter_pairs(
    candidate_batches: Iterator[Pairs], prefilter: np.ndarray, min_matches: int
) -> Iterator[Pairs]:
    """Yield the pairs that match on at least ``min_matches`` of the ``prefilter`` values."""
    for left, right in candidate_batches:
        match_bits = np.packbits(
            prefilter.take(left, 0) == prefilter.take(right, 0), bitorder="little"
        )
        yield _filter_by_mask(
            np.bitwise_count(match_bits.view(np.uint32)) >= min_matches, left, right
        )


def _deduplicate_pairs(left: np.ndarray, right: np.ndarray, count: int) -> Pairs:
    """Deduplicate and sort pairs of row indices below ``count``."""
    row_bits = count.bit_length()
    pairs = _sorted_unique(
        (left << row_bits | right).astype(_choose_sort_dtype(1 << 2 * row_bits))
    )
    return [pairs >> row_bits, pairs & (1 << row_bits) - 1]


def _choose_sort_dtype(upper_bound: int) -> type:
    """Return a dtype for integers below ``upper_bound``, preferring 32 bits because they sort much faster."""
    return np.uint32 if upper_bound <= 2**32 else np.int64


def _sorted_unique(numbers: np.ndarray) -> np.ndarray:
    """Return the distinct values using a single sort, which is faster than the hash table in ``np.unique``."""
    numbers = np.sort(numbers)
    return _filter_by_mask(run_start_mask(numbers), numbers)[0]


def _coalesce_batches(
    batches: Iterator[list[np.ndarray]], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches until they have at least ``min_rows`` rows. The last may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch[0])
        if num_rows >= min_rows:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, num_rows = [], 0
    if num_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _merge_sorted(existing: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays."""
    return np.insert(existing, np.searchsorted(existing, new), new)


def _filter_by_mask(mask: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Filter each column by ``mask``. Boolean indexing is much slower when about half of the rows are selected."""
    (indices,) = mask.nonzero()
    return [column.take(indices) for column in columns]


def _to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to a list like ``to_pylist``, but without creating an Arrow scalar per string."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _find_run_ends(is_run_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's run, given a mask of run starts."""
    return np.flatnonzero(np.append(is_run_start, True)).take(
        is_run_start.astype(np.intp).cumsum()
    )
