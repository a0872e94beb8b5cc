"""Content-defined chunking: split texts into phrases using only nearby bytes, so identical passages split the same way."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shipledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_ragged_bytes,
    pack_byte_ngrams,
    run_start_mask,
    hash_spans,
)

_POSITION_MASK = np.uint64(2**32 - 1)
# Positions per block, chosen so that their hashes fit in the CPU cache.
_BLOCK_SIZE = 2**14


class Phrases:
    """Content-defined chunks (phrases) of a batch of texts, used to find identical windows of ``window_size`` bytes.

    Each position selects an anchor (minimizer): the byte n-gram with the smallest hash among roughly the next
    ``window_size / 3`` positions (winnowing; Schleimer, Wilkerson and Aiken, 2003). A phrase runs from one anchor to
    the end of the next. The anchors determined entirely by a window's bytes span at least one phrase. That span is the
    window's core, and identical windows have identical cores. A window is identified by its start position.

    All positions are offsets into ``data``. For each phrase:

    - ``start`` and ``end`` are its byte range, ``next_start`` is its second anchor, and ``text_of`` is its text index;
    - windows in ``[leads_from, leads_until)`` have cores that begin with this phrase;
    - windows before ``closes_until`` have cores that end with this phrase or an earlier one.
    """

    def __init__(self, texts: pa.Array, window_size: int):
        self.data, self.text_starts = to_ragged_bytes(texts)
        ngram_size = min(8, window_size // 2)
        num_candidates = max(1, (window_size - ngram_size + 1) // 3)
        lookahead_bytes = num_candidates + ngram_size - 1

        minimizers = _compute_minimizers(self.data, ngram_size, num_candidates)
        has_full_window = np.diff(self.text_starts) >= window_size
        last_valid_positions = self.text_starts[1:] - lookahead_bytes
        is_run_start = run_start_mask(minimizers)
        is_run_start[self.text_starts[:-1][has_full_window]] = True
        run_starts = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(self.text_starts, run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts, len(minimizers))[1:],
            last_valid_positions[text_idx] + 1,
        )
        is_valid = has_full_window[text_idx] & (run_starts < run_ends)
        run_starts = run_starts[is_valid]
        run_ends = run_ends[is_valid]
        text_idx = text_idx[is_valid]
        anchors = (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)

        start_idx = np.flatnonzero(text_idx[:-1] == text_idx[1:])
        self.text_of = text_idx[start_idx]
        self.start = anchors[start_idx]
        self.next_start = anchors[start_idx + 1]
        self.end = self.next_start + ngram_size
        self.leads_from = run_starts[start_idx]
        self.leads_until = run_ends[start_idx]
        self.closes_until = run_ends[start_idx + 1] - (window_size - lookahead_bytes)
        self.offsets = np.searchsorted(self.text_of, np.arange(len(texts) + 1))

    def symbols(self) -> np.ndarray:
        """Return the hash of each phrase."""
        return hash_spans(self.data, self.start, self.end).view(np.int64)

    def cores(self, window_starts: np.ndarray) -> np.ndarray:
        """Return the hash of each window's core."""
        first = np.searchsorted(self.leads_from, window_starts, "right") - 1
        last = np.searchsorted(self.closes_until, window_starts, "right")
        return hash_spans(self.data, self.start[first], self.end[last]).view(np.int64)


def _compute_minimizers(
    data: np.ndarray, ngram_size: int, num_candidates: int
) -> np.ndarray:
    """Return the sliding minimum hash over ``num_candidates`` n-grams, with its position in the low 32 bits."""
    minimizers = np.empty(max(len(data) - num_candidates + 1, 0), np.uint64)
    for start in range(0, len(minimizers), _BLOCK_SIZE):
        end = min(start + _BLOCK_SIZE + num_candidates - 1, len(data))
        hashes = pack_byte_ngrams(data[start : end + ngram_size], ngram_size)[
            : end - start
        ]
        hashes += GOLDEN_RATIO_64
        hashes *= GOLDEN_RATIO_64
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(start, end, dtype=np.uint64)
        width = 1
        while width < num_candidates:
            stride = min(width, num_candidates - width)
            hashes = np.minimum(hashes[:-stride], hashes[stride:])
            width += stride
        minimizers[start : start + _BLOCK_SIZE] = hashes
    return minimizers
