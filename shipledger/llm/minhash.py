"""MinHash signatures of word shingles, and candidate pair pruning by estimated Jaccard similarity."""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from shipledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_ragged_bytes,
    mix64,
)
from shipledger.llm.words import TokenizedTexts

_MINHASH_DTYPE = np.dtype("<u2")
_VALUES_PER_STEP = 32


def compute_signatures(
    words: TokenizedTexts, shingle_size: int, length: int
) -> pa.Array:
    """Compute a binary signature of ``length`` MinHash values per text. Texts without words get all zeros.

    Values are truncated to 16 bits, which can add matches through collisions but never removes a true match.
    """
    hashes, shingle_starts = words.shingles(shingle_size, keep_short=True)
    odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(words.counts)
    starts = np.searchsorted(shingle_starts, words.offsets[non_empty])
    multipliers = mix64(
        np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).astype(np.uint32) | np.uint32(1)
    minhashes = np.zeros((len(words.counts), length), np.uint64)
    minhashes[non_empty] = np.stack(
        [np.minimum.reduceat(odd_hashes * m, starts) for m in multipliers], axis=1
    )
    return to_binary_array(
        mix64(minhashes).astype(_MINHASH_DTYPE), np.arange(len(minhashes) + 1) * length
    )


def to_signature_matrix(column: pa.Array) -> np.ndarray:
    return to_ragged_bytes(column)[0].view(_MINHASH_DTYPE).reshape(len(column), -1)


def compute_band_keys(signature_col: str, n_bands: int, rows_per_band: int) -> Column:
    """Hash each LSH band. Texts with similarity s share a given band key with probability ``s ** rows_per_band``."""
    size = rows_per_band * _MINHASH_DTYPE.itemsize
    return array(
        *(
            xxhash64(lit(band), substring(signature_col, band * size + 1, size))
            for band in range(n_bands)
        )
    )


class BayesianPruner:
    """Prunes pairs as soon as they are unlikely to reach a similarity threshold (Satuluri and Parthasarathy, 2012).

    Given m matches among n hashes and a uniform prior, the posterior of the similarity is Beta(m + 1, n - m + 1).
    Its tail probability above the threshold t is P(Binomial(n + 1, t) <= m), which increases with m. Each step
    therefore has a minimum match count at which that probability is at least the tolerance.
    """

    def __init__(self, length: int, threshold: float, tolerance: float):
        prefix_lengths = [*range(_VALUES_PER_STEP, length, _VALUES_PER_STEP), length]
        self.least_agreements = {
            n: min(bisect_left(compute_posteriors(n, threshold), tolerance), n)
            for n in prefix_lengths
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass every pruning step. Each step compares only the remaining pairs."""
        n_matches = np.zeros(len(left), np.int64)
        start = 0
        for end, min_matches in self.least_agreements.items():
            n_matches += np.count_nonzero(
                signatures[left, start:end] == signatures[right, start:end], axis=1
            )
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
            start = end
        return left, right


def compute_posteriors(n_hashes: int, threshold: float) -> list[float]:
    """Return the posterior P(similarity >= ``threshold``) for each match count from 0 to ``n_hashes``."""
    trials = n_hashes + 1
    pmf = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(trials)
    )
    return list(accumulate(pmf))
