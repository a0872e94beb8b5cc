"""Tokenize batches of texts into words.

A word is a run of ASCII letters, digits and non-ASCII characters. Only the letters A to Z are lowercased.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from shipledger.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    hash_spans,
)

WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into both ``raw``, the concatenated texts with a space after each, and
    ``folded``, a normalized copy in which letters are lowercased and every non-word byte is a space.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = to_ragged_bytes(texts)
        self.raw = np.insert(data, text_offsets[1:], _SPACE)
        self.text_starts = text_offsets + np.arange(len(text_offsets))
        self.folded = np.frombuffer(
            self.raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        word_boundaries = np.flatnonzero(np.diff(self.folded != _SPACE, prepend=False))
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.folded, self.starts, self.ends)

    @cached_property
    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """The words as a ragged array of bytes, each followed by one space."""
        keep_mask = self.folded != _SPACE
        keep_mask[self.ends] = True
        return self.folded[keep_mask], sizes_to_offsets(self.ends - self.starts + 1)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each occurrence's index into them."""
        words = to_binary_array(
            self.folded[self.folded != _SPACE],
            sizes_to_offsets(self.ends - self.starts),
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary.cast(pa.large_string()), encoded.indices.to_numpy()

    def shingles(
        self, size: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every shingle of ``size`` consecutive words within a text.

        With ``keep_short``, a non-empty text with fewer than ``size`` words produces a single shingle.
        """
        shingle_counts = np.maximum(
            self.counts - size + 1, (self.counts > 0) & keep_short
        )
        shingle_starts = concat_ranges(self.offsets[:-1], shingle_counts)
        return (
            hash_spans(
                self.hashes,
                shingle_starts,
                shingle_starts
                + np.repeat(np.minimum(self.counts, size), shingle_counts),
            ),
            shingle_starts,
        )
