"""Levenshtein distance for string pairs, and batched fuzzy matching of words against a lexicon."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shipledger.llm.arrays import (
    to_ragged_bytes,
    to_code_points,
    split_by_size,
    sizes_to_offsets,
)

_DEAD, _START = 0, 1
_UNEXPLORED = -1
_MAX_STATES = 100_000
# Up to this many pairs, the scalar implementation is faster than the vectorized one.
_MAX_SCALAR_PAIRS = 24
_COLUMNS_PER_BATCH = 128
_CHARS_PER_BATCH = 2**15
_MAX_CHAR_POSITIONS = 2**22
# Stripping a shorter common prefix or suffix costs more than comparing it.
_MIN_COMMON_AFFIX_LENGTH = 12
# Enough bits to distinguish a space and the letters a to z.
_PREFILTER_CHAR_BITS = 5
# A segment is about as long as the edit limit. Unrelated strings exceed the limit within this many segments.
_PREFILTER_SEGMENTS = 2
# Below this many pairs, it is faster to skip the prefilter and run only the exact check.
_MIN_PREFILTER_PAIRS = 512
_ALL_PAIRS_MASK = ~np.uint64(0)


class LexiconAutomaton:
    """A lazily built DFA for the intersection of Levenshtein automata with a trie of terms.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit count. A node is
    pruned once that count exceeds the limit of every term in its subtree. States are built on first use and cached,
    after which each character costs one table lookup regardless of lexicon size.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        self._letters = np.unique(to_code_points("\0" + "".join(terms)))
        self._max_edits = max_edits
        self._children: list[dict[int, int]] = [{}]
        self._allowance = [max(max_edits, default=0)]
        self._term_at: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget()

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term and its edit distance for each word.

        The index is -1 if no term matches within its own edit limit. Ties go to the lowest index.
        """
        if len(self._states) > _MAX_STATES:
            self._forget()
        lengths = pc.utf8_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        symbols = self._symbols(to_ragged_bytes(words)[0].tobytes().decode())
        states = np.full(len(words), _START)
        active, position = np.flatnonzero(lengths), 0
        while len(active):
            states[active] = self._advance(
                states[active], symbols[offsets[active] + position]
            )
            position += 1
            active = active[(states[active] != _DEAD) & (lengths[active] > position)]
        edits, term_ids = self._verdicts[states].T
        return term_ids, edits

    def _symbols(self, text: str) -> np.ndarray:
        """Map each character to its index in the lexicon's alphabet, or to 0 if it is not in the alphabet."""
        code_points = to_code_points(text)
        indices = np.searchsorted(self._letters, code_points, "right") - 1
        return np.where(self._letters[indices] == code_points, indices, 0)

    def _insert(self, number: int, term: str) -> None:
        node = 0
        for symbol in self._symbols(term).tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._allowance.append(0)
            self._allowance[node] = max(self._allowance[node], self._max_edits[number])
        self._term_at.setdefault(node, number)

    def _forget(self) -> None:
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._table = np.full((2, len(self._letters)), _UNEXPLORED, np.int32)
        self._verdicts = np.zeros((2, 2), np.int64)
        self._state_of([])
        self._state_of([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        unexplored = self._table[states, symbols] == _UNEXPLORED
        for state, symbol in set(
            zip(states[unexplored].tolist(), symbols[unexplored].tolist())
        ):
            frontier = []
            for node, edits in zip(*self._states[state]):
                frontier.append((node, edits + 1))
                frontier += [
                    (child, edits + (label != symbol))
                    for label, child in self._children[node].items()
                ]
            next_state = self._state_of(frontier)
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state ID for the epsilon closure of ``frontier`` (deleting characters from a term)."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                if edits < self._allowance[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(zip(*sorted(min_edits.items())))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNEXPLORED)]
                )
                self._verdicts = np.concatenate([self._verdicts, self._verdicts])
            matches = [
                (edits, self._term_at[node])
                for node, edits in min_edits.items()
                if node in self._term_at
            ]
            self._verdicts[state_id] = min(
                (m for m in matches if m[0] <= self._max_edits[m[1]]), default=(0, -1)
            )
        return state_id


def within_edits(one: str, other: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``.

    Only the diagonal band of the dynamic programming (DP) matrix reachable within ``limit`` edits is computed.
    Values never decrease along the diagonal of the final cell, which often allows an early exit.
    """
    length_diff = abs(len(one) - len(other))
    if length_diff > limit:
        return False
    shorter, longer = sorted(_strip_common_affixes(one, other), key=len)
    slack, char_masks = (limit - length_diff) // 2, {}
    # Track rows ``top`` to ``bottom`` of column ``end``. ``top_score`` is the value of the first cell, and ``vp`` and
    # ``vn`` are bit vectors of the positive and negative vertical deltas.
    top = bottom = end = top_score = vp = vn = 0
    edits = length_diff
    while edits <= limit < edits + len(shorter) - end:
        start = end
        end = min(end + _COLUMNS_PER_BATCH, len(shorter))
        shift, new_chars = (
            max(start - slack, 0) - top,
            longer[bottom : end + length_diff + slack],
        )
        top_score += _sum_vertical_deltas(vp, vn, shift) + end - start
        top += shift
        char_masks = {
            char: shifted
            for char, mask in char_masks.items()
            if (shifted := mask >> shift)
        }
        for char, mask in _build_char_bitmasks(new_chars).items():
            char_masks[char] = char_masks.get(char, 0) | mask << (bottom - top)
        vp = vp >> shift | ((1 << len(new_chars)) - 1) << (bottom - top)
        bottom += len(new_chars)
        vp, vn = _last_column(
            char_masks, shorter[start:end], vp, vn >> shift, bottom - top
        )
        edits = top_score + _sum_vertical_deltas(vp, vn, end + length_diff - top)
    return edits <= limit


def pairs_within_edits(
    left: list[str], right: list[str], limits: np.ndarray
) -> np.ndarray:
    """Evaluate ``within_edits`` for many pairs, vectorizing the DP for those that cheap bounds cannot resolve."""
    if not left:
        return np.zeros(0, bool)
    texts = list(chain.from_iterable(map(_strip_common_affixes, left, right)))
    lengths = np.fromiter(map(len, texts), int, len(texts))
    symbols = _letters(to_code_points("".join(texts)))
    offsets = sizes_to_offsets(lengths)
    n_symbols = int(symbols.max(initial=0)) + 1
    if len(left) * n_symbols > _MAX_CHAR_POSITIONS:
        halves = slice(len(left) // 2), slice(len(left) // 2, None)
        return np.concatenate(
            [
                pairs_within_edits(left[half], right[half], limits[half])
                for half in halves
            ]
        )
    # One edit changes the sum of the bag distance and the length difference by at most 2.
    is_candidate = (
        _compute_bag_distance(symbols, offsets, n_symbols)
        + abs(lengths[::2] - lengths[1::2])
        <= 2 * limits
    )
    is_match, pending = _check_edit_limits_batch(
        symbols, lengths, np.where(is_candidate, limits, -1)
    )
    is_match[pending] = [
        within_edits(*texts[2 * pair : 2 * pair + 2], int(limits[pair]))
        for pair in pending
    ]
    return is_match


def may_be_within_edits(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Prefilter row pairs, returning False for most that exceed their ``limits``, with no false negatives.

    Avoids creating Python strings. Only the low bits of each character are compared, which can only underestimate
    the distance. Small batches are not filtered.
    """
    if len(limits) < _MIN_PREFILTER_PAIRS:
        return np.ones(len(limits), bool)
    interleaved = texts.take(np.column_stack([left, right]).ravel())
    (data, _), lengths = (
        to_ragged_bytes(interleaved),
        pc.utf8_length(interleaved).to_numpy(),
    )
    if len(data) > lengths.sum():
        # Keep the last byte of each character: the one not followed by a UTF-8 continuation byte.
        data = data[np.append(data[1:].view(np.int8) >= -64, True)]
    return _check_edit_limits_batch(
        data & 2**_PREFILTER_CHAR_BITS - 1, lengths, limits, _PREFILTER_SEGMENTS
    )[0]


def edit_distance(one: str, other: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    return len(other) + _sum_vertical_deltas(
        *_last_column(
            _build_char_bitmasks(one), other, (1 << len(one)) - 1, 0, len(one)
        ),
        len(one),
    )


def _build_char_bitmasks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``text``."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(text):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    return char_masks


def _last_column(
    char_masks: dict[str, int], text: str, vp: int, vn: int, n_rows: int
) -> tuple[int, int]:
    """Advance a DP column through ``text`` and return its positive and negative vertical deltas (``vp``, ``vn``)."""
    row_mask = (1 << n_rows) - 1
    for char in text:
        eq = char_masks.get(char, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp = (vn | (d0 | vp) ^ row_mask) << 1 | 1
        vp = ((vp & d0) << 1 | (d0 | hp) ^ row_mask) & row_mask
        vn = hp & d0 & row_mask
    return vp, vn


def _sum_vertical_deltas(vp: int, vn: int, n_rows: int) -> int:
    """Sum the vertical deltas over the first ``n_rows`` rows of a DP column."""
    row_mask = (1 << n_rows) - 1
    return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _letters(code_points: np.ndarray) -> np.ndarray:
    """Encode code points as compact symbol IDs: ASCII is unchanged, and the rest are numbered from 128."""
    non_ascii = np.flatnonzero(code_points > 127)
    lookup = 127 + np.cumsum(np.bincount(code_points[non_ascii], minlength=1) > 0)
    symbols = code_points.astype(np.min_scalar_type(lookup[-1]))
    symbols[non_ascii] = lookup[code_points[non_ascii]]
    return symbols


def _compute_bag_distance(
    symbols: np.ndarray, offsets: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Compute the L1 distance between the character histograms of each pair of strings (2i, 2i + 1)."""
    distances = np.empty(len(offsets) // 2, int)
    lengths = np.diff(offsets)
    for start, end in split_by_size(
        np.diff(offsets[::2]) + n_symbols, _CHARS_PER_BATCH
    ):
        n_bins = 2 * (end - start) * n_symbols
        bin_indices = np.arange(0, n_bins, n_symbols).repeat(
            lengths[2 * start : 2 * end]
        )
        bin_indices += symbols[offsets[2 * start] : offsets[2 * end]]
        counts = np.bincount(bin_indices, minlength=n_bins).reshape(-1, n_symbols)
        distances[start:end] = abs(counts[::2] - counts[1::2]).sum(axis=1)
    return distances


def _check_edit_limits_batch(
    symbols: np.ndarray,
    lengths: np.ndarray,
    limits: np.ndarray,
    segment_budget: float = math.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the string pairs (2i, 2i + 1) that may be within their limit, and the unresolved pair indices.

    Like ``within_edits``, this computes only the reachable band and checks the diagonal of the final cell. It stops
    once at most ``_MAX_SCALAR_PAIRS`` pairs remain, or at most ``_MIN_PREFILTER_PAIRS`` after ``segment_budget``
    segments.
    """
    shorter = np.arange(0, len(lengths), 2) + (lengths[1::2] < lengths[::2])
    offsets = sizes_to_offsets(lengths)
    n_rows = lengths[shorter]
    length_diffs = abs(lengths[::2] - lengths[1::2])
    edits = length_diffs.copy()
    active = np.flatnonzero((length_diffs <= limits) & (limits < n_rows + length_diffs))
    if len(active) <= _MAX_SCALAR_PAIRS:
        return edits <= limits, active
    # Diagonals are processed in even/odd groups of two. Each string pair has ``slack`` groups before its main
    # diagonal and ``half_band`` groups in total.
    slack = (limits - length_diffs + 2) // 4
    half_band = (int(limits[active].max()) + 3) // 2
    segment_length = 2 * half_band + 4
    n_bits = max(int(symbols.max()).bit_length(), 1)
    width = segment_length + half_band
    windows = sliding_window_view(np.pad(symbols, 2 * width), width)

    def build_bit_planes(
        string_ids: np.ndarray, starts: np.ndarray, direction: int
    ) -> np.ndarray:
        """For each symbol bit and window position, build a bitset of the strings that have that bit set."""
        by_position = windows[offsets[string_ids] + starts + 2 * width].T.copy()
        # Zero-pad both strings to fill the last segment. Identical padding does not change their distance.
        by_position *= np.arange(width, dtype=np.int32)[:, None] < (
            lengths[string_ids] - starts
        ).astype(np.int32)
        return np.stack(
            [_pack_bits(by_position[::direction] & 1 << bit) for bit in range(n_bits)]
        )

    diagonals = (
        np.arange(2 * half_band + 2, dtype=np.int32).reshape(-1, 2).T.copy()[..., None]
    )
    is_negative = diagonals <= 2 * slack[active].astype(np.int32)
    pos = 0
    edge_scores = 2 * slack[active]
    deltas = _pack_bits(np.stack([is_negative, ~is_negative | (diagonals == 0)]))
    while len(active) > (
        _MAX_SCALAR_PAIRS
        if pos < segment_budget * segment_length
        else _MIN_PREFILTER_PAIRS
    ):
        row_planes = build_bit_planes(
            shorter[active], pos + slack[active] - half_band, -1
        )
        col_planes = build_bit_planes(shorter[active] ^ 1, pos - slack[active], 1)
        edge_scores = edge_scores + _unpack_bits(
            _advance(row_planes, col_planes, deltas), len(active)
        ).sum(0, np.int32)
        pos = pos + segment_length
        deltas = _unpack_bits(deltas, len(active))
        changes = (deltas[1] - deltas[0]) * (
            diagonals <= (2 * slack[active] + length_diffs[active]).astype(np.int32)
        )
        edits[active] = edge_scores + changes.sum((0, 1), np.int32)
        pending = np.flatnonzero(
            (edits[active] <= limits[active])
            & (limits < edits + n_rows + length_diffs // 2 - pos)[active]
        )
        active = active[pending]
        edge_scores = edge_scores[pending]
        deltas = _pack_bits(deltas.take(pending, -1))
    return edits <= limits, active


def _advance(
    row_planes: np.ndarray, col_planes: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Advance even and odd diagonals alternately, returning per step the pairs whose first diagonal increased.

    Each pair occupies one bit of the last axis, and ``row_planes`` holds its characters in reverse order. ``deltas``
    is updated in place: it flags whether each diagonal's latest cell is <= and >= that of the previous diagonal.
    """
    (at_most, at_least), half_band = deltas, deltas.shape[2] - 1
    even = deltas[:, 0, :-1]
    odd = deltas[:, 1, :-1]
    next_even = deltas[:, 0, 1:]
    phases = (*even, *odd), (*odd, *next_even)
    increments = np.empty(
        (row_planes.shape[1] - half_band, 2, row_planes.shape[2]), np.uint64
    )
    for step in range(len(increments)):
        rows = row_planes[:, -1 - step - half_band : -1 - step]
        for phase, (le, ge, next_le, next_ge) in enumerate(phases):
            # A diagonal increases where the characters differ and neither adjacent diagonal has a lower value.
            increased = np.bitwise_or.reduce(
                rows ^ col_planes[:, step + phase : step + phase + half_band]
            )
            increased &= le
            increased &= next_ge
            le ^= increased & ge
            ge |= increased
            next_ge ^= increased & next_le
            next_le |= increased
            increments[step, phase] = increased[0]
        # Prevent paths from entering through diagonals outside the band.
        at_most[0, 0] = at_least[0, -1] = _ALL_PAIRS_MASK
    return increments[:, 0].copy()


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Bit-pack the last axis into 64-bit words."""
    bits = np.packbits(flags, axis=-1)
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : bits.shape[-1]] = bits
    return words


def _unpack_bits(words: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, count=count).view(np.int8)


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    if (
        one[:_MIN_COMMON_AFFIX_LENGTH] != other[:_MIN_COMMON_AFFIX_LENGTH]
        and one[-_MIN_COMMON_AFFIX_LENGTH:] != other[-_MIN_COMMON_AFFIX_LENGTH:]
    ):
        return one, other
    for _ in range(2):
        prefix_length = _common_prefix(one, other)
        one = one[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    return one, other


def _common_prefix(one: str, other: str) -> int:
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if one[low:middle] == other[low:middle]
            else (low, middle - 1)
        )
    return low
