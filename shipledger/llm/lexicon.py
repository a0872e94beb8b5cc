"""Fuzzy matching against a lexicon of toxic terms, and text features derived from the hits and their context."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shipledger.llm.arrays import coverage_mask, sizes_to_offsets
from shipledger.llm.levenshtein import LexiconAutomaton
from shipledger.llm.words import TokenizedTexts

# Cues for reported speech or mentions of a word, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote writes called quoted quote word term slur insult
    sagte schrieb nannte zitat wort begriff
    dit écrit traité citation mot terme
    dijo escribió llamó palabra término
""".split()
SECOND_PERSON_WORDS = """
    you your yourself
    du dich dir dein deine
    tu toi vous
    tú eres usted
""".split()

CONTEXT_WINDOW_WORDS = 5
# Context multipliers for a hit's score. The default is 1.
_IN_QUOTES, _REPORTED, _ADDRESSED = 0.2, 0.4, 1.5

_QUOTATION_PATTERN = re.compile(rb'"[^"\n]*"')
_MAX_QUOTATION_BYTES = 400


class LexiconHits(NamedTuple):
    """Lexicon matches for a batch of texts as parallel arrays, plus the word count of each text."""

    text: np.ndarray
    position: np.ndarray
    word: pa.Array
    term: np.ndarray
    edits: np.ndarray
    strength: np.ndarray
    context: np.ndarray
    lengths: np.ndarray

    def features(self) -> np.ndarray:
        """Return each text's maximum hit score and its log-scaled total score, density and quotation discount."""
        scores = self.strength * self.context
        n_texts = len(self.lengths)
        max_score = np.zeros(n_texts)
        np.maximum.at(max_score, self.text, scores)
        total_score = np.bincount(self.text, scores, n_texts)
        quote_discount = np.bincount(
            self.text, np.maximum(self.strength - scores, 0), n_texts
        )
        density = 100 * total_score / (self.lengths + 20)
        return np.column_stack(
            [
                max_score,
                np.log1p(total_score),
                np.log1p(density),
                np.log1p(quote_discount),
            ]
        )


def max_edit_distance(term: str) -> int:
    """Return a term's edit limit. Short terms must match exactly to avoid false positives on benign words."""
    return (len(term) >= 4) + (len(term) >= 9)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts after lowercasing them and normalizing Unicode quotes, punctuation and spaces."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    return TokenizedTexts(
        pc.replace_substring_regex(
            normalized, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]", " "
        )
    )


class Lexicon:
    """Toxic terms, with counts of the toxic and clean training texts that contain each matching spelling.

    A spelling's ``strength`` measures how far its toxic rate exceeds ``base_rate``, the rate for an arbitrary word,
    so a benign word that resembles a term has zero strength. Rare and unseen variants are smoothed toward the rate
    of the term's other variants.
    """

    def __init__(
        self,
        terms: Sequence[str],
        spelling_counts: Mapping[str, tuple[int, int]],
        base_rate: float,
    ):
        self.terms = list(terms)
        self._spellings = pa.array(list(spelling_counts), pa.large_string())
        self._sightings = np.array([*spelling_counts.values(), (0, 0)], float)
        self._base_rate = base_rate

        term_ids, edits = build_automaton(self.terms).nearest(self._spellings)
        is_variant = (term_ids >= 0) & (edits > 0)
        n_toxic, n_clean = self._sightings[:-1][is_variant].T
        rate_sums = np.bincount(
            term_ids[is_variant], n_toxic / (n_toxic + n_clean), len(terms)
        )
        self._variant_rate = (rate_sums + 1) / (
            np.bincount(term_ids[is_variant], minlength=len(terms)) + 1
        )

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return build_automaton(self.terms)

    def hits(self, texts: pa.Array, labels: np.ndarray | None = None) -> LexiconHits:
        """Find and score lexicon matches. For training texts, pass ``labels`` to use leave-one-out counts."""
        words = tokenize_normalized(texts)
        vocabulary, word_ids = words.vocabulary()
        term_ids, edits = self._automaton.nearest(vocabulary)
        hit_idx = np.flatnonzero((term_ids >= 0)[word_ids])
        vocab_idx, text_idx = word_ids[hit_idx], words.text_of[hit_idx]

        n_toxic, n_clean = self._sightings[
            pc.index_in(vocabulary, self._spellings).fill_null(-1).to_numpy()[vocab_idx]
        ].T
        if labels is not None:
            n_toxic = n_toxic - labels[text_idx]
            n_clean = n_clean - (1 - labels[text_idx])
        prior = np.where(
            edits[vocab_idx] == 0, 1, self._variant_rate[term_ids[vocab_idx]]
        )
        excess = ((n_toxic + prior) / (n_toxic + n_clean + 1) - self._base_rate) / (
            1 - self._base_rate
        )

        hit_idx, vocab_idx, text_idx, strength = (
            col[excess > 0] for col in (hit_idx, vocab_idx, text_idx, excess**2)
        )
        context = _compute_context_scores(words, vocabulary, word_ids, hit_idx)
        position = hit_idx - words.offsets[text_idx]
        word = vocabulary.take(vocab_idx)
        return LexiconHits(
            text_idx,
            position,
            word,
            term_ids[vocab_idx],
            edits[vocab_idx],
            strength,
            context,
            words.counts,
        )


def build_automaton(terms: Sequence[str]) -> LexiconAutomaton:
    return LexiconAutomaton(terms, [max_edit_distance(term) for term in terms])


def _compute_context_scores(
    words: TokenizedTexts,
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    hit_idx: np.ndarray,
) -> np.ndarray:
    """Return each hit's context multiplier: below 1 for quoted or reported speech, above 1 for direct address."""
    text_idx = words.text_of[hit_idx]
    window_start = np.maximum(hit_idx - CONTEXT_WINDOW_WORDS, words.offsets[text_idx])
    window_end = np.minimum(
        hit_idx + CONTEXT_WINDOW_WORDS + 1, words.offsets[text_idx + 1]
    )

    def has_cue(cues: Sequence[str]) -> np.ndarray:
        is_cue = pc.is_in(vocabulary, pa.array(cues, vocabulary.type)).to_numpy(
            zero_copy_only=False
        )
        prefix_sums = sizes_to_offsets(is_cue[word_ids])
        return prefix_sums[window_end] > prefix_sums[window_start]

    raw = words.raw.tobytes()
    quote_spans = [
        match.span()
        for i in np.unique(text_idx)
        for match in _QUOTATION_PATTERN.finditer(raw, *words.text_starts[i : i + 2])
        if len(match[0]) <= _MAX_QUOTATION_BYTES
    ]
    is_quoted = coverage_mask(
        *np.array(quote_spans, np.int64).reshape(-1, 2).T, len(raw)
    )[words.starts[hit_idx]]
    is_direct_address = has_cue(SECOND_PERSON_WORDS) & ~is_quoted
    discount_factor = np.where(is_quoted, _IN_QUOTES, 1) * np.where(
        has_cue(REPORTING_WORDS), _REPORTED, 1
    )
    return np.where(is_direct_address, _ADDRESSED, discount_factor)
