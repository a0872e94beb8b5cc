"""Train the tagger on labelled spans, and tag texts of any length using overlapping windows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shipledger.llm.arrays import (
    to_ragged_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_run_bounds,
)
from shipledger.llm.corpus import text_or_empty
from shipledger.llm.tagger import (
    TaggerWeights,
    encode_characters,
    emissions,
    fit,
    initialize_weights,
    viterbi,
)
from shipledger.llm.tasks import Columns, map_text_chunks
from shipledger.operators.frames import require_columns
from shipledger.scratch import staged_briefly

TRAINING_WINDOW_SIZE = 80

# Each window predicts the tags of its core and uses a margin on either side as context.
_CORE, _MARGIN = 320, 32
_WINDOWS_PER_BATCH = 512
_IMPOSSIBLE_SCORE = -1e6


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class SpanTagger(NamedTuple):
    kinds: Sequence[str]
    weights: TaggerWeights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, with offsets in code points.

        Each window is decoded independently. When adjacent windows disagree on their overlap, the whole run of
        conflicting windows is decoded again as a single sequence, taking each character's scores from the window
        whose core contains it.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-lengths // _CORE)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not self.kinds or not window_counts.any():
            return spans_by_text
        margin = "\0" * _MARGIN
        padded = margin + "".join(
            text.ljust(count * _CORE, "\0") + margin
            for text, count in zip(texts, window_counts)
        )
        text_indices = parent_indices(window_counts)
        window_starts = np.arange(len(text_indices)) * _CORE + text_indices * _MARGIN
        windows = sliding_window_view(encode_characters(padded), _CORE + 2 * _MARGIN)[
            window_starts
        ]

        paths = np.concatenate(
            [
                viterbi(scores, self.weights.transitions).T
                for scores in self._scores(windows)
            ]
        )
        tags = paths[:, _MARGIN:-_MARGIN].copy()
        overlap = np.arange(_MARGIN // 2, 3 * _MARGIN // 2)
        is_run_start = run_start_mask(text_indices)
        is_run_start[1:] |= (paths[:-1, _CORE + overlap] == paths[1:, overlap]).all(
            axis=1
        )
        for first, last in zip(*find_run_bounds(is_run_start)):
            if first < last:
                tags[first : last + 1] = self._reconciled(
                    windows[first : last + 1], tags[first, 0], tags[last, -1]
                )

        text_starts = sizes_to_offsets(window_counts * _CORE)
        tags = tags.ravel()
        tags[
            concat_ranges(text_starts[:-1] + lengths, window_counts * _CORE - lengths)
        ] = 0
        kind_ids = (tags + 1) // 2
        is_segment_start = run_start_mask(kind_ids) | (tags % 2 == 1)
        is_segment_start[text_starts[:-1][window_counts > 0]] = True
        first, last = find_run_bounds(is_segment_start)
        for start, end in zip(
            first[kind_ids[first] > 0].tolist(), last[kind_ids[first] > 0].tolist()
        ):
            text_index = text_indices[start // _CORE]
            text_offset = int(text_starts[text_index])
            spans_by_text[text_index].append(
                Span(
                    self.kinds[kind_ids[start] - 1],
                    start - text_offset,
                    end + 1 - text_offset,
                )
            )
        return spans_by_text

    def _scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for batch in np.array_split(windows, -(-len(windows) // _WINDOWS_PER_BATCH)):
            yield emissions(self.weights, np.ascontiguousarray(batch.T, np.intp))

    def _reconciled(
        self, windows: np.ndarray, first_tag: int, last_tag: int
    ) -> np.ndarray:
        """Decode consecutive cores as one sequence, fixing the two boundary tags that adjacent windows agree on."""
        core_scores = np.concatenate(
            [
                scores[_MARGIN:-_MARGIN].transpose(2, 0, 1)
                for scores in self._scores(windows)
            ]
        )
        scores = core_scores.reshape(-1, core_scores.shape[2], 1).astype(float)
        for position, tag in ((0, first_tag), (-1, last_tag)):
            scores[position, np.arange(scores.shape[1]) != tag] = _IMPOSSIBLE_SCORE
        return viterbi(scores, self.weights.transitions).reshape(len(windows), _CORE)


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str],
    *,
    max_windows: int = 8000,
    units: int = 12,
    features: int = 8,
    steps: int = 500,
    batch: int = 32,
    rate: float = 0.03,
    min_evidence: float = 2.0,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on rows with ``text`` and ``spans``, where each span has a ``kind``, ``start`` and ``end``.

    Texts are split into windows, and at most ``max_windows`` are sampled by hash: three quarters positive (with a
    span) and one quarter negative. Null spans and spans whose kind is not in ``kinds`` are ignored. If there are no
    labelled spans, the tagger predicts none. A span is predicted only if it raises the text's log-likelihood by
    ``min_evidence``, because spans are far rarer in a corpus than in the training sample.
    """
    require_columns(labelled_df, ["text", "spans"], "The labelled texts")

    def split_into_windows(chunk: pa.RecordBatch) -> Columns:
        windows = [
            window
            for row in chunk.to_pylist()
            for window in _build_training_windows(row["text"], row["spans"], kinds)
        ]
        return [[window[column] for window in windows] for column in range(3)]

    texts_df = labelled_df.select(text_or_empty().alias("text"), "spans")
    with staged_briefly(
        map_text_chunks(
            texts_df, split_into_windows, "codes binary, tags binary, labelled boolean"
        )
    ) as windows_df:
        hash_ordered_df = windows_df.orderBy(xxhash64("codes", "tags"))
        positives = (
            hash_ordered_df.where("labelled")
            .limit(max_windows - max_windows // 4)
            .toArrow()
        )
        negatives = (
            hash_ordered_df.where("NOT labelled")
            .limit(min(max_windows // 4, len(positives)))
            .toArrow()
        )

    rng = np.random.default_rng(seed)
    weights = initialize_weights(2 * len(kinds) + 1, units, features, rng)
    if not len(positives):
        return SpanTagger((), weights)
    sample = pa.concat_tables([positives, negatives])
    codes, tags = (
        to_ragged_bytes(sample[name].combine_chunks())[0].reshape(len(sample), -1).T
        for name in ("codes", "tags")
    )
    weights = fit(weights, codes, tags, steps, batch, rate, rng)
    weights.transitions[:, 1::2] -= min_evidence
    return SpanTagger(tuple(kinds), weights)


def _build_training_windows(
    text: str, spans: list[dict] | None, kinds: Sequence[str]
) -> list[tuple[bytes, bytes, bool]]:
    """Build windows with 50% overlap, so any span up to half a window long fits entirely within one."""
    codes = encode_characters(text + "\0" * TRAINING_WINDOW_SIZE)
    tags = np.zeros(len(codes), np.uint8)
    for span in spans or []:
        if span and span["kind"] in kinds and None not in (span["start"], span["end"]):
            span_tags = tags[: len(text)][max(span["start"], 0) : max(span["end"], 0)]
            span_tags[:] = 2 * kinds.index(span["kind"]) + 2
            span_tags[: int(span["start"] >= 0)] -= 1
    stride = TRAINING_WINDOW_SIZE // 2
    window_slices = [
        slice(start, start + TRAINING_WINDOW_SIZE)
        for start in range(0, max(len(text) - stride, bool(text)), stride)
    ]
    # Centre a short text in its window so it is padded on both sides, as it is at inference time.
    codes, tags = (
        np.roll(values, max(TRAINING_WINDOW_SIZE - len(text), 0) // 2)
        for values in (codes, tags)
    )
    return [
        (codes[window].tobytes(), tags[window].tobytes(), bool(tags[window].any()))
        for window in window_slices
    ]
