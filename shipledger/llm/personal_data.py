"""Detect PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns with validation detect the standard formats. A character-level BiLSTM-CRF tagger runs over every text
to detect other formats. The tagger is trained on labelled spans. If none are available, pattern matches in the corpus
serve as weak labels, augmented with formats that the patterns miss.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shipledger.llm.arrays import coverage_mask
from shipledger.llm.corpus import prepare_documents
from shipledger.llm.span_tagging import (
    TRAINING_WINDOW_SIZE,
    Span,
    SpanTagger,
    train_tagger,
)
from shipledger.llm.tasks import Columns, map_text_chunks
from shipledger.scratch import staged_briefly

PII_KINDS = ("email", "ip", "card", "phone")

_CHUNK_BYTES = 1024**2
_SPAN_FIELDS = "kind: string, start: int, end: int"

# Emails are matched outwards from the @, and numbers from their first digit. Trying every start position in a long
# run would give the same matches in quadratic time.
_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")
_NUMBER_PATTERN = re.compile(r"[0-9]\S*")

_AUGMENTATIONS: dict[str, list[Callable[[str], str]]] = {
    "email": [
        lambda value: value.replace("@", "[at]"),
        lambda value: value.replace("@", " (at) "),
        lambda value: " [dot] ".join(value.replace("@", " [at] ").rsplit(".", 1)),
    ],
    "ip": [lambda value: value.replace(".", "[.]")],
    "card": [
        lambda value, sep=sep: sep.join(re.findall("....?|..?", _extract_digits(value)))
        for sep in " -."
    ],
    "phone": [
        lambda value, template=template: template.format(
            _extract_digits(value)[-10:-7],
            _extract_digits(value)[-7:-4],
            _extract_digits(value)[-4:],
        )
        for template in ("({}) {}-{}", "{}-{}-{}", "{} {} {}")
    ],
}
# Negative examples: counts, years, versions, amounts, dates and times. The tagger normalizes every digit to 0.
_NON_PII_NUMBER_TEMPLATES = "0 00 000 0000 (0000) 00000 0.0 0.0.0 0.00.0 00.00 0,000.00 0000-00-00 00.00.0000 00:00".split()


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None = None) -> DataFrame:
    """Return one row per document with ``doc_id`` and its PII ``spans``, sorted by kind and then by start. Each span
    has a ``kind``, ``start`` and ``end`` offsets in code points, and ``by_pattern`` and ``by_tagger`` source flags.

    Every valid pattern match is reported. A tagged span is added unless it overlaps a valid match or equals a match
    that failed validation. If ``tagger`` is omitted, one is trained on the output of ``generate_weak_labels``. Null
    and empty texts have no spans.
    """
    if tagger is None:
        with staged_briefly(generate_weak_labels(docs)) as weak_labels:
            tagger = train_tagger(weak_labels, PII_KINDS)
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*PII_KINDS, *tagger.kinds]))
    }

    def detect_pii(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        candidate_mask = _may_contain_pii(batch["text"]).to_pylist()
        matches = (
            dict(_find_pattern_matches(text)) if may_match else {}
            for text, may_match in zip(texts, candidate_mask)
        )
        spans = map(_merge_detections, matches, tagger.spans(texts))
        return batch["doc_id"], [
            sorted(doc_spans, key=lambda span: (kind_order[span[0]], span[1]))
            for doc_spans in spans
        ]

    schema = f"doc_id long, spans array<struct<{_SPAN_FIELDS}, by_pattern: boolean, by_tagger: boolean>>"
    return map_text_chunks(
        prepare_documents(docs).select("doc_id", "text"),
        detect_pii,
        schema,
        _CHUNK_BYTES,
    )


def generate_weak_labels(docs: DataFrame) -> DataFrame:
    """Generate tagger training data from pattern matches: ``text`` excerpts with labelled ``spans``.

    Each valid match yields the original example, augmented variants, and negatives that replace it with a non-PII
    number. One more excerpt per document is sampled around a number that matches no pattern, if there is one.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].filter(_may_contain_pii(batch["text"])).to_pylist()
        excerpts = [
            excerpt
            for text in texts
            for excerpt in _generate_training_excerpts(
                text, dict(_find_pattern_matches(text))
            )
        ]
        return [text for text, _ in excerpts], [spans for _, spans in excerpts]

    return map_text_chunks(
        prepare_documents(docs).select("text"),
        label_batch,
        f"text string, spans array<struct<{_SPAN_FIELDS}>>",
        _CHUNK_BYTES,
    )


def _may_contain_pii(texts: pa.Array) -> pa.Array:
    """Flag texts that contain a digit or an @, since no pattern can match without one."""
    return pc.match_substring_regex(texts, "[0-9@]")


def _find_pattern_matches(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield ``(span, is_valid)`` for the leftmost non-overlapping matches of each kind."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end()), True
        min_start = domain.end() if start < domain.start() else domain.start()
    for kind, pattern, validator in (
        ("ip", _IP_PATTERN, _is_valid_ip),
        ("card", _CARD_PATTERN, _is_valid_card),
        ("phone", _PHONE_PATTERN, _is_valid_phone),
    ):
        for match in pattern.finditer(text):
            yield Span(kind, *match.span()), validator(match[0])


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _is_valid_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_valid_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


def _is_valid_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


def _merge_detections(matches: dict[Span, bool], tagged: list[Span]) -> list[tuple]:
    valid_spans = [span for span, is_valid in matches.items() if is_valid]
    if not tagged:
        return [(*span, True, False) for span in valid_spans]
    size = max(span.end for span in (*valid_spans, *tagged))
    pattern_mask = _build_span_mask(valid_spans, size)
    tagger_mask = _build_span_mask(tagged, size)
    tagger_only_spans = [
        span
        for span in tagged
        if span not in matches and not pattern_mask[span.start : span.end].any()
    ]
    pattern_detections = [
        (*span, True, bool(tagger_mask[span.start : span.end].any()))
        for span in valid_spans
    ]
    return pattern_detections + [(*span, False, True) for span in tagger_only_spans]


def _build_span_mask(spans: list[Span], size: int) -> np.ndarray:
    return coverage_mask(
        *np.array([span[1:] for span in spans], np.int64).reshape(-1, 2).T, size
    )


def _generate_training_excerpts(
    text: str, matches: dict[Span, bool]
) -> Iterator[tuple[str, list[Span]]]:
    valid_spans = sorted(
        (span for span, is_valid in matches.items() if is_valid),
        key=lambda span: span.start,
    )
    rng = random.Random(f"{len(text)} {text[-TRAINING_WINDOW_SIZE:]}")

    def build_excerpt(
        start: int, end: int, value: str, kind: str | None, nearby_spans: list[Span]
    ) -> tuple[str, list[Span]]:
        # Include short excerpts so that the tagger also sees text boundaries.
        size = rng.choice([TRAINING_WINDOW_SIZE, rng.randrange(TRAINING_WINDOW_SIZE)])
        excerpt_start = max(0, start - rng.randint(0, max(size - len(value), 0)))
        excerpt = text[excerpt_start:start] + value
        spans = [Span(kind, start - excerpt_start, len(excerpt))] if kind else []
        for span in nearby_spans:
            if span.end <= start or span.start >= end:
                shift = -excerpt_start if span.end <= start else len(excerpt) - end
                spans.append(Span(span.kind, span.start + shift, span.end + shift))
        return excerpt + text[end : end + max(size - len(excerpt), 0)], spans

    span_radius = TRAINING_WINDOW_SIZE // 4
    for i, (kind, start, end) in enumerate(valid_spans):
        value, nearby_spans = (
            text[start:end],
            valid_spans[max(i - span_radius, 0) : i + span_radius],
        )
        yield build_excerpt(start, end, value, kind, nearby_spans)
        for augment in _AUGMENTATIONS[kind]:
            yield build_excerpt(
                start,
                end,
                augment(_randomize_email(value, rng) if kind == "email" else value),
                kind,
                nearby_spans,
            )
        for non_pii_number in rng.sample(_NON_PII_NUMBER_TEMPLATES, 2):
            yield build_excerpt(start, end, non_pii_number, None, nearby_spans)
    match_mask = _build_span_mask(list(matches), len(text))
    if number_starts := [
        number.start()
        for number in _NUMBER_PATTERN.finditer(text)
        if not match_mask[number.start()]
    ]:
        start = rng.choice(number_starts)
        yield build_excerpt(start, start, "", None, valid_spans)


def _randomize_email(address: str, rng: random.Random) -> str:
    """Randomize parts of an email address so that the tagger learns the format instead of memorizing names."""

    def randomize_part(match: re.Match) -> str:
        return rng.choice(
            [
                match[0],
                "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
            ]
        )

    return re.sub(
        "[A-Za-z0-9]+",
        randomize_part,
        rng.choice([address, re.sub(r"\.[^@]*@", "@", address)]),
    )
