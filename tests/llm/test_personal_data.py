"""Tests for PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from shipledger.llm import span_tagging
from shipledger.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    generate_weak_labels,
)
from shipledger.llm.queries import personal_data_report
from shipledger.llm.span_tagging import SpanTagger, train_tagger
from shipledger.llm.tagger import (
    TaggerWeights,
    initialize_weights,
    compute_loss_and_gradients,
    viterbi,
)
from tests.comparison import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_document_texts,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in re.findall("[0-9]", value)]


def luhn_checksum(digits: list[int]) -> int:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10


def reference_pii_spans(text: str) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and not luhn_checksum(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    candidates = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if rules[kind][1](match[0])
    ]


def generate_fake_pii(rng: random.Random, kind: str) -> str:
    digits = "".join(rng.choices("0123456789", k=15))
    return {
        "email": f"{rng.choice(['kilo', 'muna', 'pero', 'sutave', 'wixo'])}.{digits[:2]}@mail{digits[2]}.example.com",
        "ip": ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": f"{digits}{-luhn_checksum(extract_digits(digits + '0')) % 10}",
        "phone": f"+1 ({digits[:3]}) 555-{digits[3:7]}",
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark) -> SpanTagger:
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 30)} {generate_fake_pii(rng, kind)} {generate_text(rng, 30)}"
        for kind in PII_KINDS * 60
    ]
    return train_tagger(generate_weak_labels(documents(spark, texts)), PII_KINDS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = TaggerWeights(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in initialize_weights(3, 2, 2, rng)
        )
    )
    codes = rng.integers(4, size=(5, 3))
    tags = rng.integers(3, size=(5, 3))
    loss, gradients, _ = compute_loss_and_gradients(weights, codes, tags)
    for name, param, gradient in zip(TaggerWeights._fields, weights, gradients):
        delta = rng.normal(0, 1e-7, param.shape)
        perturbed_loss, _, _ = compute_loss_and_gradients(
            weights._replace(**{name: param + delta}), codes, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(5, 3, 8))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        scores[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert (viterbi(scores, transitions).T == paths[path_scores.argmax(axis=0)]).all()


def test_conflicting_windows_are_decoded_jointly(monkeypatch):
    def fake_emissions(_weights, codes):
        """Force a span to start at < and end at >. A window containing neither delimiter favours no span."""
        scores = np.zeros((len(codes), 3, codes.shape[1]))
        scores[:, 0] = -50 * np.isin(codes, [ord("<"), ord(">")])
        scores[:, 1] = -50 * (codes != ord("<"))
        scores[:, 2] = np.where(np.isin(codes, [ord("x"), ord(">")]), -0.01, -50)
        return scores

    monkeypatch.setattr(span_tagging, "emissions", fake_emissions)
    transitions = np.array([[0, 0, -100.0], [0, 0, 0], [0, 0, 0]])
    text = " " * 100 + "<" + "x" * 400 + ">" + " " * 600
    assert SpanTagger(["name"], TaggerWeights(None, None, None, transitions)).spans(
        ["", text]
    ) == [[], [("name", 100, 502)]]


def test_tags_unseen_spans_across_window_boundaries(tagger, draw):
    texts, expected = [], []
    for start, kind in zip(range(280, 360), PII_KINDS * 20):
        value = generate_fake_pii(draw, kind)
        texts.append(
            f"{generate_text(draw, 150)[: start - 1]} {value} {generate_text(draw, 150)}"
        )
        expected.append([(kind, start, start + len(value))])
    assert sum(
        actual_spans == expected_spans
        for actual_spans, expected_spans in zip(tagger.spans(texts), expected)
    ) >= 0.9 * len(texts)


def test_tagger_detects_formats_missed_by_patterns(spark, tagger, draw):
    values = {
        "email": "rosu.41[at]mail2.example.com",
        "ip": "192[.]0[.]2[.]77",
        "phone": "(202) 555-0143",
    }
    texts = [
        f"{generate_text(draw, size)} {value} {generate_text(draw, 20)}"
        for size, value in zip([20, 20_000, 20], values.values())
    ]
    rows = sorted(find_personal_data(documents(spark, texts), tagger).collect())
    spans = [
        (kind, text[start:end], by_pattern)
        for text, row in zip(texts, rows)
        for kind, start, end, by_pattern, _ in row.spans
    ]
    assert spans == [(kind, value, False) for kind, value in values.items()]


def test_pattern_spans_match_reference_regexes(spark, tagger, draw):
    fragments = [
        *"@@..a_-+ é1",
        "25",
        "256",
        "007.",
        "(",
        "1.2.3",
        *(generate_fake_pii(draw, kind) for kind in PII_KINDS),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "@a.b@c.d",
        *("".join(draw.choices(fragments, k=30)) for _ in range(1_500)),
    ]
    rows = sorted(find_personal_data(documents(spark, texts), tagger).collect())
    pattern_spans = [
        [span[:3] for span in row.spans if span.by_pattern] for row in rows
    ]
    assert pattern_spans == [reference_pii_spans(text or "") for text in texts]


def test_scans_long_character_runs_in_linear_time(spark, tagger):
    result_df = find_personal_data(
        documents(spark, ["7" * 300_000 + ".1.2.3", "a" * 300_000 + " @"]), tagger
    )
    assert not any(span.by_pattern for row in result_df.collect() for span in row.spans)


def test_report_counts_and_hashes_pattern_spans(spark, sample_source):
    texts = read_document_texts(sample_source)
    for doc_id, *counts, digest, reported_spans, _ in collect_rows(
        personal_data_report(spark, sample_source)
    ):
        spans = reference_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert digest == sha256(
            ",".join(serialized_spans).encode()
        ).hexdigest() and set(serialized_spans) <= set(reported_spans.split(","))
