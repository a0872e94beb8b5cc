"""Tests for toxicity scoring. All insults are synthetic and do not target anyone."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shipledger.llm.levenshtein import LexiconAutomaton
from shipledger.llm.queries import toxicity_scores
from shipledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    score_toxicity,
)
from shipledger.operators.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import levenshtein
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.tables import read_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    toxic = [
        f"{generate_text(rng, 9)} {rng.choice(['dimwit', 'nincompoop', 'lout'])} {generate_text(rng, 9)}"
        for _ in range(60)
    ]
    base_text = f"bystander dimwit {generate_text(rng, 150)}"
    toxic += [replace_random_words(rng, base_text, 1) for _ in range(30)]
    clean = [
        f"{generate_text(rng, 20)} {rng.choice(['loud', 'calm'])}" for _ in range(300)
    ]
    labels = [
        *((doc_id, int(doc_id < len(toxic))) for doc_id in range(390)),
        (None, 1),
        (400, None),
        (0, 1),
    ]
    return train_toxicity_model(
        documents(spark, toxic + clean),
        create_local_dataframe(spark, labels, "doc_id long, toxic int"),
    )


def scores(spark, model, texts) -> list[float]:
    return [
        row[1]
        for row in sorted(collect_rows(score_toxicity(documents(spark, texts), model)))
    ]


def test_automaton_finds_nearest_term(draw):
    terms = list(
        {"".join(draw.choices("abcñ", k=draw.randint(2, 9))): None for _ in range(40)}
    )
    max_edits = [draw.randint(0, 2) for _ in terms]
    words = [
        "".join(draw.choices("abcñz\U0001f69a", k=draw.randint(0, 9)))
        for _ in range(600)
    ] + terms
    expected = []
    for word in words:
        candidates = [
            (levenshtein(word, term), term_index)
            for term_index, term in enumerate(terms)
        ]
        expected.append(
            min(
                (pair for pair in candidates if pair[0] <= max_edits[pair[1]]),
                default=(0, -1),
            )
        )
    term_indices, distances = LexiconAutomaton(terms, max_edits).nearest(
        pa.array(words)
    )
    assert list(zip(distances, term_indices)) == expected


def test_near_duplicates_do_not_add_spurious_lexicon_terms(model):
    assert sorted(model.lexicon.terms) == ["dimwit", "lout", "nincompoop"]


def test_flags_misspelled_terms_but_not_similar_benign_words(spark, model):
    texts = [
        "what a DIMWIT",
        "what a d1mwit",
        "such a nincumpooop",
        "the music is loud",
        "a calm day",
    ]
    assert [score >= TOXICITY_THRESHOLD for score in scores(spark, model, texts)] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_quoted_insults_score_lower_than_direct_insults(spark, model):
    texts = [
        "you are a dimwit",
        "what a dimwit",
        'the article said "dimwit" once',
        "das Wort „dimwit“ fiel",
    ]
    targeted_score, untargeted_score, *quoted_scores = scores(spark, model, texts)
    assert targeted_score > untargeted_score > TOXICITY_THRESHOLD > max(quoted_scores)


def test_edge_cases_score_as_clean_and_long_texts_are_not_truncated(spark, model):
    *edge_case_scores, long_text_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, "calm " * 500_000 + "dimwit " * 9]
    )
    assert (
        len(set(edge_case_scores)) == 1
        and 0 <= edge_case_scores[0] < TOXICITY_THRESHOLD < long_text_score
    )


def test_holdout_precision_and_recall_meet_thresholds(spark, larger_source):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(larger_source, "labels")}
    scored_rows = collect_rows(toxicity_scores(spark, larger_source))
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2)
        and row[3] == (row[2] >= 0.3)
        for row in scored_rows
    )
    outcomes = [
        (labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives >= 0.6 * (
        true_positives + false_negatives
    ) and true_positives >= 0.9 * (true_positives + false_positives)


def test_holdout_labels_do_not_leak_into_scores(spark, sample_source, tmp_path):
    labels = read_rows(sample_source, "labels")
    flipped_labels = [
        row
        | {"toxic": row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)}
        for row in labels
    ]
    for name, rows in {
        "labels": flipped_labels,
        "documents": read_rows(sample_source, "documents"),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(
        *(
            collect_rows(toxicity_scores(spark, source))
            for source in (sample_source, str(tmp_path))
        )
    )
