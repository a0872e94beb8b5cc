from __future__ import annotations

from bisect import bisect_left, bisect_right
from hashlib import sha256

import pytest

from shipledger.llm import tasks
from shipledger.llm.passage_dedup import remove_repeated_passages
from shipledger.llm.queries import repeated_passage_report
from shipledger.llm.suffix_array import compute_suffix_ranks
from shipledger.operators.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
)


def test_suffix_ranks_match_naive_sort(split_spark, draw):
    sequences = [
        draw.choices([-(2**63), 0, 2**63 - 1], k=size)
        for size in [*range(1, 28), *range(1, 9)]
    ]
    sequences += [[0] * 60] * 5
    sequences_df = create_local_dataframe(
        split_spark, enumerate(sequences), "string long, symbols array<long>"
    )
    ranks = dict(collect_rows(compute_suffix_ranks(sequences_df, depth=27)))
    sorted_suffixes = sorted(
        symbols[start : start + 27]
        for symbols in sequences
        for start in range(len(symbols))
    )
    for sequence_id, symbols in enumerate(sequences):
        assert len(ranks[sequence_id]) == len(symbols)
        for start, rank in enumerate(ranks[sequence_id]):
            prefix = symbols[start : start + 27]
            assert (
                bisect_left(sorted_suffixes, prefix)
                <= rank
                < bisect_right(sorted_suffixes, prefix)
            )


@pytest.mark.parametrize("size", [12, 200])
def test_passage_removal_is_byte_exact(split_spark, draw, size):
    passage = "".join(draw.choices("abcdefgh ", k=900))
    long_text = generate_text(draw, 4_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(draw, long_text, 90),
        generate_text(draw, 70) * 2,
    ]
    texts += ["é" + "ü" * size, "ä" + "ü" * size]
    # Overlapping excerpts with lengths from just below min_bytes upward, so each boundary has a different best match.
    for _ in range(40):
        start = draw.randrange(600)
        excerpt = passage[start : start + size + draw.randint(-2, 40)]
        texts.append(
            generate_text(draw, draw.randrange(9)) + excerpt + generate_text(draw, 3)
        )
    for length in (size - 1, size, size + 1):
        repeated_passage = "".join(draw.choices("0123456789", k=length))
        texts += [f"<{repeated_passage}>", repeated_passage]
    split_passage = "".join(draw.choices("KLMNOP", k=size + 4))
    texts += [split_passage, split_passage[: size // 2], split_passage[size // 2 :]]
    texts += [
        f"{generate_text(draw, 3)}{pattern * size}"
        for pattern in ("z", "xy", "w v", "z", "xy") * 3
    ]

    rows = sorted(
        collect_rows(
            remove_repeated_passages(documents(split_spark, texts), min_bytes=size)
        )
    )
    actual = [
        ([tuple(span.values()) for span in spans], kept_bytes)
        for _, _, spans, kept_bytes in rows
    ]
    assert actual == remove_duplicate_spans(texts, size)


def test_report_matches_brute_force_on_sample_data(spark, sample_source):
    texts = read_document_texts(sample_source)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), remove_duplicate_spans(list(texts.values()), 200)
        )
    ]
    assert_same_rows(
        collect_rows(repeated_passage_report(spark, sample_source)), expected
    )


def test_suffix_sort_stages_few_rows_and_spreads_equal_suffixes_across_slices(
    spark, draw, monkeypatch
):
    staged_row_counts, slice_counts = [], set()
    sequences = [[5] * 3_000, [draw.getrandbits(64) - 2**63 for _ in range(300)]]

    def staged_spy(df, original_staged=tasks.staged):
        staged_df = original_staged(df)
        staged_row_counts.append(staged_df.count())
        if "slice" in staged_df.columns:
            slice_counts.add(staged_df.select("slice").distinct().count())
        return staged_df

    monkeypatch.setattr(tasks, "staged", staged_spy)
    ranks = dict(
        collect_rows(
            compute_suffix_ranks(
                create_local_dataframe(
                    spark, enumerate(sequences), "string long, symbols array<long>"
                ),
                9,
            )
        )
    )
    sorted_suffixes = sorted(
        symbols[start : start + 9]
        for symbols in sequences
        for start in range(len(symbols))
    )
    assert list(ranks[1]) == [
        bisect_left(sorted_suffixes, sequences[1][start : start + 9])
        for start in range(300)
    ]
    assert max(staged_row_counts) < 100 and slice_counts == {4}
