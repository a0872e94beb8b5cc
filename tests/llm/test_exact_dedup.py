from __future__ import annotations

from collections import Counter

import pytest

from shipledger.definitions import load_sql_definition
from shipledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_values,
)
from shipledger.llm.queries import exact_duplicate_groups
from shipledger.operators.frames import create_local_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def test_sample_matches_sql_definition(spark, sample_source):
    groups = exact_duplicate_groups(spark, sample_source)
    assert_matches_sql(
        groups, sample_source, load_sql_definition("exact_duplicate_groups")
    )


@pytest.mark.parametrize("counters", [3, 1_000])
def test_deduplication_keeps_same_documents_regardless_of_skew_handling(
    split_spark, draw, tmp_path, counters
):
    long_text = generate_text(draw, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\xa0b",
        "a\x0bb",
        "ab",
        "AB",
        "\U0001f69a ",
        " \U0001f69a",
        long_text,
        long_text + "\n",
    ]
    texts += draw.choices(["hot text", "hot  text", "hot\ttext\n"], k=60) + [
        generate_text(draw, 1) for _ in range(80)
    ]
    docs = documents(split_spark, draw.sample(texts, len(texts)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    flagged_docs = find_exact_duplicates(docs, counters=counters)
    assert_matches_sql(
        flagged_docs, str(tmp_path), load_sql_definition("exact_duplicate_groups")
    )
    expected_docs = docs.join(flagged_docs.where("kept"), "doc_id", "semi")
    assert_same_rows(
        collect_rows(drop_exact_duplicates(docs, counters=counters)),
        collect_rows(expected_docs),
    )


def test_frequency_summary_respects_size_and_error_bounds(split_spark, draw):
    values = sorted(int(draw.paretovariate(0.6)) for _ in range(3_000))
    summary = dict(
        collect_rows(
            find_frequent_values(
                create_local_dataframe(split_spark, zip(values), "value long"),
                "value",
                9,
            )
        )
    )
    assert 0 < len(summary) <= 9
    assert all(
        count - 300 <= summary.get(value, 0) <= count
        for value, count in Counter(values).items()
    )
