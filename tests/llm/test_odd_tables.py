"""Test every operator and pipeline stage with empty input, null ids, duplicate rows and conflicting column names."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shipledger.llm.decontamination import find_contamination
from shipledger.llm.exact_dedup import find_exact_duplicates
from shipledger.llm.jaccard_join import jaccard_join
from shipledger.llm.line_dedup import deduplicate_lines
from shipledger.llm.passage_dedup import remove_repeated_passages
from shipledger.llm.personal_data import find_personal_data
from shipledger.llm.secret_scan import find_secrets
from shipledger.llm.toxicity import train_toxicity_model, score_toxicity
from shipledger.llm.url_filter import filter_urls
from shipledger.operators.frames import create_local_dataframe
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import generate_text

ONE, OTHER = (generate_text(random.Random(seed), 60) for seed in (1, 2))
ROWS = [(7, ONE), (7, ONE), (7, OTHER), (None, ONE), (None, None), (8, "")]
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "group",
    "count",
    "spans",
    "score",
    "digest",
    "kept",
    "verdict",
    "_salt",
    "odd name.1",
]


def pair_with_doc_ids(*values) -> list[tuple]:
    return [(doc_id, value) for (doc_id, _), value in zip(ROWS, values, strict=True)]


def stage(name: str):
    return lambda df, source: dict(corpus_pipeline.STAGES)[name](
        df.sparkSession, df, source
    )


# Each case is (operator, SQL expression selected alongside the id, expected output for ROWS).
CASES = {
    "toxicity": (
        lambda df, _: score_toxicity(
            df, train_toxicity_model(df, df.withColumn("toxic", lit(0)))
        ),
        "score < 0.1",
        pair_with_doc_ids(*[True] * 6),
    ),
    "jaccard join": (
        lambda df, _: jaccard_join(df),
        "concat_ws(' ', class_id, n_links)",
        pair_with_doc_ids("7 2", "7 2", "7 0", "7 2", "0", "8 0"),
    ),
    "personal data": (
        lambda df, _: find_personal_data(df),
        "size(spans)",
        pair_with_doc_ids(*[0] * 6),
    ),
    "secrets": (
        lambda df, _: find_secrets(df),
        "size(spans)",
        pair_with_doc_ids(*[0] * 6),
    ),
    "contamination": (
        lambda df, _: find_contamination(
            df, df.where("doc_id IS NULL").withColumnRenamed("doc_id", "item_id")
        ),
        "n_hit",
        pair_with_doc_ids(60, 60, 0, 60, 0, 0),
    ),
    "exact dedup": (
        lambda df, _: find_exact_duplicates(df),
        "concat(keep_id, ' ', group_size)",
        pair_with_doc_ids("7 3", "7 3", "7 1", "7 3", "8 2", "8 2"),
    ),
    "line dedup": (
        lambda df, _: deduplicate_lines(df),
        "text",
        pair_with_doc_ids(ONE, "", OTHER, "", "", ""),
    ),
    "url filter": (
        lambda df, _: filter_urls(
            df.withColumnsRenamed({"doc_id": "page_id", "text": "url"}), []
        ),
        "concat(verdict, ' ', block_probability)",
        pair_with_doc_ids(*["allow 0.5"] * 6),
    ),
    "passage dedup": (
        lambda df, _: remove_repeated_passages(df),
        "string(kept)",
        pair_with_doc_ids("", "", OTHER, "", "", ""),
    ),
    "toxicity stage": (stage("toxicity"), "text", ROWS),
    "exact dedup stage": (
        stage("exact_dedup"),
        "text",
        [(7, ONE), (7, OTHER), (8, "")],
    ),
    "jaccard join stage": (
        stage("jaccard_join"),
        "text",
        [(7, ONE), (7, OTHER), (None, None), (8, "")],
    ),
    "decontamination stage": (stage("decontamination"), "text", ROWS),
    "packing": (
        lambda df, source: stage("packing")(df, source).where("start = 0"),
        "doc_tokens > 1",
        pair_with_doc_ids(*[True] * 4, False, False),
    ),
}


@pytest.fixture(scope="module")
def results(spark, sample_source):
    """Run the cases concurrently, since inputs this small would otherwise leave cores idle."""

    def run_case(name: str, rows: list[tuple]) -> tuple[list, list, list]:
        operator, value_expr, _ = CASES[name]
        docs_df = create_local_dataframe(
            spark.newSession(), rows, "doc_id long, text string"
        ).coalesce(2)
        docs_df = docs_df.withColumns(
            {column: lit(None).cast("string") for column in CONFLICTING_COLUMN_NAMES}
        )
        result_df = operator(docs_df, sample_source)
        return (
            docs_df.dtypes,
            result_df.dtypes,
            collect_rows(result_df.selectExpr(result_df.columns[0], value_expr)),
        )

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: [pool.submit(run_case, name, rows) for rows in (ROWS, [])]
            for name in CASES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_treats_each_row_as_separate_document(results, name):
    input_dtypes, output_dtypes, rows = results[name][0].result()
    assert_same_rows(rows, CASES[name][2])
    assert output_dtypes == input_dtypes or not name.endswith("stage")


@pytest.mark.parametrize("name", CASES)
def test_empty_input_preserves_output_schema(results, name):
    (_, expected_dtypes, _), (_, actual_dtypes, rows) = (
        future.result() for future in results[name]
    )
    assert (actual_dtypes, rows) == (expected_dtypes, [])
