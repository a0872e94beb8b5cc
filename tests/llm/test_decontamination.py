from __future__ import annotations

from shipledger.definitions import load_sql_definition
from shipledger.llm import decontamination
from shipledger.llm.decontamination import find_contamination
from shipledger.llm.queries import contamination_report
from shipledger.operators.frames import create_local_dataframe
from tests.comparison import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def test_sample_matches_sql_definition(spark, larger_source):
    report = contamination_report(spark, larger_source)
    assert_matches_sql(
        report, larger_source, load_sql_definition("contamination_report")
    )


def test_edge_cases_match_sql_definition_with_saturated_bitmap(
    split_spark, draw, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", 64)
    item = generate_text(draw, 30)
    words = item.split()
    benchmark_items = [
        item,
        item,
        " ".join(words[5:20]),
        "Ünïque",
        "two words",
        "just four short words",
    ]
    benchmark_items += ["ab " * 12, None, "", "?"]
    texts = [*EDGE_CASE_TEXTS, "two", "words"]
    texts += [
        item.title(),
        replace_random_words(draw, item, 1),
        " ".join(words[:9]),
        "-".join(words[-10:]),
    ]
    texts += [
        " ".join(reversed(words)),
        "Ünïque ünïque TWO words just four short",
        f"{generate_text(draw, 5_000)} {item}",
    ]
    documents(split_spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = create_local_dataframe(
        split_spark, enumerate(benchmark_items, 9), "item_id long, text string"
    )
    benchmark.union(benchmark.limit(2)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    report = contamination_report(split_spark, str(tmp_path))
    assert_matches_sql(
        report, str(tmp_path), load_sql_definition("contamination_report")
    )


def test_partial_containment_matches_window_regardless_of_edit_position(spark):
    words = [f"w{i}" for i in range(10)]
    texts = [
        " ".join([*words[:start], *"x" * num_edits, *words[start + num_edits :]])
        for num_edits in (2, 3)
        for start in range(8)
    ]
    benchmark = create_local_dataframe(
        spark,
        [("q1", " ".join(words)), (None, "lonely")],
        "item_id string, text string",
    )
    report = find_contamination(
        documents(spark, [*texts, "so lonely"]), benchmark, shingle=1, containment=0.8
    )
    expected = [(10, ["q1"])] * 8 + [(0, [])] * 8 + [(1, [])]
    assert (
        collect_rows(report.orderBy("doc_id").select("n_hit", "item_ids")) == expected
    )
