from __future__ import annotations

import corpus_pipeline
from shipledger.operators.frames import create_local_dataframe
from tests.llm.corpora import documents, replace_random_words, generate_text


def test_pipeline_packs_all_and_only_clean_documents(spark, draw, tmp_path):
    clean = [generate_text(draw, 100) for _ in range(150)]
    benchmark_text = generate_text(draw, 25)
    # The insult is synthetic test data. Only the first half of the toxic documents are labelled.
    toxic = [
        f"{generate_text(draw, 50)} dimwit {generate_text(draw, 50)} dimwit"
        for _ in range(60)
    ]
    duplicates = [
        clean[0],
        clean[1].replace(" ", "", 30),
        replace_random_words(draw, clean[2], 1),
    ]
    contaminated = [
        f"{generate_text(draw, 40)} {benchmark_text} {generate_text(draw, 40)}"
    ]
    tables = {
        "documents": documents(spark, clean + toxic + duplicates + contaminated),
        "labels": create_local_dataframe(
            spark,
            [(doc_id, int(doc_id >= 150)) for doc_id in range(180)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    token_counts = (
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )
    assert sorted(doc_id for doc_id, _, _ in token_counts) == list(range(len(clean)))
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_counts
    )
