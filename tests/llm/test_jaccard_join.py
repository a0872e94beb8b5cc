from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shipledger.llm import jaccard_join as join_module
from shipledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from shipledger.llm.minhash import (
    BayesianPruner,
    compute_posteriors,
    to_signature_matrix,
    compute_signatures,
)
from shipledger.llm.queries import near_duplicate_classes
from shipledger.llm.tiles import map_tiles, iter_tile_pairs, assign_tiles
from shipledger.llm.words import TokenizedTexts
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.brute_force import cluster_by_jaccard
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_clusters_and_links_match_brute_force_across_tiles(split_spark, draw):
    hot_text = generate_text(draw, 240)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two, WORDS!",
        *[hot_text] * 30,
        *(generate_text(draw, 50) for _ in range(20)),
    ]
    texts += [
        replace_random_words(draw, hot_text, draw.randint(1, 4)) for _ in range(60)
    ]
    texts += [numbered_words(shift, shift + 100) for shift in range(0, 80, 8)]
    # One pair exactly at the threshold (40 of 50 shingles shared) and one just below it.
    texts += [
        numbered_words(500, 554),
        numbered_words(500, 544),
        numbered_words(700, 754),
        numbered_words(700, 743),
    ]
    texts = {-999: hot_text} | dict(
        zip(draw.sample(range(-500, 500), len(texts)), texts)
    )
    result_df = jaccard_join(
        documents(split_spark, texts), SimilarityConfig(block_bytes=16_000)
    )
    assert_same_rows(collect_rows(result_df), cluster_by_jaccard(texts))


def test_keeps_one_document_per_cluster(spark, draw):
    base_text = generate_text(draw, 150)
    texts = dict(
        enumerate(
            replace_random_words(draw, base_text, draw.randint(0, 5)) for _ in range(90)
        )
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_bytes=16_000)
    )
    assert sorted(row[0] for row in collect_rows(deduplicated_df)) == sorted(
        {row[1] for row in cluster_by_jaccard(texts)}
    )


def test_large_near_duplicate_group_skips_tiling(spark, draw, monkeypatch):
    tiled_row_counts = []

    def map_tiles_spy(members_df, *args):
        tiled_row_counts.append(members_df.count())
        return map_tiles(members_df, *args)

    monkeypatch.setattr(join_module, "map_tiles", map_tiles_spy)
    template = generate_text(draw, 100)
    result_df = jaccard_join(
        documents(spark, (f"{template} {n}" for n in range(3_000))),
        SimilarityConfig(block_bytes=50_000),
    )
    assert collect_rows(result_df.groupBy("class_id", "n_links").count()) == [
        (0, 2_999, 3_000)
    ]
    assert sum(tiled_row_counts) < 3_000


def test_clusters_match_brute_force_on_sample_data(spark, sample_source):
    result_df = near_duplicate_classes(spark, sample_source)
    assert_same_rows(
        collect_rows(result_df), cluster_by_jaccard(read_document_texts(sample_source))
    )


def test_tiling_emits_each_pair_once_and_bounds_tile_size(split_spark):
    def iter_id_pairs(batch):
        return (
            (batch["id"].take(left), batch["id"].take(right))
            for left, right in iter_tile_pairs(batch)
        )

    members_df = split_spark.range(126).withColumn(
        "group", expr("if(id < 120, -1, id DIV 3)")
    )
    tiles_df = assign_tiles(members_df, "id", lit(1), capacity=12)
    pair_counts = Counter(
        tuple(sorted(pair))
        for pair in collect_rows(
            map_tiles(tiles_df, iter_id_pairs, "one long, other long")
        )
    )
    groups = range(120), range(120, 123), range(123, 126)
    assert pair_counts == Counter(
        pair for group in groups for pair in combinations(group, 2)
    )
    assert tiles_df.groupBy("group", "tile").count().agg(F.max("count")).first()[0] < 45


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**24 * (1 - grid) ** 8
    assert compute_posteriors(32, 0.8)[24] == pytest.approx(
        density[grid >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(("shared", "surviving"), [(80, 500), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    texts = [
        numbered_words(200 * pair, 200 * pair + size + 4)
        for pair in range(500)
        for size in (100, shared)
    ]
    signatures = to_signature_matrix(
        compute_signatures(TokenizedTexts(pa.array(texts)), 5, 160)
    )
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(1.6 * shared, abs=1)
    assert match_counts.var() == pytest.approx(
        1.6 * shared * (1 - shared / 100), rel=0.25
    )
    left, _ = BayesianPruner(160, 0.8, 1e-6).survivors(
        signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
    )
    assert len(left) == surviving
