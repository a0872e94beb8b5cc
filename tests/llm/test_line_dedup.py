from __future__ import annotations

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from shipledger.llm import edit_join, tasks
from shipledger.llm import levenshtein as edit_checks
from shipledger.llm.edit_join import cluster_similar_strings
from shipledger.llm.levenshtein import edit_distance, pairs_within_edits, within_edits
from shipledger.llm.line_dedup import deduplicate_lines
from tests.comparison import collect_rows
from tests.llm.brute_force import levenshtein, find_component_roots, tokenize_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with synthetic typos: random character substitutions, insertions or deletions."""
    characters = list(text)
    for position in rng.sample(range(len(text)), num_edits):
        characters[position] = rng.choice(["7", text[position] + "7", ""])
    return "".join(characters)


def reference_dedup(texts: list[str | None], min_similarity: float) -> list[tuple]:
    lines_by_doc = [
        [
            (line, " ".join(tokenize_words(line.lower())))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    first_seen = {}
    for doc_id, doc_lines in enumerate(lines_by_doc):
        for line_number, (_, normalized) in enumerate(doc_lines):
            if normalized:
                first_seen.setdefault(normalized, (doc_id, line_number))
    edges = [
        (first_seen[left], first_seen[right])
        for left, right in combinations(first_seen, 2)
        if 1 - edit_distance(left, right) / max(len(left), len(right))
        >= min_similarity - 1e-9
    ]
    roots = set(find_component_roots(first_seen.values(), edges).values())
    results = []
    for doc_id, doc_lines in enumerate(lines_by_doc):
        kept_lines = [
            line
            for line_number, (line, normalized) in enumerate(doc_lines)
            if not normalized or (doc_id, line_number) in roots
        ]
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
            )
        )
    return results


def test_keeps_first_line_of_each_connected_component(split_spark, draw):
    hot_line, first_half, second_half = (generate_text(draw, 60) for _ in range(3))
    chain = [generate_text(draw, 80)]
    for _ in range(12):
        chain.append(replace_random_words(draw, chain[-1], 1))
    # Lines with swapped halves share almost all n-grams but have a large edit distance.
    lines = [f"{first_half} {second_half}", f"{second_half} {first_half}"]
    lines += [
        *chain,
        *[hot_line] * 40,
        hot_line.upper() + "!",
        "",
        "---",
        "---",
        "a",
        "b",
        "A.",
    ]
    lines += [
        *(replace_random_words(draw, hot_line, 1) for _ in range(40)),
        *(generate_text(draw, 20) for _ in range(30)),
    ]
    draw.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)),
    ]

    actual = sorted(
        collect_rows(
            deduplicate_lines(documents(split_spark, texts), block_bytes=8_000)
        )
    )
    assert actual == reference_dedup(texts, 0.8)
    assert (
        sum(row[-1] for row in actual)
        > sum(row[-1] for row in reference_dedup(texts, 1)) + 30
    )


@pytest.mark.parametrize("min_similarity", [0.8, 0.5, 1])
def test_dedup_matches_brute_force_for_short_and_long_lines(
    spark, draw, min_similarity
):
    texts = ["crate", "crane", "貨物は明日到着", "貨物は今日到着"]
    for num_words in (1, 2, 3, 5, 8, 15, 30, 60, 150):
        for edit_rate in (0.05, 0.1, 0.15, 0.3):
            line = generate_text(draw, num_words)
            texts += [
                line,
                add_typos(draw, line, int(edit_rate * len(line))),
                replace_random_words(draw, line, int(edit_rate * num_words)),
            ]
    result_df = deduplicate_lines(
        documents(spark, texts), min_similarity=min_similarity
    )
    assert sorted(collect_rows(result_df)) == reference_dedup(texts, min_similarity)


@pytest.mark.parametrize("length", [5, 10, 20, 40, 60, 150, 250, 700, 1600])
@pytest.mark.parametrize("change", ["scattered", "cut", "shifted"])
def test_finds_pairs_at_similarity_threshold(draw, length, change):
    lines = ["".join(draw.choices(ascii_lowercase, k=length)) for _ in range(300)]
    num_edits = length // 5
    mutate = {
        "scattered": lambda line: add_typos(draw, line, num_edits),
        "cut": lambda line: line[num_edits:],
        "shifted": lambda line: line[num_edits // 2 :] + "7" * (num_edits // 2),
    }[change]
    roots = cluster_similar_strings(
        pa.array([*lines, *map(mutate, lines)]), np.zeros(600, np.uint8), length, 0.8
    )
    assert (roots[:300] == roots[300:]).mean() >= 0.97


def test_large_near_duplicate_group_forms_one_cluster(draw):
    line = generate_text(draw, 40)
    texts = [
        *(replace_random_words(draw, line, 1) for _ in range(5_000)),
        generate_text(draw, 40),
    ]
    roots = cluster_similar_strings(
        pa.array(texts), np.zeros(len(texts), np.uint8), len(line), 0.8
    )
    assert roots.tolist() == [0] * 5_000 + [5_000]


@pytest.mark.parametrize("length", [3, 64, 65, 300])
def test_batched_edit_check_matches_scalar_edit_distance(draw, length):
    originals = [
        "".join(draw.choices("abé", k=draw.randint(0, length))) for _ in range(300)
    ]
    variants = [
        add_typos(draw, text, len(text) // 5)[draw.randint(0, length // 5 + 1) :]
        for text in originals
    ]
    distances = np.array(list(map(edit_distance, originals, variants)))
    for pairs in ((originals, variants), (variants, originals)):
        for max_edits in (distances, distances - 1, np.full(300, length // 8)):
            assert (
                pairs_within_edits(*pairs, max_edits).tolist()
                == (distances <= max_edits).tolist()
            )


def test_edit_distance_matches_reference_levenshtein(draw):
    for _ in range(400):
        left, right = (
            "".join(draw.choices("abé", k=draw.choice([0, 1, 5, 9, 70])))
            for _ in range(2)
        )
        distance = levenshtein(left, right)
        assert edit_distance(left, right) == distance
        assert within_edits(left, right, distance) and not within_edits(
            left, right, distance - 1
        )


def test_common_affix_search_runs_only_for_long_affixes(draw, calls):
    prefix_calls = calls(edit_checks, "_common_prefix")
    originals = [generate_text(draw, 20) for _ in range(200)]
    variants = [originals[0] + "777", *(f"7{text}7" for text in originals[1:])]
    assert (
        pairs_within_edits(originals, variants, np.full(200, 2)).tolist()
        == [False] + [True] * 199
    )
    assert len(prefix_calls) == 2


def test_few_random_collisions_reach_full_signature_comparison(draw, calls):
    comparison_calls = calls(edit_join, "_agreements")
    lines = [generate_text(draw, 20) for _ in range(10_000)]
    near_duplicates = [add_typos(draw, line, 8) for line in lines[:200]]
    roots = cluster_similar_strings(
        pa.array(lines + near_duplicates), np.zeros(10_200, np.uint8), 100, 0.8
    )
    assert roots.tolist() == [*range(10_000), *range(200)]
    assert sum(len(left) for _, left, _ in comparison_calls) < 5 * len(lines)


def test_edit_check_exits_early_for_long_unrelated_strings(draw, calls):
    distance_calls = calls(edit_checks, "edit_distance")
    last_column_calls = calls(edit_checks, "_last_column")
    left, right = (generate_text(draw, 2_000)[:9_000] for _ in range(2))
    assert not pairs_within_edits(
        ["ba " * 3_000], ["ce " * 3_000], np.array([1_800])
    ).any()
    assert not distance_calls and not last_column_calls
    assert not within_edits(left, right, 1_800)
    assert (
        not distance_calls
        and sum(len(text) for _, text, *_ in last_column_calls) < 3_000
    )


@pytest.mark.parametrize(
    "letters", ["ab", "\0aé", "".join(map(chr, range(0x4E00, 0x5000)))], ids=len
)
def test_edit_check_matches_full_edit_distance_for_long_shifted_pairs(draw, letters):
    originals = [
        "".join(draw.choices(letters, k=draw.randint(100, 700))) for _ in range(150)
    ]
    variants = [
        add_typos(draw, text, draw.randint(0, 40))[draw.randint(0, 90) :]
        + text[: len(text) % 90]
        for text in originals
    ]
    distances = np.array(list(map(edit_distance, originals, variants)))
    for max_edits in (distances - 1, distances, distances + 1):
        expected = (distances <= max_edits).tolist()
        assert pairs_within_edits(originals, variants, max_edits).tolist() == expected
        assert (
            list(map(within_edits, variants, originals, max_edits.tolist())) == expected
        )


def test_unrelated_candidates_are_pruned_before_exact_check(draw, calls):
    exact_check_calls = calls(edit_join, "pairs_within_edits")
    # The shared prefix produces many candidate pairs that are well below the similarity threshold.
    lines = [
        "the shipment has arrived " + "".join(draw.choices(ascii_lowercase, k=20))
        for _ in range(400)
    ]
    near_duplicates = [add_typos(draw, line, 3) for line in lines[:20]]
    roots = cluster_similar_strings(
        pa.array(lines + near_duplicates), np.zeros(420, np.uint8), 44, 0.8
    )
    assert roots.tolist() == [*range(400), *range(20)]
    assert sum(len(left) for left, _, _ in exact_check_calls) < 10 * len(lines)


@pytest.mark.parametrize(
    "letters", ["ab", "\0 aAé", "aé貨物📦", ascii_lowercase], ids=ascii
)
def test_edit_distance_prefilter_has_no_false_negatives(draw, letters):
    originals = [
        "".join(draw.choices(letters, k=draw.randint(0, 90))) for _ in range(600)
    ]
    variants = [
        add_typos(draw, text, draw.randint(0, len(text) // 3))[draw.randint(0, 9) :]
        for text in originals
    ]
    texts = pa.array(originals + variants)
    left = np.arange(600)
    distances = np.array(list(map(edit_distance, originals, variants)))
    for pairs in ((left, left + 600), (left + 600, left)):
        assert edit_checks.may_be_within_edits(texts, *pairs, distances).all()
        assert (
            edit_checks.may_be_within_edits(texts, *pairs, distances // 2).mean() < 0.1
        )


def test_similar_strings_are_linked_unless_exclusion_masks_overlap(draw):
    mask_pairs = [(left, right) for left in range(8) for right in range(8)]
    lines = ["".join(draw.choices(ascii_lowercase, k=100)) for _ in mask_pairs]
    texts = pa.array([*lines, *(add_typos(draw, line, 3) for line in lines)])
    roots = cluster_similar_strings(
        texts, np.array(mask_pairs, np.uint8).T.ravel(), 100, 0.8
    )
    assert (roots[:64] == roots[64:]).tolist() == [
        not left & right for left, right in mask_pairs
    ]


def test_group_spanning_many_batches_is_concatenated_once(spark, calls):
    map_calls = calls(tasks, "map_partitions")
    concat_calls = calls(pa, "concat_batches")
    tasks.map_groups(
        spark.range(1), ["id"], lambda batch: [batch["id"].to_pylist()], "id long"
    )
    ((_, process_partition, _),) = map_calls
    batches = (
        pa.record_batch({"id": ids})
        for ids in [[0, 1], *[[1, 1]] * 20, [2], [2, 3, 4], [4]]
    )
    assert list(process_partition(batches)) == [[0], [1] * 41, [2, 2, 3], [4, 4]]
    assert len(concat_calls) == 4
