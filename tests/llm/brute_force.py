"""Pure-Python reference implementations of the operators, for inputs small enough for all-pairs comparison."""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def find_component_roots(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_jaccard(
    texts: Mapping[int, str | None], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        if words := tokenize_words(text):
            shingles[doc_id] = {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            }
    edges = []
    for left_id, right_id in combinations(shingles, 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        if (
            intersection_size
            / (len(shingles[left_id]) + len(shingles[right_id]) - intersection_size)
            >= threshold
        ):
            edges.append((left_id, right_id))
    cluster_ids = find_component_roots(texts, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [(doc_id, cluster_ids[doc_id], degrees[doc_id]) for doc_id in texts]


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def remove_duplicate_spans(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Remove every repeated byte window, returning the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded_texts
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results
