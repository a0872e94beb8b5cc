"""Tests for secret scanning. All credentials are synthetic."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from shipledger.llm.queries import secret_report
from shipledger.llm.secret_scan import find_secrets, max_window_entropy
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_report(doc_id: int, text: str) -> tuple:
    matches = {
        "assign": [
            match
            for match in re.finditer(
                SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII
            )
            if len(match[2]) >= 8
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_pattern_spans_use_code_point_offsets(spark, draw, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "pa\u017f\u017fword",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001f69a",
    ]
    fragments += ["AKIA", "QRST12", "0a1b" * 4, "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(draw.choices(fragments, k=60)) for _ in range(200)),
        "é secret=abcdefgh " * 5_000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        reference_secret_report(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_same_rows(
        collect_rows(secret_report(spark, str(tmp_path)).drop("spans")), expected
    )


def test_max_window_entropy_matches_brute_force(spark, draw):
    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    texts = [
        "".join(draw.choices("abcdef"[: draw.randint(1, 6)], k=draw.randint(8, 40)))
        for _ in range(50)
    ]
    result_df = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(max_window_entropy(col("text"), "abcdef", 8))
    )
    expected = [
        max(entropy(text[start : start + 8]) for start in range(len(text) - 7))
        for text in texts
    ]
    assert [row[0] for row in collect_rows(result_df)] == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_high_entropy_strings_unless_allowlisted(spark, draw):
    key = "".join(draw.sample(string.ascii_letters + string.digits, 32))
    texts = [
        f"ü {key}.",
        "z" * 900 + key + "z" * 900,
        "9F3A7C01E5B2D846A0C97E13",
        f"sha256-{key}",
        f"{key}EXAMPLE",
    ]
    texts += [
        "getQuickBrownFoxJumpsWithLazyDog",
        "91827364500918273645564738",
        "abab" * 20,
    ]

    def find_spans(**options) -> list[list[tuple]]:
        rows = sorted(
            find_secrets(documents(spark, texts), patterns=(), **options).collect()
        )
        return [[span[:3] for span in row.spans] for row in rows]

    expected = [[("entropy_base64", 2, 34)], [("entropy_base64", 0, 1832)]]
    expected.append([("entropy_hex", 0, 24), ("entropy_upper", 0, 24)])
    assert find_spans() == [*expected, [], [], [], [], []]
    assert list(map(bool, find_spans(allow_list=()))) == [True] * 7 + [False]


def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_source, capsys):
    secret_report(spark, sample_source).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
