"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from shipledger.operators.frames import create_local_dataframe
from tests.tables import read_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "\0",
    "é\u0301 \U0001f69a\xa0ü\r\n\n",
    "a" * 700,
    "ab " * 300,
]

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu är ño".split()
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with generated words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Build a multi-partition documents DataFrame. IDs start at 0 unless ``texts`` maps IDs to texts."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def read_document_texts(source: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_rows(source, "documents")}
