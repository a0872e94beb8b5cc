"""Queries that run each operator on the full tables in a source directory and flatten the results for comparison.

The directory contains ``documents`` and, where needed, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from shipledger.llm import personal_data, secret_scan, toxicity
from shipledger.llm.decontamination import find_contamination
from shipledger.llm.exact_dedup import find_exact_duplicates
from shipledger.llm.jaccard_join import jaccard_join
from shipledger.llm.line_dedup import deduplicate_lines
from shipledger.llm.packing import pack_documents
from shipledger.llm.passage_dedup import remove_repeated_passages
from shipledger.llm.spans import listed, total_span_length
from shipledger.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from shipledger.sources.tables import SourceLike, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of ``held_out`` documents."""
    docs = read_table(spark, source, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, training_labels(spark, source))
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").cast("long").alias("n_hits"),
    )


def packed_sequences(
    spark: SparkSession, source: SourceLike, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each segment's location and token ID checksum."""
    segments = pack_documents(
        read_table(spark, source, "documents"),
        tokenizer_file(tokenizer_dir),
        end_id=EOS_TOKEN_ID,
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "batch",
    )


def near_duplicate_classes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's class and link count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, source, "documents"))


def personal_data_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """The personal data in each document: counts and a digest of the patterns' matches, and all spans."""
    detections = personal_data.find_personal_data(
        read_table(spark, source, "documents")
    )
    tagged_count = (
        size(F.filter("spans", lambda span: span["by_tagger"]))
        .cast("long")
        .alias("n_tagged")
    )
    return detections.select(
        *_build_span_report_columns(
            personal_data.PII_KINDS, lambda span: span["by_pattern"]
        ),
        tagged_count,
    )


def secret_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all detected spans."""
    detections = secret_scan.find_secrets(read_table(spark, source, "documents"))
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return detections.select(
        *_build_span_report_columns(kinds, lambda span: span["entropy"].isNull())
    )


def contamination_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which benchmark items match."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_duplicate_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, source, "documents"))


def deduplicated_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(read_table(spark, source, "documents"))


def url_verdicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to models trained on the URLs that match a rule."""
    return filter_urls(read_table(spark, source, "pages"), URL_RULES)


def repeated_passage_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report per-document statistics after removing all 200-byte substrings that occur more than once."""
    deduplicated = remove_repeated_passages(read_table(spark, source, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_labels(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the training labels, excluding the 25% of documents held out for evaluation."""
    return read_table(spark, source, "labels").where(~_is_held_out())


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path for packing. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _build_span_report_columns(
    kinds: Sequence[str], is_pattern_match: Callable[[Column], Column]
) -> list[Column]:
    pattern_spans = F.filter("spans", is_pattern_match)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(listed(pattern_spans), 256).alias("base_sha256")
    return [
        col("doc_id"),
        *map(count_spans, kinds),
        digest,
        listed("spans").alias("spans"),
    ]
