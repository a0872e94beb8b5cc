"""Exact deduplication with separate handling of heavy hitters, using only built-in Spark functions.

Texts are duplicates if they are identical after removing ASCII whitespace. The text with the most code points is
kept, with ties broken by the smallest id. Null, empty and blank texts are all duplicates of each other.

A Misra-Gries summary finds candidate heavy-hitter digests. An exact aggregation verifies them and picks the row to
keep for each. The result is broadcast, so duplicates in large groups are resolved map-side. Only the remaining
digests are shuffled, and none of them accounts for more than ``1 / (counters + 1)`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    length,
    lower,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from shipledger.llm.corpus import prepare_documents
from shipledger.llm.tasks import get_shuffle_partitions
from shipledger.scratch import staged, staged_briefly

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_MIN_COUNTERS = 1024
# Nodes per level of the summary merge tree, so that no single task reads the summaries of all partitions.
_MERGE_LEVELS = (256, 1)


def find_exact_duplicates(docs: DataFrame, *, counters: int | None = None) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id`` (the document kept for its group), ``group_size``,
    ``kept``, and ``text_sha256`` (the hash of its text with whitespace removed).

    ``kept`` is true when ``doc_id`` equals ``keep_id``, so it is also true for repeats of the kept row.
    ``counters`` limits the size of the summary and the broadcast, and never changes the result. By default, any
    digest that would fill a shuffle partition by itself is treated as a heavy hitter.
    """
    digests = staged(_add_text_digests(docs).select("digest", "claim"))
    joined = digests.join(
        broadcast(_find_heavy_hitter_groups(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent_rows = joined.where(col("winner").isNull()).withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        joined.where(col("winner").isNotNull())
        .unionByName(infrequent_rows)
        .select(
            "claim.doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            col("claim.doc_id").eqNullSafe(col("winner.doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, *, counters: int | None = None) -> DataFrame:
    """Keep exactly one row per duplicate group. Lower-ranked rows of heavy hitters are dropped before the shuffle."""
    hashed_docs = _add_text_digests(docs)
    with staged_briefly(hashed_docs.select("digest", "claim")) as digests:
        heavy_hitters = _find_heavy_hitter_groups(digests, counters)
    joined = hashed_docs.join(broadcast(heavy_hitters), "digest", "left")
    candidates = joined.where(col("winner").isNull() | (col("claim") == col("winner")))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return (
        candidates.select("row", row_number.alias("place"))
        .where(col("place") == 1)
        .select("row.*")
    )


def find_frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return up to ``counters`` values of ``column``, including all that occur in over ``1 / (counters + 1)`` of rows.

    Builds a Misra-Gries summary per partition and merges the summaries (Agarwal et al., 2012). Each ``count``
    underestimates the true count by at most that fraction of the rows.
    """
    summaries = _decrement_counters(
        df.groupBy(spark_partition_id().alias("summary"), column).count(), counters
    )
    for num_nodes in _MERGE_LEVELS:
        node_id = (col("summary") % num_nodes).alias("summary")
        merged_counts = summaries.groupBy(node_id, column).agg(
            F.sum("count").alias("count")
        )
        summaries = _decrement_counters(merged_counts, counters)
    return summaries.drop("summary")


def _decrement_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Subtract each summary's largest count outside the top ``counters`` from its counts, keeping the positive ones."""
    summary_window = Window.partitionBy("summary")
    ranked = counts.withColumn(
        "place", F.row_number().over(summary_window.orderBy(desc("count")))
    )
    decrement = F.max(when(col("place") > counters, col("count")).otherwise(0)).over(
        summary_window
    )
    decremented = ranked.where(col("place") <= counters + 1).withColumn(
        "count", col("count") - decrement
    )
    return decremented.where(col("count") > 0).drop("place")


def _find_heavy_hitter_groups(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return the exact ``winner`` and ``group_size`` for at most ``counters`` frequent digests."""
    counters = counters or max(
        _MIN_COUNTERS, get_shuffle_partitions(digests.sparkSession)
    )
    with staged_briefly(
        find_frequent_values(digests, "digest", counters)
    ) as candidates:
        candidate_rows = digests.join(broadcast(candidates), "digest", "semi")
        groups = candidate_rows.groupBy("digest").agg(
            F.min("claim").alias("winner"), count("*").alias("group_size")
        )
        return staged(groups.where(col("group_size") > 1))


def _add_text_digests(docs: DataFrame) -> DataFrame:
    """Add each row's text ``digest`` and its sort key, ``claim``. The smallest sort key per digest is kept."""
    sort_key = struct(
        (-length("text")).alias("shortness"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
    )
    digest = unhex(sha2(regexp_replace("text", _WHITESPACE_PATTERN, ""), 256))
    return prepare_documents(docs).select(
        digest.alias("digest"), sort_key.alias("claim"), "row"
    )
