"""Normalize documents to the standard schema and add the unique key that the operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from shipledger.llm.tasks import stage_with_shuffle_cleanup
from shipledger.operators.frames import require_columns


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Cast ``doc_id`` to long, fill null ``text``, and nest the original columns in ``row`` to avoid name conflicts."""
    require_columns(docs, ["doc_id", "text"], "The corpus")
    return docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Apply ``prepare_documents`` and add a unique ``key`` that preserves ``doc_id`` order.

    If all ids are unique and non-null, they are used as keys. Otherwise, the rows are sorted, assigned surrogate
    keys and materialized.
    """
    prepared_df = prepare_documents(docs)
    if (
        prepared_df.groupBy("doc_id")
        .count()
        .where(col("doc_id").isNull() | (col("count") > 1))
        .isEmpty()
    ):
        return prepared_df.withColumn("key", col("doc_id"))
    # Use the input partition id as the final sort key so a large run of duplicates can be split across partitions.
    tagged_df = prepared_df.withColumn("key", spark_partition_id())
    sorted_df = tagged_df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"), "key")
    return stage_with_shuffle_cleanup(
        sorted_df.withColumn("key", monotonically_increasing_id())
    )


def drop_by_key(keyed_df: DataFrame, drop_keys_df: DataFrame) -> DataFrame:
    """Anti-join the output of ``with_unique_key`` with ``drop_keys_df`` on ``key`` and restore the original columns."""
    return (
        keyed_df.select("key", "row")
        .join(drop_keys_df.select("key"), "key", "anti")
        .select("row.*")
    )


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))
