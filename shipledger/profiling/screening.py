"""Low-cost checks of the lineitem-to-orders foreign key: bitmap orphan detection and consistent sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, lit, shiftrightunsigned, xxhash64

from shipledger.functions.numbers import bitmap_bit_mask, bitmap_word_index, or_zero
from shipledger.operators.joins import lookup, stage_for_broadcast
from shipledger.operators.keys import count_relationship_keys, count_by_key
from shipledger.session import run_concurrently
from shipledger.sources.schemas import ORDER_KEYS
from shipledger.sources.tables import SourceLike, read_tables_concurrently, read_table
from shipledger.sources.warehouse import Target, Warehouse

_DOUBLE_PRECISION_BITS = 53


def find_orphan_keys(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null integer ``key`` in ``child`` that is missing from ``parent``, with its count of ``rows``.

    The parent keys are packed into a bitmap with 64 consecutive keys per row. For sequential keys this is
    smaller than a Bloom filter and detects every orphan. If the bitmap can be broadcast, only orphans
    are shuffled; otherwise it falls back to a regular join.
    """
    bitmap = parent.groupBy(bitmap_word_index(parent_key).alias("word")).agg(
        bit_or(bitmap_bit_mask(parent_key)).alias("bits")
    )
    child_keys = child.select(
        col(child_key).alias("key"), bitmap_word_index(child_key).alias("word")
    ).dropna()
    is_orphan = or_zero("bits").bitwiseAND(bitmap_bit_mask("key")) == 0
    return count_by_key(
        lookup(child_keys, stage_for_broadcast(bitmap), ["word"], "left").where(
            is_orphan
        ),
        ["key"],
    )


def is_sampled(key: str, fraction: float, seed: int) -> Column:
    """Return whether an integer key is sampled. Only the key and seed are hashed, so it is consistent across tables."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be from 0 to 1, not {fraction}.")
    key_hash = xxhash64(lit(seed).cast("bigint"), col(key).cast("bigint"))
    normalized_hash = shiftrightunsigned(key_hash, 64 - _DOUBLE_PRECISION_BITS) / float(
        2**_DOUBLE_PRECISION_BITS
    )
    return col(key).isNotNull() & (normalized_hash < fraction)


def orphan_screen(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Detect order lines with a missing order, without joining the orders table and with no false positives."""
    lines, orders = read_tables_concurrently(spark, source, ORDER_KEYS)
    return find_orphan_keys(lines, "l_orderkey", orders, "o_orderkey").toDF(
        "order_key", "line_count"
    )


def consistent_order_sample(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a deterministic sample of the orders with all their lines, so the sampled tables can still be joined.

    Returns each sampled key's row count in both tables. Orphans and orders without lines are sampled at the same rate.
    """
    warehouse = Warehouse.of(spark, target)

    def write_sample(table: str) -> DataFrame:
        sample = read_table(spark, source, table).where(
            is_sampled(ORDER_KEYS[table], fraction, seed)
        )
        warehouse.replace(f"sample.{table}", sample)
        return warehouse.read(f"sample.{table}")

    lines, orders = run_concurrently(spark, write_sample, ORDER_KEYS)
    key_counts = count_relationship_keys(lines, "l_orderkey", orders, "o_orderkey")
    return key_counts.select("key_value", "parent_rows", "child_rows").toDF(
        "order_key", "order_rows", "line_rows"
    )
