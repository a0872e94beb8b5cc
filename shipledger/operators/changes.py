"""Apply change data capture (CDC) feeds to tables, and compare two versions of a table.

A change record has ``change_id``, ``op`` and ``changed_at`` in addition to the table's columns. Changes to a key
are ordered by ``changed_at`` and then ``change_id``, never by arrival time. Rows with the same
``change_id`` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when, xxhash64

from shipledger.functions.dates import month_start
from shipledger.functions.numbers import or_zero
from shipledger.operators.frames import union_by_name
from shipledger.operators.joins import lookup, sparse_lookup
from shipledger.operators.ordered import with_running_aggregates, running_min

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
BEFORE, AFTER = 1, 2


def is_delete() -> Column:
    return col("op") == "D"


def is_insert() -> Column:
    return col("op") == "I"


def get_latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Aggregating reduces hot keys before the shuffle and supports streaming."""
    payload_columns = [
        name for name in feed.columns if name not in (*keys, *CHANGE_ORDER_COLUMNS)
    ]
    latest_changes = feed.groupBy(*keys).agg(
        F.max(struct(*CHANGE_ORDER_COLUMNS, *payload_columns)).alias("_latest")
    )
    return latest_changes.select(*keys, "_latest.*").select(*feed.columns)


def apply_latest_changes(
    df: DataFrame, latest_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to ``df`` from a feed with at most one change per key."""
    unchanged = sparse_lookup(df, latest_changes.select(*keys), keys, "anti")
    return unchanged.unionByName(latest_changes.where(~is_delete()).select(*df.columns))


def apply_changes(df: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change feed to ``df``. Each key's latest change replaces or deletes all rows with that key.

    Rows with no matching change or a null in their key are left unchanged, including duplicates.
    """
    return apply_latest_changes(df, get_latest_changes(feed, keys), keys)


def tag_before_and_after(
    df: DataFrame, feed: DataFrame, keys: Sequence[str], tag_column: str
) -> DataFrame:
    """Return the rows from before and after applying a feed, with a ``BEFORE``/``AFTER`` bitmask in ``tag_column``."""
    latest_changes = get_latest_changes(feed, keys)
    existing = lookup(
        df,
        feed.select(*keys).distinct().withColumn(tag_column, lit(BEFORE)),
        keys,
        "left",
    )
    upserts = latest_changes.where(~is_delete()).select(
        *df.columns, lit(AFTER).alias(tag_column)
    )
    return existing.fillna({tag_column: BEFORE | AFTER}).unionByName(upserts)


def filter_unapplied_changes(
    changes: DataFrame, applied: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that are newer than the position, if any, recorded for their key in ``applied``."""
    joined = changes.join(
        applied.select(*keys, struct(*CHANGE_ORDER_COLUMNS).alias("_applied")),
        list(keys),
        "left",
    )
    return joined.where(
        col("_applied").isNull() | (struct(*CHANGE_ORDER_COLUMNS) > col("_applied"))
    ).select(*changes.columns)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns, cast to decimal so that it can be summed without overflow."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")


def compare_by_month(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return each side's row count per ship month, and whether any values or duplicate counts differ.

    The sides are compared by checksum (the sum of 64-bit row hashes), so their rows are never joined or shuffled.
    """
    projection = month_start("ship_date"), lit(1), row_hash(stored.columns)
    return compare_hashes(
        stored.select(*projection), fresh.select(*projection), ["ship_month"]
    )


def compare_hashes(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare row counts and checksums by ``keys``. Each input has the keys, a row count and a hash sum, in order."""
    is_stored = col("is_stored")
    hashes = col("hash")

    def tag_side(df: DataFrame, is_stored_side: bool) -> DataFrame:
        return df.toDF(*keys, "rows", "hash").withColumn(
            "is_stored", lit(is_stored_side)
        )

    return (
        union_by_name([tag_side(stored, True), tag_side(fresh, False)])
        .groupBy(*keys)
        .agg(
            or_zero(F.sum(when(is_stored, col("rows")))).alias("stored_rows"),
            or_zero(F.sum(when(~is_stored, col("rows")))).alias("fresh_rows"),
            (F.sum(when(is_stored, hashes).otherwise(-hashes)) != 0).alias("is_stale"),
        )
    )


def build_version_history(
    snapshot: DataFrame, feed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with ``change_id``, ``valid_from``, ``valid_to`` and ``is_current``.

    Distinct snapshot rows are the initial versions and have a null ``valid_from``. Each change closes the open
    versions of its key and, unless it is a delete, opens a new one, even if no value differs.
    """
    changes = feed.select(*snapshot.columns, "op", *CHANGE_ORDER_COLUMNS).distinct()
    newest_first = [desc(name) for name in CHANGE_ORDER_COLUMNS]
    end_dated = with_running_aggregates(
        changes,
        keys,
        newest_first,
        {"valid_to": running_min("changed_at")},
        include_current=False,
    )
    new_versions = end_dated.where(~is_delete()).select(
        *snapshot.columns,
        "change_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
    first_change = feed.groupBy(*keys).agg(F.min("changed_at").alias("valid_to"))
    initial_versions = lookup(
        snapshot.dropna(subset=list(keys)).distinct(), first_change, keys, "left"
    )
    return union_by_name([new_versions, initial_versions]).withColumn(
        "is_current", col("valid_to").isNull()
    )
