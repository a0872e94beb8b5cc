"""Count rows per key, on one table or on both sides of a relationship."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct


def count_by_key(
    df: DataFrame, keys: Sequence[Column | str], count_col: str = "rows"
) -> DataFrame:
    """Count the rows for each combination of ``keys``, treating null as a distinct value."""
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def count_relationship_keys(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Count ``child_rows`` and ``parent_rows`` for every ``key_value`` on either side of a relationship.

    This profiles a join without running it. Only partial counts are shuffled, once, so a hot key contributes
    one row per task and duplicate keys do not fan out. Null parent keys are excluded.
    """

    def tag_side(
        df: DataFrame, key: str, child_flag: int, parent_flag: int
    ) -> DataFrame:
        return df.select(
            col(key).alias("key_value"),
            lit(child_flag).alias("children"),
            lit(parent_flag).alias("parents"),
        )

    tagged_parent = tag_side(
        parent.where(col(parent_key).isNotNull()), parent_key, 0, 1
    )
    return (
        tag_side(child, child_key, 1, 0)
        .unionByName(tagged_parent)
        .groupBy("key_value")
        .agg(
            F.sum("children").alias("child_rows"), F.sum("parents").alias("parent_rows")
        )
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[str]
) -> DataFrame:
    """Keep one full row per key, adding the key's row count (``copies``) and distinct row count (``versions``).

    The greatest row is kept, comparing the ``prefer`` columns first and then the rest in schema order, with
    nulls ranked lowest. The result is therefore independent of input row order.
    """
    ranking_cols = [
        *prefer,
        *(name for name in df.columns if name not in (*keys, *prefer)),
    ]
    deduplicated = (
        count_by_key(df, df.columns, "_copies")
        .groupBy(*keys)
        .agg(
            F.max(struct(*ranking_cols)).alias("_best"),
            F.sum("_copies").alias("copies"),
            count("*").alias("versions"),
        )
    )
    return deduplicated.select(*keys, "_best.*", "copies", "versions").select(
        *df.columns, "copies", "versions"
    )


def find_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys whose rows differ between two DataFrames, including changes in duplicate counts."""
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    count_diffs = signed.groupBy(*before.columns).agg(F.sum("_sign").alias("_balance"))
    return count_diffs.where(col("_balance") != 0).select(*keys).distinct()
