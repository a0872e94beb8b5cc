"""Referential integrity checks for the four joins: orphan rows and missing, duplicate or unreferenced parent keys.

The checks return the same numbers as left joins would, but are computed from per-key counts. This keeps
them cheap on hot and duplicate keys, where the joins would be expensive.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from shipledger.functions.numbers import or_zero, ratio, weighted_count_if
from shipledger.operators.frames import union_by_name
from shipledger.operators.joins import lookup
from shipledger.operators.keys import count_relationship_keys, count_by_key
from shipledger.sources.tables import SourceLike, read_tables_concurrently, read_tables


class ForeignKey(NamedTuple):
    """A foreign key between two source tables. ``label`` names the parent in reports."""

    label: str
    child: str
    child_key: str
    parent: str
    parent_key: str


ORDER_FK = ForeignKey("order", "lineitem", "l_orderkey", "orders", "o_orderkey")
SUPPLIER_FK = ForeignKey("supplier", "lineitem", "l_suppkey", "supplier", "s_suppkey")
NATION_FK = ForeignKey("nation", "supplier", "s_nationkey", "nation", "n_nationkey")
REGION_FK = ForeignKey("region", "nation", "n_regionkey", "region", "r_regionkey")
FOREIGN_KEYS = (ORDER_FK, SUPPLIER_FK, NATION_FK, REGION_FK)


def compute_fk_coverage(
    fk: ForeignKey, child: DataFrame, parent: DataFrame
) -> DataFrame:
    """Return one row with the left join's row count, unmatched count and unmatched ratio. Null keys never match."""
    key_counts = count_relationship_keys(child, fk.child_key, parent, fk.parent_key)
    child_rows = col("child_rows")
    parent_rows = col("parent_rows")
    joined_rows = F.sum(child_rows * greatest(parent_rows, lit(1)))
    unmatched_rows = weighted_count_if(parent_rows == 0, child_rows)
    return key_counts.where(child_rows > 0).agg(
        or_zero(joined_rows).alias(f"{fk.child}_rows"),
        unmatched_rows.alias(f"unmatched_{fk.label}_rows"),
        ratio(unmatched_rows, joined_rows).alias(f"unmatched_{fk.label}_ratio"),
    )


def compute_join_path_coverage(
    child: DataFrame, join_path: Sequence[tuple[ForeignKey, DataFrame]]
) -> DataFrame:
    """Return one row with the row count of a chain of left joins and the cumulative unmatched count at each join."""
    foreign_keys = [fk for fk, _ in join_path]
    next_keys = [col(fk.child_key) for fk in foreign_keys[1:]] + [lit(0)]
    path_counts = count_by_key(
        child, [col(foreign_keys[0].child_key).alias("key")], "paths"
    ).withColumn("hops", lit(0))
    for (fk, parent), next_key in zip(join_path, next_keys):
        parent_counts = count_by_key(
            parent.select(col(fk.parent_key).alias("key"), next_key.alias("next")),
            ["key", "next"],
        )
        path_counts = lookup(path_counts, parent_counts, ["key"], "left").select(
            col("next").alias("key"),
            (col("paths") * coalesce("rows", lit(1))).alias("paths"),
            (col("hops") + col("rows").isNotNull().cast("int")).alias("hops"),
        )
    return path_counts.agg(
        or_zero(F.sum("paths")).alias(f"{foreign_keys[0].child}_rows"),
        *(
            weighted_count_if(col("hops") <= join_index, col("paths")).alias(
                f"unmatched_{fk.label}_rows"
            )
            for join_index, fk in enumerate(foreign_keys)
        ),
    )


def compute_geography_coverage(
    supplier: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    return compute_join_path_coverage(
        supplier, [(NATION_FK, nation), (REGION_FK, region)]
    )


def audit_foreign_key(fk: ForeignKey, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Return each key that is ``missing`` from the parent, ``repeated`` in the parent, or ``unused`` by the child.

    ``parent_versions`` counts distinct parent rows, which distinguishes exact duplicates from conflicting records.
    """
    child_keys = child.select(col(fk.child_key).alias("key"), lit(1).alias("children"))
    parent_versions = count_by_key(parent, parent.columns, "_copies").select(
        col(fk.parent_key).alias("key"), "_copies"
    )
    key_counts = (
        union_by_name([child_keys, parent_versions])
        .dropna(subset="key")
        .groupBy("key")
        .agg(
            count("children").alias("child_rows"),
            or_zero(F.sum("_copies")).alias("parent_rows"),
            count("_copies").alias("parent_versions"),
        )
    )
    parent_rows = col("parent_rows")
    issue = (
        when(parent_rows == 0, "missing")
        .when(parent_rows > 1, "repeated")
        .when(col("child_rows") == 0, "unused")
    )
    return key_counts.where(issue.isNotNull()).select(
        lit(fk.child_key).alias("link"),
        col("key").cast("bigint").alias("key_value"),
        issue.alias("issue"),
        "child_rows",
        "parent_rows",
        "parent_versions",
    )


def fk_lineitem_orders(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure how many order lines have no matching order."""
    return compute_fk_coverage(
        ORDER_FK, *read_tables_concurrently(spark, source, ["lineitem", "orders"])
    )


def fk_lineitem_supplier(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure how many order lines have no matching supplier."""
    return compute_fk_coverage(
        SUPPLIER_FK, *read_tables_concurrently(spark, source, ["lineitem", "supplier"])
    )


def fk_supplier_geography(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure how many suppliers have no matching nation or region."""
    return compute_geography_coverage(
        *read_tables_concurrently(spark, source, ["supplier", "nation", "region"])
    )


def parent_key_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List every missing, duplicate or unreferenced parent key in the four joins, with the affected row counts."""
    tables = read_tables(spark, source)._asdict()
    return union_by_name(
        audit_foreign_key(fk, tables[fk.child], tables[fk.parent])
        for fk in FOREIGN_KEYS
    )
