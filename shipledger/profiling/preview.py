"""Preview the rollup directly from the source tables.

The preview has the same columns as gold, but skips the orders join, keeps the source numeric types, and
uses signed delays. ``quality.reconciliation`` reports the differences between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipledger.functions.measures import delay_days
from shipledger.operators.frames import get_first_rows
from shipledger.plans.conformed import CONFORM_SPECS, conformed, with_line_measures
from shipledger.plans.gold import GOLD_KEYS, roll_up
from shipledger.plans.silver import with_supplier_geography
from shipledger.sources.tables import SourceLike, read_tables_concurrently

PREVIEW_TABLES = ("lineitem", "supplier", "nation", "region")


def _join_supplier_geography(df: DataFrame, *dimensions: DataFrame) -> DataFrame:
    return with_supplier_geography(df, *map(conformed, PREVIEW_TABLES[1:], dimensions))


def build_preview_facts(
    lines: DataFrame, supplier: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Build the line facts for the preview. The delay is negative for early receipts and null if a date is missing."""
    renamed = lines.select(
        *(
            col(column).alias(name)
            for name, (column, _) in CONFORM_SPECS["lineitem"].items()
        )
    )
    facts = with_line_measures(
        _join_supplier_geography(renamed, supplier, nation, region)
    )
    return facts.withColumn(
        "ship_delay_days", delay_days("receipt_date", "commit_date")
    )


def get_first_preview_rows(
    lines: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    count: int = 100,
) -> DataFrame:
    """Return the first ``count`` preview rows in key order, each aggregated over all lines in its group.

    Every supplier in the preview has at least one row, so these rows belong to its first ``count``
    suppliers. Finding those from the supplier key alone avoids shuffling all other suppliers' lines.
    """
    supplier_keys = lines.select(col("l_suppkey").alias("supplier_key")).distinct()
    matched_keys = (
        _join_supplier_geography(supplier_keys, supplier, nation, region)
        .select("supplier_key")
        .distinct()
    )
    first_keys = get_first_rows(matched_keys, ["supplier_key"], count).toDF("l_suppkey")
    filtered_lines = lines.join(first_keys, "l_suppkey", "semi")
    return get_first_rows(
        roll_up(build_preview_facts(filtered_lines, supplier, nation, region)),
        GOLD_KEYS,
        count,
    )


def supplier_performance_preview(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Preview the rollup from the sources, without the orders join and with signed delays."""
    return roll_up(
        build_preview_facts(*read_tables_concurrently(spark, source, PREVIEW_TABLES))
    )


def preview_first_rows(
    spark: SparkSession, source: SourceLike, *, count: int = 100
) -> DataFrame:
    """Return the first rows of the rollup preview, in key order."""
    return get_first_preview_rows(
        *read_tables_concurrently(spark, source, PREVIEW_TABLES), count
    )
