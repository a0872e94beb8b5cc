"""Check whether the stored silver and gold layers are up to date with the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from shipledger.functions.dates import month_start
from shipledger.operators.changes import compare_hashes, row_hash
from shipledger.operators.frames import union_by_name
from shipledger.plans.gold import GOLD, ensure_gold, roll_up
from shipledger.plans.medallion import after_changes, dataset_label
from shipledger.plans.silver import SILVER, line_facts
from shipledger.sources.tables import SourceLike, read_feeds, read_tables
from shipledger.sources.warehouse import Target, Warehouse


def stale_layer_months(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Compare stored silver and gold, per ship month, with a full rebuild from the snapshot and its change feeds.

    Use it to choose the months for a backfill, or to verify incremental refreshes. An empty warehouse is
    first loaded from the snapshot alone.
    """
    warehouse = Warehouse.of(spark, target)
    snapshot = read_tables(spark, source)
    ensure_gold(warehouse, source)
    facts = line_facts(
        after_changes(snapshot, read_feeds(spark, source)),
        skew_like=snapshot,
        bounded=True,
    )
    layers = {name: warehouse.read(name) for name in (SILVER, GOLD)}
    month = month_start("ship_date").alias("month")
    hashes = {name: row_hash(df.columns).alias("hash") for name, df in layers.items()}
    unit_count = lit(1).alias("rows")
    stored = union_by_name(
        df.select(dataset_label(name), month, unit_count, hashes[name])
        for name, df in layers.items()
    )

    # Sum the silver row hashes in the gold rollup, so the sources are joined only once for both layers.
    rebuilt = roll_up(facts, hash=F.sum(hashes[SILVER]))
    silver_entry = struct(
        dataset_label(SILVER), month, col("total_line_items").alias("rows"), "hash"
    )
    gold_entry = struct(dataset_label(GOLD), month, unit_count, hashes[GOLD])
    return compare_hashes(
        stored,
        rebuilt.select(inline(array(silver_entry, gold_entry))),
        ["dataset", "ship_month"],
    )
