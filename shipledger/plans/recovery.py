"""A fault-injection check that verifies, on real storage, that an interrupted load can be resumed safely."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shipledger.operators.frames import union_by_name
from shipledger.plans.medallion import DATASETS, RUN, dataset_label, load_layers
from shipledger.plans.silver import SILVER
from shipledger.sources.tables import SourceLike, read_tables
from shipledger.sources.warehouse import Target, Warehouse


class _SimulatedFailure(Exception):
    """Raised to interrupt the first run of the recovery check."""


def medallion_resume(
    spark: SparkSession,
    source: SourceLike,
    target: Target = None,
    *,
    stop_at: str = SILVER,
) -> DataFrame:
    """Interrupt a load, resume it from persisted state only, and report which run wrote each dataset.

    The first run fails after the files of ``stop_at`` are written but before they are published. To recover
    from a real failure, run ``medallion_end_to_end`` with ``resume``.
    """
    warehouse = Warehouse.of(spark, target)
    tables = read_tables(spark, source)

    def inject_failure(name: str, _df: DataFrame) -> None:
        if name == stop_at:
            raise _SimulatedFailure(name)

    with suppress(_SimulatedFailure):
        load_layers(warehouse.audited(inject_failure), tables)
    readable_after_failure = set(warehouse.names())

    load_layers(warehouse, tables, resume=True)
    return union_by_name(
        warehouse.read(name).agg(
            dataset_label(name),
            lit(name in readable_after_failure).alias("readable_after_stop"),
            lit(warehouse.mark(name, RUN)).alias("completed_in_run"),
            count("*").alias("row_count"),
        )
        for name in DATASETS
    )
