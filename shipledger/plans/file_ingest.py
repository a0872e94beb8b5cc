"""Ingest order lines from pipe-delimited text, loading valid records and quarantining the rest for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shipledger.functions.numbers import ratio
from shipledger.session import run_concurrently
from shipledger.sources.delimited import ACCEPTED, parse_lines
from shipledger.sources.schemas import LINEITEM
from shipledger.sources.tables import SourceLike, read_table
from shipledger.sources.warehouse import Target, Warehouse

RAW_FILES_TABLE = "lineitem_files"
FILE_LINES = "bronze.file_lines"
REJECTED_FILE_LINES = "quarantine.file_lines"

_RECORD_KEYS = ["record_id", "file_name"]


def ingest_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Append valid records to bronze and quarantine invalid ones with their raw text and rejection reason.

    The load is idempotent because each dataset skips existing records. Reloading a file adds nothing, and
    a load that failed between the two writes can be completed by retrying it.
    """
    is_valid = col("outcome") == ACCEPTED
    routes = {
        FILE_LINES: (is_valid, list(LINEITEM)),
        REJECTED_FILE_LINES: (~is_valid, ["line_text", col("outcome").alias("reason")]),
    }

    def append_new_records(dataset: str) -> None:
        condition, columns = routes[dataset]
        new_records = records
        if warehouse.exists(dataset):
            new_records = records.join(
                warehouse.read(dataset).select(*_RECORD_KEYS), _RECORD_KEYS, "anti"
            )
        warehouse.append(
            dataset,
            parse_lines(new_records, "line_text", LINEITEM)
            .where(condition)
            .select(*_RECORD_KEYS, *columns),
        )

    run_concurrently(warehouse.spark, append_new_records, routes)


def lineitem_file_ingest(
    spark: SparkSession, source: SourceLike, target: Target = None
) -> DataFrame:
    """Parse raw text lines into typed bronze rows, quarantining those that do not match the schema."""
    warehouse = Warehouse.of(spark, target)
    ingest_records(warehouse, read_table(spark, source, RAW_FILES_TABLE))
    return warehouse.read(FILE_LINES)


def lineitem_file_load_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report how many lines are accepted per input file, and which columns cause the rest to be rejected."""
    outcome_counts = (
        parse_lines(read_table(spark, source, RAW_FILES_TABLE), "line_text", LINEITEM)
        .groupBy("file_name", "outcome")
        .agg(
            count("*").alias("line_count"), F.min("record_id").alias("first_record_id")
        )
    )
    file_line_count = F.sum("line_count").over(Window.partitionBy("file_name"))
    return outcome_counts.withColumn("file_share", ratio("line_count", file_line_count))
