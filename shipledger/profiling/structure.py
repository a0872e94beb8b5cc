"""Profile source schemas and row counts, and check a candidate source for schema compatibility."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from shipledger.operators.frames import create_local_dataframe, union_by_name, summarize
from shipledger.session import run_concurrently
from shipledger.sources.schemas import COLUMNS
from shipledger.sources.tables import Source, SourceLike, read_named_tables, read_table

_TABLE_NOT_FOUND_ERRORS = {
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
}


def list_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of schema metadata per column of each table, without reading any data."""
    columns = [
        (name, position, field.name, field.dataType.simpleString(), field.nullable)
        for name, df in tables.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "table_name string, ordinal int, column_name string, data_type string, nullable boolean"
    return create_local_dataframe(spark, columns, schema)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact ``row_count`` of each table, sorted by name. All tables are counted in one query."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return union_by_name(counts).orderBy("table_name")


def check_columns(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Return the schema ``status``, null count and failed cast count of each required column, in one scan."""
    actual_columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}

    def check_column(name: str, expected_type: str) -> Column:
        status = "missing"
        null_count = lit(None)
        failed_casts = lit(None)
        if name.lower() in actual_columns:
            column, dtype = actual_columns[name.lower()]
            status = "same_type" if dtype == expected_type else "other_type"
            null_count = count_if(col(column).isNull())
            failed_casts = count_if(
                col(column).isNotNull()
                & _try_cast_column(df, column, expected_type).isNull()
            )
        return struct(
            lit(name).alias("column_name"),
            lit(expected_type).alias("expected_type"),
            lit(status).alias("status"),
            null_count.cast("bigint").alias("null_rows"),
            failed_casts.cast("bigint").alias("unconvertible_rows"),
        )

    return summarize(
        df,
        (
            check_column(name, expected_type)
            for name, expected_type in expected_types.items()
        ),
    )


def _try_cast_column(df: DataFrame, column: str, sql_type: str) -> Column:
    """Cast a column, returning null for invalid values and for unsupported casts such as int to date."""
    cast_column = col(column).try_cast(sql_type)
    try:
        df.select(cast_column)
    except AnalysisException:
        return lit(None)
    return cast_column


def schema_report(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the columns and types of every source table."""
    return list_columns(spark, read_named_tables(spark, source))


def table_row_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the rows of every source table, sorted by table name."""
    return count_table_rows(read_named_tables(spark, source))


def source_schema_check(
    spark: SparkSession, source: SourceLike, *, candidate: SourceLike | None = None
) -> DataFrame:
    """Check a candidate source for missing required columns, type mismatches, nulls and failed casts.

    Expected types come from the current ``source``. The candidate defaults to the unprefixed tables at
    the same location. Violations are reported and never fail the job.
    """
    source = Source.of(source)
    candidate = Source.of(
        candidate or Source(source.location, source.format, prefix="")
    )

    def check_table(table: str) -> DataFrame:
        expected_types = dict(
            read_table(spark, source, table).select(*COLUMNS[table]).dtypes
        )
        try:
            candidate_df = read_table(spark, candidate, table)
        except AnalysisException as error:
            if error.getCondition() not in _TABLE_NOT_FOUND_ERRORS:
                raise
            candidate_df = spark.range(0).select()
        return check_columns(candidate_df, expected_types).select(
            lit(candidate.name(table)).alias("table_name"), "*"
        )

    return union_by_name(run_concurrently(spark, check_table, COLUMNS))
