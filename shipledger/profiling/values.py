"""Column profiling: value ranges, summary statistics and most frequent values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, stddev_samp, struct, trim, when

from shipledger.functions.numbers import or_zero, ratio, weighted_count_if
from shipledger.operators.frames import create_local_dataframe, union_by_name, summarize
from shipledger.operators.keys import count_by_key
from shipledger.sources.tables import SourceLike, read_named_tables, read_table

LINE_DATES = {
    "shipdate": "l_shipdate",
    "commitdate": "l_commitdate",
    "receiptdate": "l_receiptdate",
}
LINE_AMOUNTS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")

_STATISTICS = {
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "mean": lambda column: ratio(F.sum(column), F.count(column)),
    "stddev": stddev_samp,
}


def compute_value_ranges(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return a single row with ``min_<label>`` and ``max_<label>`` for each labelled column."""
    return df.agg(
        *(
            _STATISTICS[agg](name).alias(f"{agg}_{label}")
            for label, name in columns.items()
            for agg in ("min", "max")
        )
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per summary statistic, as doubles, in one scan. Nulls are ignored per column."""
    statistics = (
        struct(
            lit(label).alias("summary"),
            *(agg_func(name).cast("double").alias(name) for name in columns),
        )
        for label, agg_func in _STATISTICS.items()
    )
    return summarize(df, statistics)


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null, exact distinct and blank counts, maximum string length and mode of every column.

    All metrics derive from one frequency count by (column, value), so each table is scanned once.
    """
    columns = [
        (table, name, dtype == "string")
        for table, df in tables.items()
        for name, dtype in df.dtypes
    ]
    column_ids = {
        (table, name): column_id for column_id, (table, name, _) in enumerate(columns)
    }

    def unpivot(table: str, df: DataFrame) -> DataFrame:
        string_df = df.select(
            *(
                df[name].cast("string").alias(str(column_ids[table, name]))
                for name in df.columns
            )
        )
        return string_df.unpivot([], string_df.columns, "number", "value")

    frequencies = count_by_key(
        union_by_name(unpivot(table, df) for table, df in tables.items()),
        ["number", "value"],
    )
    value, count = col("value"), col("rows")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    column_metrics = frequencies.groupBy(col("number").cast("int").alias("number")).agg(
        F.sum(count).alias("row_count"),
        weighted_count_if(value.isNull(), count).alias("null_count"),
        F.count(value).alias("distinct_count"),
        weighted_count_if(trim(value) == "", count).alias("blank_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent.alias("top"),
    )

    def null_unless_string(metric: Column) -> Column:
        return when(col("is_text"), metric)

    column_metadata = create_local_dataframe(
        spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "number int, table_name string, column_name string, is_text boolean",
    )
    return column_metadata.join(column_metrics, "number", "left").select(
        "table_name",
        "column_name",
        *(
            or_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        null_unless_string(or_zero("blank_count")).alias("blank_count"),
        null_unless_string(col("max_length")).alias("max_length"),
        col("top.value").alias("top_value"),
        or_zero(-col("top.rank")).alias("top_count"),
    )


def date_ranges(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the earliest and latest ship, commit and receipt dates, including placeholder dates."""
    return compute_value_ranges(read_table(spark, source, "lineitem"), LINE_DATES)


def numeric_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Describe quantity, price, discount and tax by count, range, mean and sample standard deviation."""
    return describe_numeric_columns(read_table(spark, source, "lineitem"), LINE_AMOUNTS)


def column_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile every column of every source table."""
    return profile_columns(spark, read_named_tables(spark, source))
