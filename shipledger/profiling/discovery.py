"""Discover candidate join keys between tables from overlapping column values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shipledger.functions.numbers import ratio
from shipledger.operators.frames import union_by_name
from shipledger.operators.keys import count_by_key
from shipledger.sources.tables import SourceLike, read_named_tables


def find_column_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return join metrics for every ordered pair of integer columns from different tables that share a value.

    No join is executed. Each table is scanned once for its value counts, then the columns containing each value
    are collected into a list, whose size is bounded by the number of columns in the schemas.
    """
    integer_types = ("int", "bigint")
    columns = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype in integer_types
    ]

    def unpivot_table(table: str) -> DataFrame:
        table_columns = [
            (index, name)
            for index, (table_name, name) in enumerate(columns)
            if table_name == table
        ]
        value_structs = (
            struct(
                lit(index).alias("column"),
                col(f"`{name}`").cast("bigint").alias("value"),
            )
            for index, name in table_columns
        )
        return (
            tables[table]
            .select(inline(array(*value_structs)))
            .where(col("value").isNotNull())
        )

    value_counts = count_by_key(
        union_by_name(map(unpivot_table, dict(columns))), ["value", "column"]
    )
    child, parent = col("child"), col("parent")
    column_pairs = (
        value_counts.groupBy("value")
        .agg(collect_list(struct("column", "rows")).alias("holders"))
        .withColumn("child", explode("holders"))
        .withColumn("parent", explode("holders"))
        .groupBy(child.column.alias("from"), parent.column.alias("to"))
        .agg(
            count("*").alias("shared"),
            F.sum(child.rows).alias("matched"),
            F.sum(child.rows.cast("decimal(19,0)") * parent.rows).alias("joined"),
        )
    )

    def get_column_total(side: str, metric: str) -> Column:
        """Return a column's total for ``metric``, taken from the row that pairs the column with itself."""
        return F.max(when(col("from") == col("to"), col(metric))).over(
            Window.partitionBy(side)
        )

    table_names, column_names = (lit(list(names)) for names in zip(*columns))
    return (
        column_pairs.select(
            table_names[col("from")].alias("child_table"),
            column_names[col("from")].alias("child_column"),
            table_names[col("to")].alias("parent_table"),
            column_names[col("to")].alias("parent_column"),
            col("shared").alias("shared_values"),
            ratio("matched", get_column_total("from", "matched")).alias("match_rate"),
            ratio("shared", get_column_total("to", "shared")).alias("parent_coverage"),
            ratio(
                get_column_total("to", "shared"), get_column_total("to", "matched")
            ).alias("parent_uniqueness"),
            col("joined").alias("joined_rows"),
        )
        .where(col("child_table") != col("parent_table"))
        .withColumn("joined_rows", col("joined_rows").cast("bigint"))
    )


def join_discovery(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Infer candidate joins between the source tables without declared keys, with match rates and row counts."""
    return find_column_overlaps(read_named_tables(spark, source))
