"""Helpers to select, cast and union DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shipledger.functions.numbers import strict_cast

# Maps each output column name to its source column and target data type.
ConformSpec = Mapping[str, tuple[str, str]]

_MAX_PARTIAL_SKETCHES = 8_192


class MissingColumnError(ValueError):
    """Raised when a source is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Fail fast if required columns are missing, listing all of them in one error."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks the columns {', '.join(missing)}.")


def conform(
    df: DataFrame, spec: ConformSpec, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast columns per ``spec``, keeping ``passthrough`` columns as is. An invalid cast fails the job."""
    dtypes = dict(df.dtypes)
    cast_columns = (
        source if dtypes.get(source) == dtype else strict_cast(source, dtype)
        for source, dtype in spec.values()
    )
    return df.select(*cast_columns, *passthrough).toDF(*spec, *passthrough)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_reports(*reports: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    combined = union_by_name(reports)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def summarize(df: DataFrame, summaries: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, all computed in a single pass."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since a single task has to merge the partial sketches from all partitions."""
    return df.coalesce(_MAX_PARTIAL_SKETCHES)


def get_first_rows(
    df: DataFrame, order_by: Iterable[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows without a full sort. Columns given by name sort ascending with nulls last."""
    return df.orderBy(
        *(asc_nulls_last(key) if isinstance(key, str) else key for key in order_by)
    ).limit(limit)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Iterable[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python workers to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
