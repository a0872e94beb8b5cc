"""Pack many small integer records into a few large rows for efficient shuffling.

For small rows, the per-row overhead of moving data between Spark and Python far outweighs the payload. A bundle is one
row with a ``bucket`` id and one binary value per column, packing many of a task's records for that bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipledger.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    mix64,
    sizes_to_offsets,
)
from shipledger.llm.tasks import Columns, map_partitions, get_shuffle_partitions

# Approximate number of records bundled at a time, and the target number of records per bucket.
_ROWS_PER_BATCH = 2**19


def sum_row_counts(df: DataFrame, row_count: Column) -> float:
    return df.agg(F.sum(row_count)).first()[0] or 0


def compute_num_buckets(spark: SparkSession, num_rows: float) -> int:
    """Return a bucket count large enough for each bucket to fit in a single task."""
    return max(get_shuffle_partitions(spark), math.ceil(num_rows / _ROWS_PER_BATCH))


def build_bundle_schema(*columns: str) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in columns)])


def coalesce_batches(batches: Iterable[Columns]) -> Iterator[np.ndarray]:
    """Combine consecutive batches until they are large enough to bundle, yielding matrices with one row per column."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(np.stack([np.asarray(column, np.int64) for column in batch]))
        num_rows += len(batch[0])
        if num_rows >= _ROWS_PER_BATCH:
            combined = np.hstack(buffer)
            buffer = []
            num_rows = 0
            yield combined
    if num_rows:
        yield np.hstack(buffer)


def bundle_by_key(
    columns: Iterable[np.ndarray], keys: np.ndarray, num_buckets: int
) -> Columns:
    """Hash-partition 64-bit columns into bundles. Records with equal ``keys`` go to the same bucket."""
    return bundle_by_bucket(
        columns, (mix64(keys.view(np.uint64)) >> 32) * num_buckets >> 32
    )


def bundle_by_bucket(columns: Iterable[np.ndarray], bucket_ids: np.ndarray) -> Columns:
    """Pack 64-bit columns into bundles, given the bucket id of each record."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    non_empty = np.flatnonzero(sizes)
    return non_empty, *(
        to_binary_array(column.take(order), sizes_to_offsets(sizes[non_empty]))
        for column in columns
    )


def map_buckets(
    bundles_df: DataFrame,
    num_buckets: int,
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Repartition by bucket and apply ``transform`` to all bundles of each non-empty bucket, one task per bucket."""

    def transform_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if buffered_batches := list(batches):
            batch = pa.concat_batches(buffered_batches)
            buffered_batches.clear()
            yield from transform(batch)

    return map_partitions(
        bundles_df.repartitionById(num_buckets, "bucket"), transform_partition, schema
    )


def unpack_bundles(column: pa.Array) -> np.ndarray:
    """Unpack a bundled column into a flat int64 array, in bundle order."""
    return to_ragged_bytes(column)[0].view(np.int64)


def get_bundle_sizes(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).to_numpy() // 8
