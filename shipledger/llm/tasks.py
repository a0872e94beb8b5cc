"""Run NumPy code on Arrow batches inside Spark tasks, and stage the intermediate results of long jobs."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructType

from shipledger.files import TemporaryHadoopDirectory, generate_unique_name
from shipledger.llm.arrays import split_by_size, run_start_mask, find_run_bounds
from shipledger.scratch import get_scratch_root, staged
from shipledger.session import overridden

# The columns of a batch in schema order. Each is an Arrow array, a NumPy array or a list.
Columns = Sequence

_CHUNK_BYTES = 256 * 1024
_BYTES_PER_ROW = 64
_STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: both the JVM and Python hold them off-heap, and they are split into small chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_ship_library_lock = threading.Lock()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``transform`` with ``mapInArrow``, casting the columns it yields to the types in ``schema``."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            arrays = [
                _to_arrow_array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The Python worker is reused, and its next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_chunks(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each chunk of rows produced by ``iter_text_chunks``."""
    return map_partitions(
        df,
        lambda batches: map(transform, iter_text_chunks(batches, chunk_bytes)),
        schema,
    )


def filter_by_text(
    df: DataFrame,
    text: Column,
    predicate: Callable[[pa.Array], np.ndarray],
    chunk_bytes: int,
) -> DataFrame:
    """Keep the rows whose ``text`` satisfies ``predicate``. No other column leaves the JVM."""
    _ship_library(df.sparkSession)

    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})], chunk_bytes)
        return pa.array(np.concatenate([predicate(chunk["text"]) for chunk in chunks]))

    return df.where(arrow_udf(evaluate_predicate, BooleanType())(text))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each.

    Intermediate arrays are many times larger than the text, so small chunks bound memory use and fit in the CPU cache.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes + _BYTES_PER_ROW, chunk_bytes):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    *,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``transform`` to sorted batches of complete groups. The caller must ensure group sizes are bounded."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Buffer a group's slices so they are concatenated only once, however many batches the group spans.
        pending_batches = []
        for batch in batches:
            last_group_start = find_group_bounds(batch, keys)[0][-1]
            if (
                last_group_start
                or pending_batches
                and any(batch[key][0] != pending_batches[0][key][0] for key in keys)
            ):
                pending_batches.append(batch.slice(0, last_group_start))
                yield from transform(_drain_batches(pending_batches))
            pending_batches.append(batch.slice(last_group_start))
        if pending_batches:
            yield from transform(_drain_batches(pending_batches))

    # Use a fixed partition count because even a small input can be expensive to process here.
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys, *order)
    return map_partitions(partitioned_df, process_groups, schema)


def find_group_bounds(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row index of each group in a batch sorted by integer ``keys``."""
    return find_run_bounds(run_start_mask(*(batch[key].to_numpy() for key in keys)))


def stage_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Stage ``df`` and delete its shuffle files immediately, so a job only needs disk space for its largest step."""
    with overridden(df.sparkSession, _STAGING_SPARK_CONF):
        return staged(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _drain_batches(pending_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, freeing their memory before the result is processed."""
    combined = pa.concat_batches(pending_batches)
    pending_batches.clear()
    return combined


def _to_arrow_array(
    column: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return column.cast(kind) if isinstance(column, pa.Array) else pa.array(column, kind)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed, once per application."""
    with _ship_library_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_path = Path(__file__).parents[1]
        # If the library was imported from an archive, --py-files has already distributed it to the executors.
        if package_path.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package_path.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_path.parent).as_posix(),
                        module.read_bytes(),
                    )
            temp_dir = TemporaryHadoopDirectory(spark, get_scratch_root(spark))
            archive_name = f"{generate_unique_name(package_path.name)}.zip"
            temp_dir.create_file(archive_name, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(f"{temp_dir.path}/{archive_name}")
        _contexts_with_library.add(spark.sparkContext)
