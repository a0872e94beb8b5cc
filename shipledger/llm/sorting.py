"""Distributed scans over globally sorted rows, where each task only sees its own partition.

Rows are split into balanced range partitions, even within a run of equal keys. Each task scans its partition, and
results that depend on other partitions are corrected using one or two rows per partition.

Each row represents a ``position`` in a ``string``. Scan results are shuffled by string in bundles and aggregated into
one array per string, with a value for each position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from shipledger.llm.arrays import (
    to_list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from shipledger.llm.bundles import (
    compute_num_buckets,
    build_bundle_schema,
    get_bundle_sizes,
    bundle_by_key,
    bundle_by_bucket,
    coalesce_batches,
    map_buckets,
    unpack_bundles,
)
from shipledger.llm.tasks import Columns, map_partitions, stage_with_shuffle_cleanup
from shipledger.scratch import release

POSITION_COLUMNS = ["string", "position"]

_NAMES_PER_PARTITION = 2**40
_SAMPLES_PER_PARTITION = 60

# Post-processes a scan's output arrays while the scan is still staged. Its result is staged in place of the scan.
Finalizer = Callable[[DataFrame], DataFrame]


class SuffixRows(NamedTuple):
    """Defines integer rows for the positions in ``strings``, whose ``symbols`` arrays hold about ``total`` elements.

    ``rows`` takes a batch of strings, row indices into that batch and a position for each index. It returns ``width``
    sort key columns, then the target string and position for the result, then any extra columns.
    """

    strings: DataFrame
    total: float
    rows: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns]
    width: int


def compare_adjacent_rows(
    df: DataFrame,
    sort_columns: Sequence[str],
    compare: Callable[[pa.RecordBatch], Columns],
    result_columns: Sequence[str],
    estimated_rows: float,
) -> DataFrame:
    """Apply ``compare`` to sorted batches so that every globally adjacent pair of rows is adjacent in some batch.

    ``compare`` returns a small non-negative integer per row for each of the ``result_columns``. A row may appear in
    several batches, sometimes next to a row that is not its neighbour in the global order. Its maximum value in each
    column is kept.
    """
    num_buckets = compute_num_buckets(df.sparkSession, estimated_rows)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        boundary_rows = []

        def compare_batch(batch: pa.RecordBatch) -> Columns:
            extended = pa.concat_batches([*boundary_rows[1:], batch])
            boundary_rows[:] = [
                boundary_rows[0] if boundary_rows else batch.take([0]),
                batch.slice(len(batch) - 1),
            ]
            return *extended.select(POSITION_COLUMNS).columns, *compare(extended)

        for matrix in coalesce_batches(map(compare_batch, batches)):
            yield _bundle_by_string(matrix, num_buckets, blanks=1)
        for row in boundary_rows:
            yield *[pa.nulls(1)] * (3 + len(result_columns)), row.to_struct_array()

    def unpack_results(batch: pa.RecordBatch) -> Columns:
        return [unpack_bundles(batch[name]) for name in result_columns]

    schema = f"{build_bundle_schema(*POSITION_COLUMNS, *result_columns)}, edge {df.schema.simpleString()}"
    scanned_df = stage_with_shuffle_cleanup(
        map_partitions(
            df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
            scan_partition,
            schema,
        )
    )
    boundaries_df = (
        scanned_df.where(col("edge").isNotNull()).select("edge.*").distinct()
    )
    cross_partition_df = map_partitions(
        boundaries_df.repartition(1).sortWithinPartitions(*sort_columns),
        scan_partition,
        schema,
    )
    bundles_df = (
        scanned_df.union(cross_partition_df).where(col("edge").isNull()).drop("edge")
    )
    array_schema = ", ".join(f"{name} array<int>" for name in result_columns)
    return _finalize_scan(
        scanned_df,
        _aggregate_by_string(
            bundles_df, num_buckets, unpack_results, np.maximum, array_schema
        ),
    )


def assign_lexicographic_names(suffixes: SuffixRows) -> DataFrame:
    """Assign lexicographic ``names``: integers that preserve the order and equality of the rows' sort keys."""
    num_buckets = compute_num_buckets(suffixes.strings.sparkSession, suffixes.total)

    def scan_partition(
        sort_keys: np.ndarray, location: np.ndarray
    ) -> Iterator[Columns]:
        # Each bundle stores the first name in its partition, and its rows store offsets from that name.
        local_ranks = np.cumsum(run_start_mask(*sort_keys)) - 1
        columns = _bundle_by_string([*location, local_ranks], num_buckets, blanks=1)
        yield *columns, np.zeros(len(columns[0]), np.int64)
        yield *[pa.nulls(2)] * 4, [
            sort_keys[:, index].tobytes() for index in (0, -1)
        ], local_ranks[[0, -1]]

    def resolve_global_names(batch: pa.RecordBatch) -> Columns:
        local_ranks = unpack_bundles(batch["steps"])
        sizes = get_bundle_sizes(batch["steps"])
        base_names, canonical_names = (
            batch[column].to_numpy().repeat(sizes) for column in ("name", "earliest")
        )
        return [np.where(local_ranks == 0, canonical_names, base_names + local_ranks)]

    scanned_df = _scan_sorted_partitions(
        suffixes,
        0,
        num_buckets,
        scan_partition,
        f"{build_bundle_schema(*POSITION_COLUMNS, 'steps')}, edge binary, name long",
    )
    scanned_df = stage_with_shuffle_cleanup(
        scanned_df.withColumn(
            "name", col("name") + spark_partition_id() * lit(_NAMES_PER_PARTITION)
        )
    )
    # A run of equal keys that spans partitions uses the name from its first partition.
    canonical_name = F.min("name").over(Window.partitionBy("edge")).alias("earliest")
    aliases_df = (
        scanned_df.where(col("edge").isNotNull())
        .select("name", canonical_name)
        .distinct()
    )
    bundles_df = (
        scanned_df.where(col("edge").isNull())
        .drop("edge")
        .join(broadcast(aliases_df), "name")
    )
    return _finalize_scan(
        scanned_df,
        _aggregate_by_string(
            bundles_df, num_buckets, resolve_global_names, np.add, "names array<long>"
        ),
    )


def count_preceding_rows(
    suffixes: SuffixRows, counted_kinds: Sequence[Sequence[int]], finalize: Finalizer
) -> DataFrame:
    """Count the rows that precede each row in sort order, and sum these ``counts`` per position.

    The last two columns of a row are its zero-based kind and an initial count. A row of kind k adds the number of
    preceding rows with a kind in ``counted_kinds[k]`` to its initial count.
    """
    num_buckets = compute_num_buckets(suffixes.strings.sparkSession, suffixes.total)
    kinds = np.arange(len(counted_kinds))
    count_mask = np.array([np.isin(kinds, included) for included in counted_kinds])

    def scan_partition(
        _sort_keys: np.ndarray, payload: np.ndarray
    ) -> Iterator[Columns]:
        *location, kind, initial_count = payload
        increments = count_mask.take(kind, axis=1)
        flat_indices = kind * len(kind) + np.arange(len(kind))
        preceding_count = np.cumsum(increments, axis=1, dtype=np.int32).take(
            flat_indices
        ) - increments.take(flat_indices)
        yield _bundle_by_string(
            [*location, kind, initial_count + preceding_count], num_buckets, blanks=2
        )
        yield *[pa.nulls(len(kinds))] * 5, kinds, increments.sum(axis=1)

    def add_partition_offsets(batch: pa.RecordBatch) -> Columns:
        flat_indices = parent_indices(get_bundle_sizes(batch["kinds"])) * len(
            kinds
        ) + unpack_bundles(batch["kinds"])
        return [
            batch["earlier"].flatten().to_numpy().take(flat_indices)
            + unpack_bundles(batch["counts"])
        ]

    schema = f"{build_bundle_schema(*POSITION_COLUMNS, 'kinds', 'counts')}, kind int, total long"
    scanned_df = stage_with_shuffle_cleanup(
        _scan_sorted_partitions(
            suffixes, 2, num_buckets, scan_partition, schema
        ).withColumn("slice", spark_partition_id())
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy("kind").orderBy("slice")
    ) - col("total")
    offsets_df = (
        scanned_df.where(col("total").isNotNull())
        .select("slice", "kind", partition_offset.alias("earlier"))
        .groupBy("slice")
        .agg(
            F.array(
                *(
                    F.max(when(col("kind") == kind, col("earlier")))
                    for kind in kinds.tolist()
                )
            )
        )
        .toDF("slice", "earlier")
    )
    bundles_df = (
        scanned_df.where(col("total").isNull())
        .drop("kind", "total")
        .join(broadcast(offsets_df), "slice")
    )
    return _finalize_scan(
        scanned_df,
        finalize(
            _aggregate_by_string(
                bundles_df,
                num_buckets,
                add_partition_offsets,
                np.add,
                "counts array<long>",
            )
        ),
    )


def _scan_sorted_partitions(
    suffixes: SuffixRows,
    num_extra_columns: int,
    num_partitions: int,
    scan_partition: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Scan each sorted partition as two matrices: the sort keys, and the string, position and extra columns."""
    strings_df, _, build_rows, key_width = suffixes
    bounds = _sample_range_bounds(suffixes, num_partitions)
    column_names = [
        f"column_{index}"
        for index in range(key_width + len(POSITION_COLUMNS) + num_extra_columns)
    ]

    def explode_positions(batch: pa.RecordBatch) -> Columns:
        sizes = pc.list_value_length(batch["symbols"]).to_numpy()
        return build_rows(batch, parent_indices(sizes), concat_ranges(0, sizes))

    def partition_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for matrix in coalesce_batches(map(explode_positions, batches)):
            yield bundle_by_bucket(
                matrix, _assign_partition_ids(matrix[: len(bounds)], bounds)
            )

    def sort_and_scan(batch: pa.RecordBatch) -> Iterable[Columns]:
        matrix = np.stack([unpack_bundles(batch[name]) for name in column_names])
        matrix = matrix.take(np.argsort(_build_sort_key(matrix[:key_width])), axis=1)
        return scan_partition(matrix[:key_width], matrix[key_width:])

    return map_buckets(
        map_partitions(
            strings_df, partition_by_range, build_bundle_schema(*column_names)
        ),
        num_partitions,
        sort_and_scan,
        schema,
    )


def _sample_range_bounds(suffixes: SuffixRows, num_partitions: int) -> np.ndarray:
    """Estimate the lower bound of each partition after the first from a sample. String and position break ties."""
    strings_df, total_symbols, build_rows, key_width = suffixes
    fraction, key_width = min(
        1, num_partitions * _SAMPLES_PER_PARTITION / max(total_symbols, 1)
    ), key_width + len(POSITION_COLUMNS)

    def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = pc.list_value_length(batch["symbols"]).to_numpy()
            sample_counts = np.maximum(np.round(sizes * fraction).astype(int), 1)
            row_indices = parent_indices(sample_counts)
            hashes = mix64(
                mix64(batch["string"].to_numpy().view(np.uint64))[row_indices]
                + concat_ranges(1, sample_counts).view(np.uint64)
            )
            yield build_rows(
                batch, row_indices, hashes.view(np.int64) % sizes[row_indices]
            )[:key_width]

    sampled_df = strings_df.where(
        shiftrightunsigned(xxhash64("string"), 32) / 2**32 < size("symbols") * fraction
    )
    samples = map_partitions(
        sampled_df,
        sample_rows,
        ", ".join(f"column_{index} long" for index in range(key_width)),
    ).collect()
    sorted_samples = np.array(sorted(samples), np.int64).reshape(-1, key_width)
    return (
        sorted_samples[np.arange(1, num_partitions) * len(samples) // num_partitions]
        if samples
        else sorted_samples
    ).T.copy()


def _assign_partition_ids(sort_keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each row's partition ID: the number of bounds at or below it. The first column usually suffices."""
    partition_ids = np.searchsorted(bounds[0], sort_keys[0], "right")
    if num_bounds := bounds.shape[1]:
        tied_indices = np.flatnonzero(bounds[0].take(partition_ids - 1) == sort_keys[0])
        key = _build_sort_key(np.hstack([bounds, sort_keys.take(tied_indices, axis=1)]))
        partition_ids[tied_indices] = np.searchsorted(
            key[:num_bounds], key[num_bounds:], "right"
        )
    return partition_ids


def _build_sort_key(columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer key per row, preserving lexicographic order."""
    key = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        has_wide_range = int(column.max()) - int(column.min()) >= 2**31
        digit = (
            np.unique(column, return_inverse=True)[1]
            if has_wide_range
            else column - column.min()
        )
        radix = int(digit.max()) + 1
        if (int(key.max()) + 1) * radix >= 2**63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * radix + digit
    return key


def _bundle_by_string(columns: Columns, num_buckets: int, blanks: int) -> Columns:
    """Bundle rows by string ID (the first column) and append ``blanks`` null columns."""
    bundles = bundle_by_key(columns, columns[0], num_buckets)
    return *bundles, *[pa.nulls(len(bundles[0]))] * blanks


def _aggregate_by_string(
    bundles_df: DataFrame,
    num_buckets: int,
    get_values: Callable[[pa.RecordBatch], Columns],
    combine: np.ufunc,
    array_schema: str,
) -> DataFrame:
    """Collect bundled values into arrays per string, reducing values at the same position with ``combine``."""

    def aggregate_bucket(batch: pa.RecordBatch) -> Iterator[Columns]:
        string_ids = pa.array(unpack_bundles(batch["string"])).dictionary_encode()
        position = unpack_bundles(batch["position"])
        string_indices = string_ids.indices.to_numpy().astype(np.int64)
        sizes = np.zeros(len(string_ids.dictionary), np.int64)
        np.maximum.at(sizes, string_indices, position + 1)
        offsets = sizes_to_offsets(sizes)
        columns = get_values(batch)
        flat_indices = offsets.take(string_indices) + position
        combined = np.zeros((len(columns), offsets[-1]), np.int64)
        for array, column in zip(combined, columns):
            combine.at(array, flat_indices, column)
        yield string_ids.dictionary, *(
            to_list_array(array, offsets) for array in combined
        )

    return map_buckets(
        bundles_df, num_buckets, aggregate_bucket, f"string long, {array_schema}"
    )


def _finalize_scan(scanned_df: DataFrame, result_df: DataFrame) -> DataFrame:
    staged_df = stage_with_shuffle_cleanup(result_df)
    release(scanned_df)
    return staged_df
