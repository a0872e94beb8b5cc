"""Skew-aware equi-joins.

A side is broadcast only after its size has been checked against the session's
``spark.sql.autoBroadcastJoinThreshold``. Larger inputs use a shuffle join, with hot keys detected by
sampling. Hot-key rows are salted across several tasks and the matching rows are replicated for each salt.
Sampling only affects data distribution: the result always equals that of a plain join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from shipledger.functions.numbers import bitmap_bit_mask, bitmap_word_index, or_zero
from shipledger.operators.frames import create_local_dataframe
from shipledger.scratch import staged
from shipledger.session import cached

_SAMPLE_BYTES_PER_PARTITION = 128 * 1024
_SAMPLE_SEED = 1
# Filter out rare keys before ranking, which would otherwise collect millions of them in one task.
_MIN_SAMPLED_ROWS = 10
# A key is hot if it exceeds half an average partition. Each of its salt buckets holds about a quarter partition.
_HOT_KEYS_PER_PARTITION = 2
_SPLITS_PER_PARTITION = 4
_CACHED_BYTES_PER_PARTITION = 32 * 1024**2
# Approximate ratio of in-memory size (in a sort or hash table) to compressed file size.
_MEMORY_EXPANSION_FACTOR = 8
_MIN_TASK_BYTES = 256 * 1024
# Each broadcast bitmap row takes 16 bytes: a 64-bit word and its index.
_BITS_PER_BROADCAST_BYTE = 4
# Sources without statistics report the maximum possible size, so estimates this large are ignored.
_MAX_PARTITIONS = 2**24


def get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Check Spark's size estimate against the broadcast threshold. The estimate uses file sizes and ignores filters."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= get_broadcast_threshold(rows.sparkSession)


def stage_for_broadcast(rows: DataFrame) -> DataFrame:
    """Stage a likely small DataFrame so Spark sees its actual size, unless its estimate already allows a broadcast."""
    return rows if fits_broadcast(rows) else staged(rows)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of all sources that a DataFrame scans."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def partitions_for(rows: DataFrame, bytes_per_partition: int) -> int:
    """Return a partition count based on input size, with at least one partition per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimate_input_bytes(rows) // bytes_per_partition,
    )


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Return a partition count targeting the advisory size in memory, or None if the input size is small or unknown.

    Spark sizes tasks by compressed bytes, which leaves each with millions of narrow rows to sort or group.
    """
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    num_partitions = partitions_for(
        rows, max(advisory_bytes // _MEMORY_EXPANSION_FACTOR, _MIN_TASK_BYTES)
    )
    return (
        num_partitions
        if spark.sparkContext.defaultParallelism < num_partitions < _MAX_PARTITIONS
        else None
    )


class _HotKey(NamedTuple):
    fingerprint: int
    pieces: int
    huddled: bool


class HotKeys:
    """Detect and salt the values of ``keys`` that are too frequent in ``rows`` for one task.

    Detection runs lazily, once, when a join first needs it. Build this on a plain scan when the joined
    DataFrame is expensive to compute or streaming. If there are no hot keys, neither side is salted.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._measured_with = [self]
        self._found: list[_HotKey] | None = None

    @classmethod
    def together(cls, rows: DataFrame, *key_lists: Sequence[str]) -> list[HotKeys]:
        """Create one instance per list of join keys, all sharing a single scan of ``rows``."""
        group = [cls(rows, keys) for keys in key_lists]
        for member in group:
            member._measured_with = group
        return group

    @property
    def exist(self) -> bool:
        return bool(self._hot)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-key rows and all remaining rows."""
        is_hot = (
            self._fingerprint.isin([key.fingerprint for key in self._hot])
            if self._hot
            else lit(False)
        )
        return rows.where(is_hot), rows.where(~is_hot)

    def deal_out(self, skewed_df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each hot-key row one of that key's salt values.

        The salt is derived from the input partition ID. Unlike a random number, it is stable across task
        retries. Unlike a row hash, it separates exact duplicates and reads no extra columns. A row hash is
        mixed in only if a hot key spans too few partitions, such as when the input is partitioned by that key.
        """
        salt_source = spark_partition_id()
        if any(key.huddled for key in self._hot):
            salt_source = F.hash(salt_source, *skewed_df.columns)
        return self._salted(
            skewed_df, salt_col, lambda num_salts: pmod(salt_source, num_salts)
        )

    def copy_out(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each hot-key row once for each of that key's salt values."""
        return self._salted(
            df, salt_col, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def _salted(
        self, rows: DataFrame, salt_col: str, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if not self._hot:
            return rows
        salt_counts = create_local_dataframe(
            rows.sparkSession,
            (key[:2] for key in self._hot),
            "_hot_key bigint, _pieces int",
        )
        joined = rows.join(
            broadcast(salt_counts), self._fingerprint == col("_hot_key"), "left"
        )
        return joined.select(
            *rows.columns, salt_fn(coalesce("_pieces", lit(1))).alias(salt_col)
        )

    @cached_property
    def _fingerprint(self) -> Column:
        key_types = self._rows.select(*self._keys).dtypes
        return xxhash64(*(col(key).try_cast(sql_type) for key, sql_type in key_types))

    @property
    def _hot(self) -> list[_HotKey]:
        if self._found is None:
            detected = _detect_hot_keys(
                self._rows, [member._fingerprint for member in self._measured_with]
            )
            for member, hot_keys in zip(self._measured_with, detected):
                member._found = hot_keys
        return self._found


def _detect_hot_keys(
    rows: DataFrame, fingerprints: Sequence[Column]
) -> list[list[_HotKey]]:
    """Return the hot keys for each fingerprint expression, at most two per shuffle partition."""
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    hot_keys = [[] for _ in fingerprints]
    if input_bytes <= max(get_broadcast_threshold(spark), 0):
        return hot_keys
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = _HOT_KEYS_PER_PARTITION * partitions
    fraction = min(1.0, partitions * _SAMPLE_BYTES_PER_PARTITION / input_bytes)
    keys = [f"key_{join_index}" for join_index in range(len(fingerprints))]
    frequent_keys = (
        rows.select(*fingerprints, spark_partition_id())
        .toDF(*keys, "part")
        .sample(fraction, _SAMPLE_SEED)
        .groupingSets([*([key] for key in keys), []], *keys)
        .agg(F.count("*").alias("count"), F.max("part") - F.min("part") + 1)
        .where(col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
        .limit(max_hot_keys * len(fingerprints) + 1)
    )
    key_stats = {
        tuple(values): (count, partition_span)
        for *values, count, partition_span in frequent_keys.collect()
    }
    total_count, total_span = key_stats.pop((None,) * len(keys), (0, 0))
    for values, (count, partition_span) in key_stats.items():
        if count * max_hot_keys > total_count:
            join_index = next(
                index for index, value in enumerate(values) if value is not None
            )
            num_salts = math.ceil(
                _SPLITS_PER_PARTITION * partitions * count / total_count
            )
            hot_keys[join_index].append(
                _HotKey(
                    values[join_index],
                    num_salts,
                    huddled=partition_span < min(num_salts, total_span / 2),
                )
            )
    return hot_keys


class LabelPartitioner:
    """Partition a join to co-locate rows with the same ``label``, which must be determined by the join keys.

    Each label gets a contiguous range of partitions proportional to its row count. Labels must have low cardinality,
    like a dataset's partition values. This only affects data distribution: the result equals that of a plain join.
    """

    def __init__(self, rows: DataFrame, label: Column):
        spark = rows.sparkSession
        counts = rows.groupBy(label).count().collect()
        self._label = label
        self._tasks = (
            estimate_partition_count(rows) or spark.sparkContext.defaultParallelism
        )
        *offsets, total = accumulate((count for _, count in counts), initial=0)
        label_ranges = (
            (name, start / total, count / total)
            for (name, count), start in zip(counts, offsets)
        )
        self._shares = create_local_dataframe(
            spark, label_ranges, "_label string, _start double, _share double"
        )

    def apply(
        self, rows: DataFrame, keys: Sequence[str], partition_id_col: str
    ) -> DataFrame:
        """Add each row's target partition ID as ``partition_id_col`` and repartition by it."""
        normalized_hash = shiftrightunsigned(xxhash64(*keys), 32) / 2**32
        position = coalesce(
            col("_start") + col("_share") * normalized_hash, normalized_hash
        )
        joined = rows.join(
            broadcast(self._shares), self._label == col("_label"), "left"
        )
        with_partition_id = joined.select(
            *rows.columns, (position * self._tasks).cast("int").alias(partition_id_col)
        )
        return with_partition_id.repartitionById(self._tasks, partition_id_col)


def repartition_for_aggregation(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Repartition large input by ``keys`` ahead of a high-cardinality aggregation within those keys.

    With nearly as many groups as rows, map-side aggregation would hold a whole input split in memory and save little.
    Hot keys are salted, and Spark merges their partial aggregates in a second shuffle. ``partitions`` defaults to
    ``estimate_partition_count``.
    """
    partitions = partitions or estimate_partition_count(rows)
    if not partitions:
        return rows
    salted = HotKeys(rows, keys).deal_out(rows, "_salt")
    return salted.repartition(partitions, *keys, *_get_salt_columns(salted)).select(
        *rows.columns
    )


def lookup(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``parent`` that has few rows per key, preserving the column order of ``rows``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Null keys never match. ``partitions`` sets the partition
    count for a shuffle join; by default Spark chooses it.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join would repeat the copied parent rows.")
    if fits_broadcast(parent):
        return _join(rows, broadcast(parent), keys, how)
    hot = hot or HotKeys(rows, keys)
    return _join(
        hot.deal_out(rows, "_salt"),
        hot.copy_out(parent, "_salt"),
        keys,
        how,
        partitions,
    )


def sparse_lookup(
    rows: DataFrame, parent: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` on wide ``rows`` with a low match rate, shuffling only candidate matches.

    If the parent is too large to broadcast, a bitmap of its key hashes is broadcast instead, sized to the same
    threshold. As in a Bloom filter, an unset bit rules out a match. The remaining rows are joined, so false
    positives add work but do not affect the result.
    """
    num_bits = _BITS_PER_BROADCAST_BYTE * get_broadcast_threshold(rows.sparkSession)
    # Key types must match because equal values of different types hash differently.
    if (
        num_bits <= 0
        or fits_broadcast(parent)
        or rows.select(*keys).dtypes != parent.select(*keys).dtypes
    ):
        return lookup(rows, parent, keys, how)
    bit_index = pmod(xxhash64(*keys), lit(num_bits))
    bitmap = parent.groupBy(bitmap_word_index(bit_index).alias("_word")).agg(
        bit_or(bitmap_bit_mask(bit_index)).alias("_bits")
    )
    with_bitmap = rows.withColumn("_word", bitmap_word_index(bit_index)).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = or_zero("_bits").bitwiseAND(bitmap_bit_mask(bit_index)) != 0
    candidates, unmatched = (
        with_bitmap.where(condition).select(*rows.columns)
        for condition in (is_set, ~is_set)
    )
    joined = lookup(candidates, parent, keys, how, hot=HotKeys(rows, keys))
    return (
        joined
        if how in ("inner", "semi")
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner ``lookup`` function that joins ``rows``, shuffled and cached once, to each iteration's parent."""
    hot = HotKeys(rows, keys)
    salted = hot.deal_out(rows, "_salt")
    partition_cols = [*keys, *_get_salt_columns(salted)]
    partitions = partitions_for(rows, _CACHED_BYTES_PER_PARTITION)
    with cached(
        salted.repartition(partitions, *partition_cols).sortWithinPartitions(
            *partition_cols
        )
    ) as cached_df:
        yield lambda parent: _join(
            cached_df,
            hot.copy_out(parent, "_salt").repartition(partitions, *partition_cols),
            keys,
        )


def join_many_to_many(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    *,
    hot: HotKeys | None = None,
    hot_parents: HotKeys | None = None,
    partitions: int | LabelPartitioner | None = None,
) -> DataFrame:
    """Inner-join two DataFrames when either side may be skewed. Duplicate keys multiply rows, as in SQL.

    ``partitions`` sets the partitioning for a shuffle join; by default Spark chooses it. A ``LabelPartitioner``
    requires matching key types on both sides.
    """
    if fits_broadcast(parent):
        return _join(rows, broadcast(parent), keys)
    hot = hot or HotKeys(rows, keys)
    hot_parents = hot_parents or HotKeys(parent, keys)
    left = hot_parents.copy_out(hot.deal_out(rows, "_salt"), "_salt_of_parent")
    right = hot.copy_out(hot_parents.deal_out(parent, "_salt_of_parent"), "_salt")
    return _join(left, right, keys, partitions=partitions)


def prefilter_parent(parent: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large ``parent`` with a semi join on ``keys``, if ``keys`` is small enough to broadcast."""
    if fits_broadcast(parent) or not fits_broadcast(keys):
        return parent
    return _join(parent, broadcast(keys.distinct()), keys.columns, "semi")


def _get_salt_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name.startswith("_salt")]


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    partitions: int | LabelPartitioner | None = None,
) -> DataFrame:
    """Join on the keys and any salt columns, returning the left columns first and dropping the salts."""
    salt_cols = _get_salt_columns(left)
    if isinstance(partitions, LabelPartitioner):
        # Include the partition ID in the join keys so Spark sees both sides as co-partitioned and skips a shuffle.
        left, right = (
            partitions.apply(side, [*keys, *salt_cols], "_task")
            for side in (left, right)
        )
        salt_cols.append("_task")
    elif partitions:
        left, right = (
            side.repartition(partitions, *keys, *salt_cols) for side in (left, right)
        )
    joined = left.join(right, [*keys, *salt_cols], how)
    return joined.select(
        *(
            name
            for name in dict.fromkeys([*left.columns, *joined.columns])
            if name not in salt_cols
        )
    )
