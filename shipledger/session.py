"""SparkSession configuration and helpers for temporary overrides, caching and concurrent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results, so jobs can also run in an externally created session.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Detect and split skewed join partitions, even with thousands of partitions or before an aggregation.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting line items when every parent-side shuffle partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Skip the pre-write sort for tasks that write to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Reduce overhead for streaming and iterative jobs, which repeatedly build similar plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session with ``CLUSTER_SETTINGS``, overridden by ``settings``."""
    builder = SparkSession.builder.appName("shipledger").config(
        map={**CLUSTER_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SharedSettings:
    """Thread-safe ``overridden`` for overlapping contexts. The last context to exit restores the original settings."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings = settings
        self._lock = threading.Lock()
        self._open: dict[SparkSession, list[ExitStack]] = {}

    @contextmanager
    def applied(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            exit_stack = ExitStack()
            exit_stack.enter_context(overridden(spark, self._settings))
            self._open.setdefault(spark, []).append(exit_stack)
        try:
            yield
        finally:
            with self._lock:
                self._open[spark].pop().close()
                if not self._open[spark]:
                    del self._open[spark]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost cache blocks are recomputed."""
    # Let AQE coalesce the cached plan. Otherwise even a small DataFrame keeps every shuffle partition and is
    # written as one file per partition.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
