"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shipledger.files import TemporaryHadoopDirectory

_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryHadoopDirectory] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for scratch data. A checkpoint directory must be configured except in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shipledger-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/shipledger"


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new scratch directory and read them back.

    The directory is kept until ``release`` is called or the application exits.

    Staging truncates the lineage in a way that survives executor loss. It also replaces Spark's size
    estimate with the actual size, so downstream join strategies are chosen from accurate statistics.
    """
    scratch_dir = TemporaryHadoopDirectory(
        rows.sparkSession, get_scratch_root(rows.sparkSession)
    )
    rows.write.parquet(f"{scratch_dir.path}/rows")
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir.path}/rows"
    )
    _FOLDERS[staged_df] = scratch_dir
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the scratch directories of DataFrames returned by ``staged``. They must not be read afterwards."""
    for rows in staged_dfs:
        _FOLDERS.pop(rows).remove()


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` and release them on exit, so scratch data does not accumulate across streaming micro-batches."""
    staged_df = staged(rows)
    try:
        yield staged_df
    finally:
        release(staged_df)


def stage_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and return the staged DataFrame with aggregate metrics observed during the write."""
    observation = Observation()
    staged_df = staged(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return staged_df, observation.get
