"""Named, versioned Parquet datasets with atomic commits.

Overwriting Parquet in place loses the old rows when a job fails. Instead, every write goes to a new
directory, and the commit log and catalog view are updated only after the write succeeds::

    <root>/bronze/orders/rows_3f9c.../key_range=7/part-*.parquet    the partitions of one write
    <root>/bronze/orders/_versions/000000000002.json                maps partitions to write directories

Updates rewrite only the affected partitions (copy-on-write), so reads are always plain scans. This module never
deletes data: ``unused_folders`` lists what a retention job may remove. Each dataset supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Collection, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from shipledger.files import HadoopDirectory, CommitLog, generate_unique_name
from shipledger.operators.frames import create_local_dataframe
from shipledger.operators.joins import estimate_input_bytes
from shipledger.scratch import get_scratch_root
from shipledger.session import SharedSettings
from shipledger.sources.schemas import to_ddl
from shipledger.sources.versions import PartitionLayout, DatasetVersion, by_key_range

Watermarks = Mapping[str, int]
AuditHook = Callable[[str, DataFrame], None]

# Internal job state. Unlike the other layers, it is not registered in the catalog.
CONTROL_LAYER = "control"

# Clustered input up to this size cannot produce many files, so it is written without a shuffle.
_UNSHUFFLED_BYTES = 1024**3
# The shuffle is also skipped if tasks write to at most this many partitions on average.
FILES_PER_TASK = 8
# Without concurrent output writers, each task sorts all its rows by partition before writing.
_CONCURRENT_WRITER_SETTINGS = SharedSettings(
    {"spark.sql.maxConcurrentOutputFileWriters": str(FILES_PER_TASK)}
)
_COMPRESSION = "zstd"


class SchemaChangedError(ValueError):
    """The incoming schema does not match the stored dataset's schema."""


class DatasetNotFoundError(LookupError):
    """The dataset has no committed version."""


class Warehouse:
    """Manage the datasets under ``root``, each named ``layer.table`` and registered as a catalog view.

    Each layer is a catalog schema named ``schema_prefix + layer``. Commits follow write-audit-publish:
    ``audit`` is called with the dataset name and the staged version's DataFrame, and if it
    raises, readers still see the previous version. New datasets partitioned by key range get one
    partition per ``keys_per_range`` keys, which is the smallest unit that an update rewrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        schema_prefix: str = "",
        audit: AuditHook | None = None,
        keys_per_range: int = 2**22,
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, root)
        self.root = self.folder.path
        self.schema_prefix = schema_prefix
        self.keys_per_range = keys_per_range
        self._audit = audit
        self._journals: dict[str, CommitLog] = {}

    @classmethod
    def of(cls, spark: SparkSession, target: Target) -> Warehouse:
        """Resolve a warehouse or root path. If ``target`` is None, create one in the shared scratch directory."""
        if isinstance(target, Warehouse):
            return target
        if target is not None:
            return cls(spark, str(target))
        name = generate_unique_name("scratch")
        return cls(spark, f"{get_scratch_root(spark)}/{name}", schema_prefix=f"{name}_")

    def names(self) -> list[str]:
        paths = self.folder.matches(f"*/*/_versions/{1:012d}.json")
        return [".".join(path.split("/")[-4:-2]) for path in paths]

    def audited(self, audit: AuditHook) -> Warehouse:
        """Return a warehouse over the same datasets that uses the given ``audit`` hook."""
        return Warehouse(
            self.spark,
            self.root,
            schema_prefix=self.schema_prefix,
            audit=audit,
            keys_per_range=self.keys_per_range,
        )

    def version(
        self, name: str, version_number: int | None = None
    ) -> DatasetVersion | None:
        """Return the requested version of the dataset, defaulting to the latest."""
        entry = (
            self._journal(name).latest()
            if version_number is None
            else self._journal(name).entry(version_number)
        )
        return DatasetVersion.from_entry(entry) if entry else None

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def mark(self, name: str, watermark_key: str) -> int | None:
        version = self.version(name)
        return version.marks.get(watermark_key) if version else None

    def catalog_name(self, name: str) -> str:
        return self.schema_prefix + name

    def key_ranges(self, name: str, key_column: str) -> PartitionLayout:
        """Return the dataset's layout applied to ``key_column``, or the default key-range layout if it has none."""
        version = self.version(name)
        return (
            version.layout.on(key_column)
            if version and version.layout
            else by_key_range(key_column, self.keys_per_range)
        )

    def read(
        self,
        name: str,
        partition_labels: Collection[str] | None = None,
        *,
        version: DatasetVersion | None = None,
    ) -> DataFrame:
        """Read a snapshot of all partitions, or only ``partition_labels``. Later writes do not affect it."""
        version = version or self._require(name)
        paths = [
            f"{self._path(name)}/{folder}"
            for folder in version.folders(partition_labels)
        ]
        schema = to_ddl(version.columns)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        description: str | None = None,
        layout: PartitionLayout | None = None,
        marks: Watermarks | None = None,
    ) -> None:
        """Create or replace the dataset, carrying over none of its previous schema, metadata or rows."""
        current_version = self.version(name)
        self._load(
            name,
            df,
            DatasetVersion(
                dict(df.dtypes),
                description,
                layout,
                current_version.number if current_version else 0,
            ),
            marks,
        )

    def refresh(
        self,
        name: str,
        df: DataFrame,
        *,
        description: str | None = None,
        layout: PartitionLayout | None = None,
        marks: Watermarks | None = None,
        arranged: bool | None = None,
    ) -> None:
        """Create the dataset, or overwrite all its rows while preserving its schema.

        The description and layout are preserved unless overridden. ``arranged`` is an optional hint that each
        task's rows span only a few partitions. It only affects whether the data is shuffled before writing.
        """
        base_version = self.version(name) or DatasetVersion(dict(df.dtypes))
        description = description or base_version.description
        layout = layout or base_version.layout
        version = dataclasses.replace(
            base_version, description=description, layout=layout
        )
        self._load(name, df, version, marks, arranged)

    def append(
        self,
        name: str,
        df: DataFrame,
        *,
        layout: PartitionLayout | None = None,
        marks: Watermarks | None = None,
    ) -> None:
        """Append rows, creating the dataset with ``layout`` if it does not exist."""
        version = self.version(name) or DatasetVersion(dict(df.dtypes), layout=layout)
        partitions = dict(version.partitions)
        for label, write_dirs in self._write(name, df, version).items():
            partitions[label] = [*partitions.get(label, []), *write_dirs]
        self._publish(name, version, partitions, {**version.marks, **(marks or {})})

    def restate(
        self,
        name: str,
        df: DataFrame,
        layout: PartitionLayout,
        partition_labels: Collection[str],
        *,
        marks: Watermarks | None = None,
        arranged: bool | None = None,
    ) -> None:
        """Overwrite the given partitions with their rows from ``df``, emptying any that have no rows in it.

        The dataset is created if it does not exist. For ``arranged``, see ``refresh``.
        """
        version = self.version(name) or DatasetVersion(dict(df.dtypes), layout=layout)
        if version.layout != layout:
            raise ValueError(
                f"{name} is not laid out by {layout.name} as this job needs. Load it in full first."
            )
        unchanged_partitions = {
            label: write_dirs
            for label, write_dirs in version.partitions.items()
            if label not in partition_labels
        }
        new_partitions = (
            self._write(
                name, df.where(layout.label.isin(*partition_labels)), version, arranged
            )
            if partition_labels
            else {}
        )
        self._publish(
            name,
            version,
            unchanged_partitions | new_partitions,
            {**version.marks, **(marks or {})},
        )

    def compact(self, name: str) -> None:
        """Rewrite each partition fragmented by appends into a single directory."""
        version = self._require(name)
        if fragmented_labels := [
            label
            for label, write_dirs in version.partitions.items()
            if len(write_dirs) > 1
        ]:
            compacted_partitions = self._write(
                name, self.read(name, fragmented_labels, version=version), version
            )
            self._publish(
                name, version, version.partitions | compacted_partitions, version.marks
            )

    def attach(self) -> None:
        """Register every stored dataset in this session's catalog."""
        for name in self.names():
            self._register(name, self._require(name))

    def unused_folders(self, name: str) -> list[str]:
        """List directories from uncommitted writes and from old versions that no dataset's watermark references."""
        retained_versions = {
            None,
            *(self.mark(dataset, name) for dataset in self.names()),
        }
        used_dirs = {
            folder
            for number in retained_versions
            if (version := self.version(name, number))
            for folder in version.folders()
        }
        write_dirs = {folder.partition("/")[0] for folder in used_dirs}
        dataset_dir = HadoopDirectory(self.spark, self._path(name))
        candidate_dirs = [
            write_dir
            for write_dir in dataset_dir.names("rows_*")
            if write_dir not in write_dirs
        ]
        candidate_dirs += [
            f"{write_dir}/{partition_dir}"
            for write_dir in write_dirs
            for partition_dir in dataset_dir.names(f"{write_dir}/*=*")
        ]
        return [
            f"{dataset_dir.path}/{folder}"
            for folder in sorted(candidate_dirs)
            if folder not in used_dirs
        ]

    def _path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _journal(self, name: str) -> CommitLog:
        layer, _, table = name.partition(".")
        if not (layer.isidentifier() and table.isidentifier()):
            raise ValueError(f"A dataset is named layer.table, not {name!r}.")
        return self._journals.setdefault(
            name, CommitLog(self.folder, f"{layer}/{table}/_versions")
        )

    def _require(self, name: str) -> DatasetVersion:
        version = self.version(name)
        if version is None:
            raise DatasetNotFoundError(f"{name} is not stored in {self.root}.")
        return version

    def _load(
        self,
        name: str,
        df: DataFrame,
        version: DatasetVersion,
        marks: Watermarks | None,
        arranged: bool | None = None,
    ) -> None:
        full_load_version = dataclasses.replace(version, loaded_in=version.number + 1)
        self._publish(
            name,
            full_load_version,
            self._write(name, df, version, arranged),
            marks or {},
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        version: DatasetVersion,
        arranged: bool | None = None,
    ) -> dict[str, list[str]]:
        _validate_schema(name, version, df)
        write_dir = generate_unique_name("rows")
        layout = version.layout
        path = f"{self._path(name)}/{write_dir}"
        if layout is None:
            df.write.parquet(path, compression=_COMPRESSION)
            return {"": [write_dir]}
        output_df = df.withColumn(layout.name, layout.label)
        if _would_create_small_files(df, layout, arranged):
            # Rebalancing limits the files per partition while still splitting skewed partitions across tasks.
            output_df = output_df.hint("rebalance", layout.name)
        with _CONCURRENT_WRITER_SETTINGS.applied(df.sparkSession):
            output_df.write.partitionBy(layout.name).parquet(
                path, compression=_COMPRESSION
            )
        return {
            partition_dir.partition("=")[2]: [write_dir]
            for partition_dir in HadoopDirectory(self.spark, path).names(
                f"{layout.name}=*"
            )
        }

    def _publish(
        self,
        name: str,
        base_version: DatasetVersion,
        partitions: dict[str, list[str]],
        marks: Watermarks,
    ) -> None:
        version = dataclasses.replace(
            base_version,
            number=base_version.number + 1,
            partitions=partitions,
            marks=dict(marks),
        )
        if self._audit:
            self._audit(name, self.read(name, version=version))
        self._journal(name).add(version.number, dataclasses.asdict(version))
        self._register(name, version)

    def _register(self, name: str, version: DatasetVersion) -> None:
        layer = name.partition(".")[0]
        if layer == CONTROL_LAYER:
            return
        location = _quote_sql_string(f"{self.root}/{layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.schema_prefix}{layer} LOCATION {location}"
        )
        comment = (
            ""
            if version.description is None
            else f"COMMENT {_quote_sql_string(version.description)}"
        )
        cast_columns = ", ".join(
            f"CAST(`{column}` AS {data_type}) AS `{column}`"
            for column, data_type in version.columns.items()
        )
        null_columns = ", ".join(f"NULL AS `{column}`" for column in version.columns)
        folders = version.folders()
        from_clause = (
            f"parquet.`{self._path(name)}/{_build_path_glob(folders)}`"
            if folders
            else f"(SELECT {null_columns}) WHERE false"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(name)} {comment} AS SELECT {cast_columns} FROM {from_clause}"
        )


Target = str | Warehouse | None


def _would_create_small_files(
    df: DataFrame, layout: PartitionLayout, arranged: bool | None
) -> bool:
    """Return whether writing ``df`` without a shuffle would create many small files."""
    if layout.clustered and estimate_input_bytes(df) <= _UNSHUFFLED_BYTES:
        return False
    if layout.clustered and arranged is None:
        task_partitions = df.select(
            spark_partition_id().alias("task"), layout.label
        ).distinct()
        file_count, task_count = task_partitions.agg(
            count("*"), count_distinct("task")
        ).first()
        return file_count > FILES_PER_TASK * task_count
    return not arranged


def _validate_schema(name: str, version: DatasetVersion, df: DataFrame) -> None:
    if df.dtypes != list(version.columns.items()):
        raise SchemaChangedError(
            f"{name} has the columns ({to_ddl(version.columns)}) but the new rows have "
            f"({to_ddl(dict(df.dtypes))}). Replace the dataset to redefine it."
        )


def _quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping dollar signs to prevent Spark variable substitution."""
    return (
        "'"
        + text.translate({ord("\\"): r"\\", ord("'"): r"\'", ord("$"): r"\044"})
        + "'"
    )


def _build_path_glob(folders: Collection[str]) -> str:
    """Build a glob for ``folders`` that resolves with one listing per write directory."""
    by_write_dir = groupby(
        sorted(folder.rpartition("/") for folder in folders),
        lambda parts: parts[0] + parts[1],
    )
    return _glob_alternatives(
        [
            write_dir + _glob_alternatives([parts[2] for parts in group])
            for write_dir, group in by_write_dir
        ]
    )


def _glob_alternatives(names: Collection[str]) -> str:
    """Join names into a brace glob. A single name is returned as is, since Spark logs a warning for globs."""
    alternatives = ",".join(names)
    return alternatives if len(names) == 1 else f"{{{alternatives}}}"
