"""Dataset partition layouts and the metadata that maps each published version to its directories."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

# Range IDs wrap modulo this limit, so sparse keys cannot create an unbounded number of partitions.
_MAX_KEY_RANGES = 16_384


class PartitionLayout(NamedTuple):
    """Partitioning scheme that stores rows in ``<name>=<label>`` directories.

    The label is the partition value, computed by the SQL ``formula`` with ``column`` substituted for ``{}``.
    """

    name: str
    formula: str
    column: str
    # Whether adjacent source rows tend to belong to the same partition.
    clustered: bool = False

    @property
    def label(self) -> Column:
        return coalesce(
            expr(self.formula.format(f"`{self.column}`")).cast("string"), lit("none")
        )

    def on(self, column: str) -> PartitionLayout:
        """Return the same layout applied to a different source column."""
        return self._replace(column=column)

    def labels_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition labels in ``df``. The number of dates or key ranges bounds the result size."""
        return {label for (label,) in df.select(self.label).distinct().collect()}


def by_key_range(column: str, keys_per_range: int) -> PartitionLayout:
    return PartitionLayout(
        "key_range",
        f"pmod(try_cast({{}} AS BIGINT) DIV {keys_per_range}, {_MAX_KEY_RANGES})",
        column,
        True,
    )


def by_day(column: str) -> PartitionLayout:
    return PartitionLayout("day", "{}", column)


def by_utc_day(column: str) -> PartitionLayout:
    return PartitionLayout(
        "day",
        "date_from_unix_date(CAST(floor(unix_seconds({}) / 86400) AS INT))",
        column,
    )


@dataclass(frozen=True)
class DatasetVersion:
    columns: dict[str, str]
    description: str | None = None
    layout: PartitionLayout | None = None
    number: int = 0
    # Version number of the most recent full load, as opposed to an incremental update of stored rows.
    loaded_in: int = 0
    # Maps each partition label to the writes that contain its rows. Unpartitioned datasets use a single empty label.
    partitions: dict[str, list[str]] = field(default_factory=dict)
    # Progress markers committed with the data: a stream's last batch ID, or an input's name and version.
    marks: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_entry(cls, entry: dict) -> DatasetVersion:
        return cls(
            **entry | {"layout": entry["layout"] and PartitionLayout(*entry["layout"])}
        )

    def folders(self, labels: Collection[str] | None = None) -> list[str]:
        """Return the directories of the given partitions (all by default), relative to the dataset root."""
        return [
            f"{write_dir}/{self.layout.name}={label}" if self.layout else write_dir
            for label in sorted(self.partitions if labels is None else labels)
            for write_dir in self.partitions.get(label, [])
        ]

    def changed_since(self, base_version: DatasetVersion) -> set[str]:
        """Return the partitions written or emptied since ``base_version``, which must have the same layout."""
        labels = self.partitions.keys() | base_version.partitions.keys()
        return {
            label
            for label in labels
            if self.partitions.get(label) != base_version.partitions.get(label)
        }
