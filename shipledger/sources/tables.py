"""Read the source tables and their change feeds, from files or from a catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from shipledger.session import run_concurrently
from shipledger.sources.schemas import COLUMNS

CATALOG = "catalog"


@dataclass(frozen=True)
class Source:
    """Location, format and naming of the input tables.

    ``location`` is a directory containing one ``<name>.<format>`` file or directory per table, or, with
    ``format="catalog"``, a namespace such as ``lake.procurement``. ``prefix`` is prepended to the names of
    the five snapshot tables. ``names`` overrides the name of any individual table or feed.
    """

    location: str
    format: str = "parquet"
    prefix: str = "raw_"
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, source: SourceLike) -> Source:
        """Coerce to a ``Source``, treating a plain path as a directory of Parquet tables with the default names."""
        return source if isinstance(source, Source) else cls(str(source))

    def name(self, table: str) -> str:
        return self.names.get(table, self.prefix + table if table in COLUMNS else table)

    def address(self, table: str) -> str:
        """Return the table's path or qualified catalog name."""
        if self.format == CATALOG:
            parts = [*self.location.split("."), self.name(table)]
            return ".".join(f"`{part.strip('`')}`" for part in parts)
        return f"{self.location.rstrip('/')}/{self.name(table)}.{self.format}"


SourceLike = str | Source


class Tables(NamedTuple):
    """A snapshot of the five source tables."""

    lineitem: DataFrame
    orders: DataFrame
    supplier: DataFrame
    nation: DataFrame
    region: DataFrame


class Feeds(NamedTuple):
    """A batch of change records for the three tables that have a change feed."""

    lineitem: DataFrame
    orders: DataFrame
    supplier: DataFrame

    def where(self, condition: Column) -> Feeds:
        return Feeds(*(feed.where(condition) for feed in self))


def feed_name(table: str) -> str:
    return f"{table}_changes"


def read_table(spark: SparkSession, source: SourceLike, table: str) -> DataFrame:
    """Read a full table with its source schema."""
    source = Source.of(source)
    if source.format == CATALOG:
        return spark.table(source.address(table))
    return spark.read.format(source.format).load(source.address(table))


def read_tables_concurrently(
    spark: SparkSession, source: SourceLike, tables: Iterable[str]
) -> list[DataFrame]:
    """Read several tables, running file listing and schema inference concurrently."""
    return run_concurrently(
        spark, lambda table: read_table(spark, source, table), tables
    )


def read_tables(spark: SparkSession, source: SourceLike) -> Tables:
    return Tables(*read_tables_concurrently(spark, source, Tables._fields))


def read_named_tables(spark: SparkSession, source: SourceLike) -> dict[str, DataFrame]:
    """Read the five tables, keyed by source table name, for reports that list them."""
    return dict(
        zip(map(Source.of(source).name, Tables._fields), read_tables(spark, source))
    )


def read_feeds(spark: SparkSession, source: SourceLike) -> Feeds:
    return Feeds(
        *read_tables_concurrently(spark, source, map(feed_name, Feeds._fields))
    )
