"""The data source interface that jobs use to read their input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hirehouse.errors import MissingTableError
from hirehouse.session import run_concurrently, write_through


class Source(Protocol):
    """A set of named tables: a directory of extracts, a catalog database or a JDBC schema."""

    spark: SparkSession

    def tables(self) -> list[str]:
        """List the current base tables, excluding views."""

    def read(self, table: str) -> DataFrame:
        """Read all rows and columns of ``table``."""


@dataclass(frozen=True)
class DataFrameSource:
    """A source backed by a mapping of table names to DataFrames."""

    spark: SparkSession
    frames: Mapping[str, DataFrame]

    def tables(self) -> list[str]:
        """List the table names."""
        return list(self.frames)

    def read(self, table: str) -> DataFrame:
        """Return the DataFrame for ``table``."""
        if table not in self.frames:
            raise MissingTableError(f"The source has no table {table}")
        return self.frames[table]


def materialize_source(source: Source) -> DataFrameSource:
    """Write an immutable snapshot of each raw table to the shared directory for repeated reads, preserving types."""
    snapshots = run_concurrently(
        source.spark, lambda table: write_through(source.read(table)), source.tables()
    )
    return DataFrameSource(source.spark, snapshots)


def read_all(
    source: Source, tables: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the given tables (all by default) from ``source`` into a dict keyed by table name."""
    return run_concurrently(
        source.spark, source.read, source.tables() if tables is None else tables
    )
