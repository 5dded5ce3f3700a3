"""Catalog databases of Parquet tables with atomic writes: existing data stays readable until a write commits."""

import logging
import threading
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hirehouse.errors import MissingTableError, SchemaMismatchError, WarehouseError
from hirehouse.functions.columns import quoted
from hirehouse.operators.schemas import match_by_name
from hirehouse.sources.files import Folder
from hirehouse.sources.journal import JOURNAL_FOLDER, Journal
from hirehouse.sources.names import validate_label, validate_name, is_plain

logger = logging.getLogger(__name__)

Matcher = Callable[[DataFrame, StructType], DataFrame]
Partition = str | date

# Sentinel partition value for unpartitioned tables.
UNPARTITIONED = ""


@dataclass(frozen=True)
class _Table:
    """Table metadata: the schema, the partition column and the data folder for each partition value."""

    schema: StructType
    partition_by: str | None
    folders: Mapping[str, str] = field(default_factory=dict)

    def with_folders(self, folders: Mapping[str, str]) -> "_Table":
        """Return a copy with the given partition locations added or updated."""
        return replace(self, folders={**self.folders, **folders})

    def only_extends(self, previous: "_Table") -> bool:
        """Return whether this version retains the schema, partition column and all partitions of ``previous``."""
        same_layout = (self.schema.toNullable(), self.partition_by) == (
            previous.schema.toNullable(),
            previous.partition_by,
        )
        return same_layout and self.folders.keys() >= previous.folders.keys()


class Database:
    """A database whose tables are stored under ``{location}/{table}``.

    The database is created on first write; ``location`` is optional if it already exists. Each table stores a
    :class:`Journal` alongside its data. Jobs read metadata from the journal, so they need no persistent
    metastore; the Spark catalog is kept in sync for SQL users.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = validate_name(name)
        self._creating = threading.Lock()
        self._changing: dict[str, threading.Lock] = {}
        catalog_uri = (
            unquote(spark.catalog.getDatabase(name).locationUri)
            if spark.catalog.databaseExists(name)
            else None
        )
        if not (location or catalog_uri):
            raise WarehouseError(
                f"Database {name} does not exist and no location is given for it"
            )
        self.folder = Folder(spark, location or catalog_uri)
        if catalog_uri and Folder(spark, catalog_uri).path != self.folder.path:
            raise WarehouseError(
                f"Database {name} lies in {catalog_uri}, not in {self.folder.path}"
            )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified SQL name of ``table``."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def tables(self) -> list[str]:
        """List the current base tables, excluding views."""
        names = {
            name
            for name in self.folder.names()
            if self.folder.last_match("*.json", name, JOURNAL_FOLDER)
        }
        if self.spark.catalog.databaseExists(self.name):
            names |= self._listed("TABLES") - self._listed("VIEWS")
        return sorted(names)

    def has(self, table: str) -> bool:
        """Return whether ``table`` exists, re-registering it in the catalog if it is found only in storage."""
        with self._lock(table):
            if self.spark.catalog.tableExists(self.qualified(table)):
                return True
            if metadata := self._stored(table):
                self._register(table, metadata)
            return bool(metadata)

    def read(self, table: str) -> DataFrame:
        """Read the current version of ``table``. Later writes do not affect the returned DataFrame."""
        metadata = self._stored(table)
        if not metadata:
            if not self.has(table):
                raise MissingTableError(f"Table {self.name}.{table} was never loaded")
            return self.spark.table(self.qualified(table))
        return self._scan(table, metadata, metadata.folders)

    def read_partition(self, table: str, column: str, value: Partition) -> DataFrame:
        """Read one partition and drop the partition column. Other partitions are pruned before file listing."""
        metadata = self._stored(table)
        can_prune = metadata and metadata.partition_by == column
        df = (
            self._scan(table, metadata, metadata.folders.keys() & {str(value)})
            if can_prune
            else self.read(table)
        )
        return df.filter(col(column) == lit(value)).drop(column)

    def partition_column(self, table: str) -> str | None:
        """Return the partition column of ``table``, if any."""
        metadata = self._stored(table)
        return metadata.partition_by if metadata else None

    def partitions(self, table: str) -> list[str]:
        """Return the partition values of ``table`` as sorted strings."""
        metadata = self._stored(table)
        return sorted(metadata.folders) if metadata and metadata.partition_by else []

    def superseded(self) -> list[str]:
        """List stale paths from superseded or failed writes. They are safe to delete while no job is running."""
        stale_paths = []
        for table in filter(is_plain, self.folder.names()):
            metadata = self._stored(table)
            stale_paths += self._journal(table).superseded(
                set(metadata.folders.values()) if metadata else ()
            )
        return stale_paths

    def link(self, table: str, path: str) -> None:
        """Register the Parquet files at ``path`` as an external table without copying them."""
        self._create_database()
        folder = Folder(self.spark, path)
        self.spark.catalog.createTable(
            self.qualified(table), path=folder.path, source="parquet"
        )
        if folder.last_match("*=*"):
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def define_view(self, view: str, sql: str) -> None:
        """Create or replace a view in the Spark catalog."""
        self._create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {sql}")

    def define(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table or add columns to an existing one. New columns are null in existing rows."""
        if partition_by or self._stored(table):
            self._commit(
                table,
                lambda current: _Table(
                    schema, partition_by, current.folders if current else {}
                ),
            )
        else:
            self.replace(table, self.spark.read.schema(schema).parquet())

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create ``table`` or overwrite its data and schema. ``df`` may be derived from the same table."""
        metadata = _Table(df.schema, partition_by, self._write(table, df, partition_by))
        self._commit(table, lambda _: metadata)

    def replace_by_partition(
        self, table: str, df: DataFrame, column: str, value: Partition
    ) -> None:
        """Like :meth:`replace`, but write all of ``df`` to a single partition, which avoids a sort."""
        schema = df.withColumn(column, lit(value)).schema
        metadata = _Table(
            schema, column, self._write_partition(table, df, column, value)
        )
        self._commit(table, lambda _: metadata)

    def append(
        self, table: str, df: DataFrame, align_schema: Matcher = match_by_name
    ) -> None:
        """Append ``df`` to an unpartitioned table, conforming it to the table schema with ``align_schema``."""
        aligned_df = align_schema(df, self.read(table).schema)
        metadata = self._target(table, df.schema, None)
        aligned_df.write.parquet(
            self._path(table, metadata.folders[UNPARTITIONED]), "append"
        )
        self._commit(table, lambda current: current)

    def replace_partition(
        self, table: str, df: DataFrame, column: str, value: Partition
    ) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty. Other partitions are unchanged."""
        partition_df = df.withColumn(column, lit(value))
        target = self._target(table, partition_df.schema, column)
        folders = self._write_partition(
            table,
            match_by_name(partition_df, target.schema).drop(column),
            column,
            value,
        )
        self._commit(table, lambda current: (current or target).with_folders(folders))

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Collection[Partition]
    ) -> None:
        """Atomically overwrite the listed partitions with ``df``, leaving other partitions unchanged.

        A listed partition with no rows in ``df`` is truncated.
        """
        target = self._target(table, df.schema, column)
        aligned_df = match_by_name(df, target.schema)
        folders = self._write(table, aligned_df, column)
        for value in (target.folders.keys() & set(map(str, values))) - folders.keys():
            folders |= self._write_partition(
                table, aligned_df.drop(column).limit(0), column, value
            )
        self._commit(table, lambda current: (current or target).with_folders(folders))

    def _scan(self, table: str, metadata: _Table, values: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(metadata.schema).option(
            "basePath", self._path(table)
        )
        df = reader.parquet(
            *(self._path(table, metadata.folders[value]) for value in values)
        )
        return df.select(
            *map(
                quoted,
                sorted(
                    metadata.schema.names,
                    key=lambda name: name == metadata.partition_by,
                ),
            )
        )

    def _path(self, table: str, *parts: str) -> str:
        return self.folder.child(validate_name(table).lower(), *parts)

    def _journal(self, table: str) -> Journal:
        return Journal(self.spark, self._path(table))

    def _own_journal(self, table: str) -> Journal:
        """Return the journal to write to, raising if ``table`` is a view or a Spark-managed table."""
        journal = self._journal(table)
        name = self.qualified(table)
        catalog = self.spark.catalog
        is_catalog_only = not journal.folder.exists(
            JOURNAL_FOLDER
        ) and catalog.tableExists(name)
        if is_catalog_only and catalog.getTable(name).tableType != "EXTERNAL":
            raise WarehouseError(
                f"{name} is a view or a managed table and will not be replaced"
            )
        return journal

    def _lock(self, table: str) -> threading.Lock:
        return self._changing.setdefault(table.lower(), threading.Lock())

    def _stored(self, table: str) -> _Table | None:
        state = self._journal(table).state()
        return (
            _Table(**state | {"schema": StructType.fromJson(state["schema"])})
            if state
            else None
        )

    def _target(
        self, table: str, schema: StructType, partition_by: str | None
    ) -> _Table:
        """Return existing or new table metadata. An existing table must have a journal and match ``partition_by``."""
        metadata = self._stored(table)
        is_compatible = (
            metadata.partition_by == partition_by if metadata else not self.has(table)
        )
        if not is_compatible:
            raise SchemaMismatchError(
                f"Table {self.name}.{table} is not stored here by {partition_by or 'itself'}"
            )
        return metadata or _Table(schema, partition_by)

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None
    ) -> dict[str, str]:
        journal = self._own_journal(table)
        write_dir = journal.new_write()
        df.write.parquet(self._path(table, write_dir), partitionBy=partition_by)
        if not partition_by:
            return {UNPARTITIONED: write_dir}
        partition_dirs = (
            name for name in journal.folder.names(write_dir) if "=" in name
        )
        return {
            unquote(name.partition("=")[2]): f"{write_dir}/{name}"
            for name in partition_dirs
        }

    def _write_partition(
        self, table: str, df: DataFrame, column: str, value: Partition
    ) -> dict[str, str]:
        folder = f"{self._own_journal(table).new_write()}/{validate_name(column)}={validate_label(str(value))}"
        df.write.parquet(self._path(table, folder))
        return {str(value): folder}

    def _commit(
        self, table: str, update_metadata: Callable[[_Table | None], _Table]
    ) -> None:
        name = self.qualified(table)
        with self._lock(table):
            previous = self._stored(table)
            is_registered = self.spark.catalog.tableExists(name)
            updated = update_metadata(previous)
            self._own_journal(table).commit(
                vars(updated) | {"schema": updated.schema.jsonValue()}
            )
            if is_registered and previous and updated.only_extends(previous):
                self._relocate(table, previous, updated)
            else:
                if is_registered:
                    self.spark.sql(f"DROP TABLE {name}")
                self._register(table, updated)
        logger.info("Wrote table %s.%s", self.name, table)

    def _listed(self, object_type: str) -> set[str]:
        rows = self.spark.sql(f"SHOW {object_type} IN {quoted(self.name)}").collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    def _create_database(self) -> None:
        with self._creating:
            if not self.spark.catalog.databaseExists(self.name):
                location = _string_literal(self.folder.path)
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location}"
                )

    def _register(self, table: str, metadata: _Table) -> None:
        self._create_database()
        name = self.qualified(table)
        columns_ddl = metadata.schema.toNullable().toDDL()
        partitioning = (
            f"PARTITIONED BY ({quoted(metadata.partition_by)})"
            if metadata.partition_by
            else ""
        )
        location = _string_literal(
            self._path(table)
            if partitioning
            else self._path(table, metadata.folders[UNPARTITIONED])
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partitioning} LOCATION {location}"
        )
        self._add_partitions(table, metadata, metadata.folders)

    def _relocate(self, table: str, previous: _Table, updated: _Table) -> None:
        """Update the catalog locations in place so that the table stays registered throughout."""
        name = self.qualified(table)
        changed_values = [
            value
            for value, folder in updated.folders.items()
            if previous.folders.get(value) != folder
        ]
        self._add_partitions(table, updated, changed_values)
        for value in previous.folders.keys() & changed_values:
            location = self._location(table, updated, value)
            self.spark.sql(
                f"ALTER TABLE {name} {_partition_clause(updated, value)} SET {location}"
            )
        self.spark.catalog.refreshTable(name)

    def _add_partitions(
        self, table: str, metadata: _Table, values: Collection[str]
    ) -> None:
        if metadata.partition_by and values:
            clauses = (
                f"{_partition_clause(metadata, value)} {self._location(table, metadata, value)}"
                for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _location(self, table: str, metadata: _Table, value: str) -> str:
        return f"LOCATION {_string_literal(self._path(table, metadata.folders[value]))}"


def _partition_clause(metadata: _Table, value: str) -> str:
    return (
        f"PARTITION ({quoted(metadata.partition_by)} = {_string_literal(value)})"
        if metadata.partition_by
        else ""
    )


def _string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
