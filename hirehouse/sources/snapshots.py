"""Dated Avro snapshots of tables."""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hirehouse.conventions import LOAD_DATE
from hirehouse.errors import MissingTableError, SchemaMismatchError
from hirehouse.functions.paths import (
    FILE_EXTENSION,
    RERUN,
    parse_dated_filename,
    snapshot_parts,
)
from hirehouse.operators.schemas import union_with_merged_schema
from hirehouse.session import run_concurrently
from hirehouse.sources.files import SUCCESS_MARKER, Folder
from hirehouse.sources.names import validate_name, sanitize_column_names

logger = logging.getLogger(__name__)

# The short name "avro" is only registered when the separate spark-avro package is installed.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Sidecar file for metadata that Avro cannot store: the original column names and their types before encoding.
COLUMN_METADATA_FILE = "_columns.json"


def write_avro(df: DataFrame, path: str, record_name: str) -> None:
    """Append ``df`` to a folder as Avro files."""
    df.write.format(AVRO).option("recordName", record_name).mode("append").save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read an Avro file, or the ``.avro`` files in a folder, using the embedded schema."""
    return spark.read.format(AVRO).option("pathGlobFilter", "*.avro").load(path)


@dataclass(frozen=True)
class Snapshot:
    """A table snapshot for one load date. The completed attempt with the highest ``rerun`` takes precedence."""

    table: str
    load_date: date
    path: str
    rerun: int = 0

    @property
    def is_file(self) -> bool:
        """Whether the snapshot is a single file rather than a folder."""
        return self.path.endswith(FILE_EXTENSION)


class SnapshotFolder:
    """A folder that stores snapshots as ``{table}/load_date={YYYY-MM-DD}/*.avro``.

    A snapshot becomes visible only when its write completes, so partial output is never read. A rerun for the
    same date writes to ``{table}/rerun={n}/load_date=...``, and the previous snapshot is used until it completes.
    Single files named ``{table}/{table}_{YYYYMMDD}.avro``, as written by single-node exporters,
    are also supported; if a date has both layouts, the folder takes precedence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def table_path(self, table: str) -> str:
        """Return the folder containing all snapshots of ``table``."""
        return self._folder.child(validate_name(table))

    def write(
        self,
        table: str,
        load_date: date,
        df: DataFrame,
        decoded_schema: StructType | None = None,
    ) -> Snapshot:
        """Write the snapshot of ``table`` for ``load_date``. A rerun supersedes only that date.

        ``decoded_schema`` is the schema before encoding, which is saved for :meth:`decoded_schema`.
        """
        rerun = 1 + max(
            (
                attempt.rerun
                for attempt in self._attempts(table)
                if attempt.load_date == load_date
            ),
            default=-1,
        )
        base_path = (
            f"{self.table_path(table)}/{RERUN}={rerun}"
            if rerun
            else self.table_path(table)
        )
        path = f"{base_path}/{LOAD_DATE}={load_date.isoformat()}"
        metadata = {
            "names": df.columns,
            "decoded": decoded_schema and decoded_schema.jsonValue(),
        }
        Folder(self.spark, path).write_text(json.dumps(metadata), COLUMN_METADATA_FILE)
        write_avro(sanitize_column_names(df), path, table)
        logger.info("Wrote snapshot %s", path)
        return Snapshot(table, load_date, path, rerun)

    def read(self, table: str, load_date: date | None = None) -> DataFrame:
        """Read the snapshot for ``load_date``, or the latest snapshot if no date is given."""
        snapshot = self._find(table, load_date)
        df = read_avro(self.spark, snapshot.path)
        return df.toDF(*self._note(snapshot).get("names", df.columns))

    def decoded_schema(
        self, table: str, load_date: date | None = None
    ) -> StructType | None:
        """Return a snapshot's schema before encoding, if the writer recorded it."""
        schema_json = self._note(self._find(table, load_date)).get("decoded")
        return schema_json and StructType.fromJson(schema_json)

    def read_together(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Union snapshots of one table by column name, adding a ``load_date`` column."""
        return union_with_merged_schema(self.scans(snapshots))

    def scans(self, snapshots: Sequence[Snapshot]) -> list[DataFrame]:
        """Read snapshots of one table as DataFrames with their original columns plus ``load_date``.

        Snapshots with the same schema share a scan, so plan size grows with schema changes rather than load dates.
        """

        def get_layout(
            snapshot: Snapshot,
        ) -> tuple[StructType, tuple[str, ...], str | None]:
            schema = read_avro(self.spark, snapshot.path).schema
            if LOAD_DATE in map(str.lower, schema.names):
                raise SchemaMismatchError(
                    f"Table {snapshot.table} has a column {LOAD_DATE} of its own"
                )
            base_path = None if snapshot.is_file else snapshot.path.rpartition("/")[0]
            return (
                schema,
                tuple(self._note(snapshot).get("names", schema.names)),
                base_path,
            )

        def scan(
            schema: StructType,
            columns: Sequence[str],
            base_path: str | None,
            paths: list[str],
        ) -> DataFrame:
            reader = (
                self.spark.read.format(AVRO)
                .schema(schema)
                .option("pathGlobFilter", "*.avro")
            )
            if base_path:
                df = reader.option("basePath", base_path).load(paths)
                date_col = col(LOAD_DATE).cast("date")
            else:
                df = reader.load(paths)
                date_col = parse_dated_filename(col("_metadata.file_name"))[LOAD_DATE]
            return df.withColumn(LOAD_DATE, date_col).toDF(*columns, LOAD_DATE)

        paths_by_layout = defaultdict(list)
        for snapshot, layout in run_concurrently(
            self.spark, get_layout, snapshots
        ).items():
            paths_by_layout[layout].append(snapshot.path)
        return [scan(*layout, paths) for layout, paths in paths_by_layout.items()]

    def tables(self) -> list[str]:
        """List the tables that have at least one completed snapshot."""
        return [
            name
            for name in self._folder.names()
            if any(map(self._is_finished, self._attempts(name)))
        ]

    def snapshots(self, table: str) -> list[Snapshot]:
        """Return the latest completed snapshot of ``table`` for each load date, oldest date first."""
        attempts = sorted(
            self._attempts(table),
            key=lambda attempt: (attempt.load_date, attempt.rerun),
        )
        return list(
            {
                attempt.load_date: attempt
                for attempt in attempts
                if self._is_finished(attempt)
            }.values()
        )

    def superseded(self) -> list[str]:
        """List stale paths from superseded or failed writes. They are safe to delete while no job is running."""
        stale_attempts = (
            set(self._attempts(table)) - set(self.snapshots(table))
            for table in self._folder.names()
        )
        return sorted(
            attempt.path for attempts in stale_attempts for attempt in attempts
        )

    def files(self) -> DataFrame:
        """List the ``.avro`` files with their table and load date, without reading their contents."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.avro"
        )
        files_df = reader.load(self._folder.path).withColumn(
            "parts", snapshot_parts(col("path"))
        )
        return files_df.select("path", col("length").alias("size_bytes"), "parts.*")

    def _find(self, table: str, load_date: date | None) -> Snapshot:
        matches = [
            snapshot
            for snapshot in self.snapshots(table)
            if load_date in (None, snapshot.load_date)
        ]
        if not matches:
            raise MissingTableError(
                f"No snapshot of {table} for {load_date or 'any day'} in {self._folder.path}"
            )
        return matches[-1]

    def _attempts(
        self, table: str, *subdirs: str, rerun: int = 0
    ) -> Iterator[Snapshot]:
        """Yield every snapshot attempt for ``table``, complete or not. Single files have the lowest precedence."""
        for name in self._folder.names(table, *subdirs):
            path = self._folder.child(table, *subdirs, name)
            if load_date := _parse_date_from_name(
                name, rf"{re.escape(table)}_(\d{{8}})\.avro"
            ):
                yield Snapshot(table, load_date, path, -1)
            elif load_date := _parse_date_from_name(
                name, rf"{LOAD_DATE}=(\d{{4}}-\d\d-\d\d)"
            ):
                yield Snapshot(table, load_date, path, rerun)
            elif rerun_match := re.fullmatch(rf"{RERUN}=(\d+)", name, re.ASCII):
                yield from self._attempts(
                    table, *subdirs, name, rerun=int(rerun_match[1])
                )

    def _is_finished(self, snapshot: Snapshot) -> bool:
        return snapshot.is_file or self._folder.exists(
            self._relative(snapshot), SUCCESS_MARKER
        )

    def _note(self, snapshot: Snapshot) -> dict:
        parts = self._relative(snapshot), COLUMN_METADATA_FILE
        return (
            json.loads(self._folder.read_text(*parts))
            if not snapshot.is_file and self._folder.exists(*parts)
            else {}
        )

    def _relative(self, snapshot: Snapshot) -> str:
        return snapshot.path.removeprefix(f"{self._folder.path}/")


def _parse_date_from_name(name: str, pattern: str) -> date | None:
    match = re.fullmatch(pattern, name, re.ASCII)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None
