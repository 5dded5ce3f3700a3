"""A merge-on-read Parquet table that supports upserts without a full rewrite and key lookups without a full scan."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.types import StructType

from hirehouse.errors import MissingTableError
from hirehouse.operators.frames import union_all
from hirehouse.operators.hot_keys import has_hot_keys, build_reusable_lookup
from hirehouse.session import checkpoint
from hirehouse.sources.files import Folder
from hirehouse.sources.journal import Journal
from hirehouse.sources.key_ranges import (
    MAX_FILES,
    find_files_for_keys,
    write_key_ranges,
    write_range_partitioned,
)

# Once the deltas reach this fraction of the base size, a full compaction is worth its cost.
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class _Version:
    """A table version: its data folders (``writes``, base first) and the ``labels`` of the batches they contain."""

    schema: dict | None = None
    writes: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)
    origin: str | None = None


class KeyedTable:
    """A merge target stored as a base snapshot followed by deltas.

    A batch becomes visible only when its :class:`Journal` entry is committed, so an interrupted job cannot
    corrupt the table. Each batch has a label, which lets a rerun detect that it was already applied. A delta
    replaces all rows for the keys it contains; keys need not be unique, and key matching is null-safe. To keep
    reads fast, deltas are compacted once there are ``max_changes`` of them, and large writes are
    range-partitioned by key into files of about ``file_bytes``. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_changes: int = 24,
        file_bytes: int = 2**24,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._journal = Journal(spark, path)
        self._max_changes = max_changes
        self._file_bytes = file_bytes

    def labels(self) -> list[str]:
        """Return the labels of all committed batches, oldest first. Empty if the table does not exist yet."""
        return self._versions()[-1].labels

    def origin(self) -> str | None:
        """Return the source of the latest batch, as saved by :meth:`record_origin`."""
        return self._versions()[-1].origin

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``.

        With ``matching``, files are pruned by key range, and their rows are not shuffled if the keys can be broadcast.
        """
        current = self._versions()[-1]
        if not current.writes:
            raise MissingTableError(
                f"Nothing has been written to {self._journal.folder.path}"
            )
        return self._newest_rows(
            current.writes, StructType.fromJson(current.schema), matching
        )

    def overwrite(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``, which may be derived from the same table."""
        current = self._versions()[-1]
        self._commit(
            current,
            _Version(
                df.schema.jsonValue(), [self._write(df)], [*current.labels, label]
            ),
        )

    def overwrite_grouped(
        self, df: DataFrame, aggregate: Callable[[GroupedData], DataFrame], label: str
    ) -> None:
        """Like :meth:`overwrite`, but group ``df`` by key and apply ``aggregate``, which must not add a shuffle.

        For large tables, rows are range-partitioned before aggregation, so the result is produced in key order
        and written only once. With a hot key, rows must be combined before the shuffle and are sorted afterwards.
        """
        current = self._versions()[-1]
        num_files = sum(map(self._size, current.writes)) // self._file_bytes
        if num_files < 2 or has_hot_keys(df, self.keys):
            self.overwrite(aggregate(df.groupBy(*self.keys)), label)
            return
        num_partitions = min(
            max(num_files, self.spark.sparkContext.defaultParallelism), MAX_FILES
        )
        aggregated_df = aggregate(
            df.repartitionByRange(num_partitions, *self.keys).groupBy(*self.keys)
        )
        write_dir = self._journal.new_write()
        aggregated_df.sortWithinPartitions(*self.keys).write.parquet(
            self._folder(write_dir).path
        )
        write_key_ranges(self.spark, self.keys, self._folder(write_dir))
        self._commit(
            current,
            _Version(
                aggregated_df.schema.jsonValue(), [write_dir], [*current.labels, label]
            ),
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, replacing all rows for matching keys and inserting rows for new keys."""
        current = self._versions()[-1]
        schema = StructType.fromJson(current.schema) if current.writes else df.schema
        base, *deltas = write_dirs = [*current.writes, self._write(df)]
        if len(deltas) >= self._max_changes:
            compact_from = (
                1
                if sum(map(self._size, deltas)) < COMPACTION_RATIO * self._size(base)
                else 0
            )
            write_dirs[compact_from:] = [
                self._write(self._newest_rows(write_dirs[compact_from:], schema))
            ]
        self._commit(
            current, _Version(schema.jsonValue(), write_dirs, [*current.labels, label])
        )

    def record_origin(self, origin: str) -> None:
        """Record the source of the latest batch so that later runs can detect whether it has changed."""
        *previous, current = self._versions()
        self._commit(*previous, replace(current, origin=origin))

    def roll_back(self) -> None:
        """Roll back the latest batch. Only one previous version is retained, so a second call is a no-op."""
        self._commit(self._versions()[0])

    def delete_keys(self, filter_rows: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite all retained versions, keeping only the rows returned by ``filter_rows``. It must filter by key."""
        versions, new_dirs = self._versions(), {}
        for write_dir in {
            write_dir for version in versions for write_dir in version.writes
        }:
            new_dirs[write_dir] = self._write(
                filter_rows(
                    self.spark.read.parquet(self._journal.folder.child(write_dir))
                )
            )
        self._commit(
            *(
                replace(v, writes=[new_dirs[write_dir] for write_dir in v.writes])
                for v in versions
            )
        )

    def stored_rows(self) -> DataFrame:
        """Read all rows in the retained versions, including those superseded by later writes."""
        write_dirs = {
            write_dir for version in self._versions() for write_dir in version.writes
        }
        return self.spark.read.parquet(
            *map(self._journal.folder.child, sorted(write_dirs))
        )

    def superseded(self) -> list[str]:
        """List unreferenced paths. They are safe to delete while no job is running; batch labels are preserved."""
        return self._journal.superseded(
            {write_dir for version in self._versions() for write_dir in version.writes}
        )

    def _versions(self) -> list[_Version]:
        """Return the previous version, if retained, followed by the current version."""
        state = self._journal.state()
        return (
            [_Version(**version) for version in state["versions"]]
            if state
            else [_Version()]
        )

    def _commit(self, *versions: _Version) -> None:
        self._journal.commit({"versions": list(map(asdict, versions))})

    def _newest_rows(
        self,
        write_dirs: Sequence[str],
        schema: StructType,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's rows from its latest write. A single join finds that write and applies ``matching``."""

        def scan(write_index: int, write_dir: str) -> DataFrame:
            folder = self._folder(write_dir)
            paths = (
                [folder.path]
                if matching is None
                else find_files_for_keys(folder, matching.select(*self.keys))
            )
            return (
                self.spark.read.schema(schema)
                .parquet(*paths)
                .withColumn("_write", lit(write_index))
            )

        dfs = [
            scan(write_index, write_dir)
            for write_index, write_dir in enumerate(write_dirs)
        ]
        key_dfs = [df.withColumn("_wanted", lit(matching is None)) for df in dfs[1:]]
        if matching is not None:
            key_dfs.append(
                matching.select(
                    *self.keys, lit(0).alias("_write"), lit(True).alias("_wanted")
                )
            )
        if not key_dfs:
            return dfs[0].drop("_write")
        latest_df = checkpoint(
            union_all(key_dfs)
            .groupBy(*self.keys)
            .agg(F.max("_write").alias("_newest"), bool_or("_wanted").alias("_wanted"))
            .filter("_wanted")
        )
        join_latest = build_reusable_lookup(
            latest_df,
            self.keys,
            "left" if matching is None else "inner",
            match_nulls=True,
        )
        return (
            join_latest(union_all(dfs))
            .filter("_newest IS NULL OR _write >= _newest")
            .select(*schema.names)
        )

    def _folder(self, write_dir: str) -> Folder:
        return Folder(self.spark, self._journal.folder.child(write_dir))

    def _size(self, write_dir: str) -> int:
        return self._folder(write_dir).size()

    def _write(self, df: DataFrame) -> str:
        """Write ``df``, evaluating it only once. If the output is large, read it back and range-partition it."""
        write_dir = self._journal.new_write()
        df.write.parquet(self._folder(write_dir).path)
        num_files = self._size(write_dir) // self._file_bytes
        if num_files < 2:
            return write_dir
        sorted_dir = self._journal.new_write()
        write_range_partitioned(
            self.spark.read.parquet(self._folder(write_dir).path),
            self.keys,
            num_files,
            self._folder(sorted_dir),
        )
        return sorted_dir
