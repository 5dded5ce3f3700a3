"""Parquet readers and folder operations for any file system that Spark supports."""

import fnmatch
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hirehouse.errors import MissingTableError, WarehouseError
from hirehouse.sources.base import read_all

# Spark writes this marker to the output folder after every task has committed.
SUCCESS_MARKER = "_SUCCESS"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the extract for ``table``, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a folder of Parquet extracts."""
    try:
        return spark.read.parquet(table_path(data_dir, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingTableError(
            f"{data_dir} holds no extract of table {table}"
        ) from error


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read tables from a folder of Parquet extracts and return them in the requested order."""
    return list(read_all(ExtractFolder(spark, data_dir), tables).values())


class Folder:
    """A wrapper around the Hadoop FileSystem API for one folder. Intended only for listings and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def child(self, *parts: str) -> str:
        """Join ``parts`` onto this folder's fully qualified path."""
        return "/".join([self.path, *parts])

    def names(self, *parts: str) -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(*parts):
            return []
        statuses = self._system.listStatus(self._new_path(self.child(*parts)))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate in the JVM so that a large listing takes a single Py4J call.
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def exists(self, *parts: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._system.exists(self._new_path(self.child(*parts)))

    def last_match(self, pattern: str, *parts: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern in this folder or a subfolder."""
        return max(fnmatch.filter(self.names(*parts), pattern), default=None)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, raising if the target already exists."""
        source, target = (
            self._new_path(self.child(relative_path))
            for relative_path in (name, new_name)
        )
        if self._system.exists(target) or not self._system.rename(source, target):
            raise WarehouseError(
                f"Cannot create {self.child(new_name)}; is another job writing there?"
            )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._system.getContentSummary(self._new_path(self.path)).getLength()

    def read_text(self, *parts: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._new_path(self.child(*parts)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, *parts: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._system.create(self._new_path(self.child(*parts)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ExtractFolder:
    """A source backed by a folder of Parquet extracts, optionally limited to the tables in ``only``."""

    def __init__(
        self, spark: SparkSession, data_dir: str, only: Collection[str] | None = None
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._only = only

    def tables(self) -> list[str]:
        """List the tables currently in the folder."""
        names = Folder(self.spark, self._data_dir).names()
        table_names = [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]
        return [
            table for table in table_names if self._only is None or table in self._only
        ]

    def read(self, table: str) -> DataFrame:
        """Read all rows and columns of ``table``."""
        return read_table(self.spark, self._data_dir, table)
