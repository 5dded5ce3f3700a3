"""Storage layers and paths for a deployment."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hirehouse.conventions import SOURCE_SCHEMA
from hirehouse.session import new_run_folder
from hirehouse.sources.catalog import Database
from hirehouse.sources.files import Folder
from hirehouse.sources.keyed import KeyedTable
from hirehouse.sources.names import validate_name
from hirehouse.sources.snapshots import SnapshotFolder


class Storage:
    """All files and tables under one ``root`` path. ``name`` is the prefix for catalog database names."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "recruitment",
        schema: str = SOURCE_SCHEMA,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.name = validate_name(name)
        self.schema = validate_name(schema)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Storage":
        """Create empty scratch storage in the shared work directory, isolated from any deployment."""
        root = new_run_folder(spark)
        return cls(spark, root, name=root.rpartition("/")[2])

    @cached_property
    def staging(self) -> SnapshotFolder:
        """Dated Avro snapshots of the source tables."""
        return SnapshotFolder(self.spark, f"{self.root}/data/staging/{self.schema}")

    @cached_property
    def exports(self) -> SnapshotFolder:
        """Dated Avro snapshots of the warehouse tables."""
        return SnapshotFolder(self.spark, f"{self.root}/data/dwh")

    @cached_property
    def store(self) -> Database:
        """The operational data store (ODS): all staged snapshots as tables, partitioned by date."""
        return self._database("store")

    @cached_property
    def temp(self) -> Database:
        """Temporary tables holding the single ODS date processed by the current hourly run."""
        return self._database("temp")

    @cached_property
    def warehouse(self) -> Database:
        """Dimensions, facts and tables derived from them."""
        return self._database("warehouse")

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a warehouse table with ``df`` and read it back."""
        self.warehouse.replace(table, df)
        return self.warehouse.read(table)

    def history_path(self, table: str) -> str:
        """Return the path of a history table maintained by merges."""
        return f"{self.root}/tables/history/{validate_name(table)}"

    def superseded(self) -> list[str]:
        """List stale paths left by overwrites and failed writes in all layers. Safe to delete when no job is running."""
        history_dir = Folder(self.spark, f"{self.root}/tables/history")
        history_tables = (
            KeyedTable(self.spark, history_dir.child(name), keys=())
            for name in history_dir.names()
        )
        layers = (
            self.staging,
            self.exports,
            self.store,
            self.temp,
            self.warehouse,
            *history_tables,
        )
        return [path for layer in layers for path in layer.superseded()]

    def _database(self, layer: str) -> Database:
        return Database(
            self.spark, f"{self.name}_{layer}", f"{self.root}/tables/{layer}"
        )
