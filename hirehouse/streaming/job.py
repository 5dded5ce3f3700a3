"""Base class and helpers for streaming jobs: storage location, startup, deduplication and replay handling.

Stage rows can arrive weeks late and must still be processed, so no job sets a watermark. State is
therefore retained indefinitely, on disk in RocksDB rather than on the heap.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hirehouse.session import session_settings

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Applied unless the session already configures a state store provider. Tracking the state row count would
# cost a lookup per write, and join state format 3 uses one store per partition instead of four.
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# A query copies the session config at startup, so job starts must be serialized across threads.
_START_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them
    before the shuffle. Each micro-batch has its own timestamp, so a row is new if its min and max are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


def consume_batch(batch_df: DataFrame) -> None:
    """Send an already written micro-batch to the noop sink. Spark only commits state if the rows are consumed."""
    batch_df.write.format("noop").mode("overwrite").save()


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoints in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by output name, without starting them."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job in the background with a trigger, such as ``processingTime="5 minutes"``."""
        session = stream.sparkSession
        with _START_LOCK, session_settings(
            session, {} if session.conf.get(STATE_PROVIDER, None) else STATE_SETTINGS
        ):
            return [
                writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream).items()
            ]

    def run(self, stream: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
