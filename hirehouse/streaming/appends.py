"""Streaming jobs that write to append-only tables."""

import uuid
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from hirehouse.conventions import APPLICATION_KEY, HIRED, LOAD_DATE, OFFERED
from hirehouse.functions.times import DAY, floor_time, interval, units_between
from hirehouse.operators.encoding import clean_text
from hirehouse.plans.applications import filter_complete_entries, is_complete_entry
from hirehouse.plans.dimensions import candidate_dimension
from hirehouse.plans.models import BATCH_ID_COLUMN
from hirehouse.session import checkpoint
from hirehouse.sources.files import Folder
from hirehouse.sources.keyed import KeyedTable
from hirehouse.streaming.job import StreamJob, consume_batch, deduplicate_stream

ACCEPTANCE_PERIOD = timedelta(days=14)


def _file_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for Spark's built-in Parquet sink, whose metadata log guarantees exactly-once output."""
    return stream.writeStream.format("parquet").option("path", path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, visible only once complete. Replays leave it unchanged."""
    table = Folder(df.sparkSession, path)
    partition = f"{BATCH_ID_COLUMN}={batch_id}"
    temp_dir = f"_{uuid.uuid4().hex}"
    if table.exists(partition):
        consume_batch(df)
    else:
        df.write.parquet(table.child(temp_dir))
        table.rename(temp_dir, partition)


class SnapshotAppend(StreamJob):
    """Applies the row-wise ``model`` transform to new snapshot files and appends the result to a dimension."""

    def __init__(
        self, spark: SparkSession, folder: str, model: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, folder)
        self._model = model

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "table": _file_sink(clean_text(self._model(stream)), f"{self.folder}/table")
        }

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/table")


class CandidateAppend(SnapshotAppend):
    """Appends staged candidates to the candidate dimension, tagging each row with its snapshot date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, lambda staged_df: candidate_dimension(staged_df, LOAD_DATE)
        )


class EntryIngest(StreamJob):
    """Deduplicates stage entries, however late the duplicates arrive, and quarantines incomplete rows."""

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            _write_batch(batch_df, f"{self.folder}/table", batch_id)

        return {
            "table": deduplicate_stream(filter_complete_entries(stream))
            .writeStream.outputMode("update")
            .foreachBatch(append_batch),
            "quarantine": _file_sink(
                stream.filter(~is_complete_entry()), f"{self.folder}/quarantine"
            ),
        }

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/table").drop(BATCH_ID_COLUMN)

    def quarantined(self) -> DataFrame:
        """Return the rows missing an ID, timestamp or stage name, with all their original columns."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")


class OfferHireMatch(StreamJob):
    """Joins each offer to the hires for the same application that follow within the acceptance period.

    Entries are assigned to time buckets of that length. A hire can only match an offer in its own bucket
    or the previous one, so the bucket is added to the join key to reduce skew from applications with
    many entries. Duplicate entries are removed map-side before any shuffle.
    """

    @cached_property
    def _entries(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/entries", [*APPLICATION_KEY, "slot"]
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        bucket = floor_time(col("stage_in_time"), ACCEPTANCE_PERIOD)
        is_hire = col("stage_in_name") == HIRED
        join_buckets = array_compact(
            array(bucket, when(is_hire, bucket - interval(ACCEPTANCE_PERIOD)))
        )
        entries = filter_complete_entries(stream).filter(
            col("stage_in_name").isin(OFFERED, HIRED)
        )
        return {
            "table": entries.withColumn(
                "slot", explode(join_buckets)
            ).writeStream.foreachBatch(self.match_batch)
        }

    def match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch's entries and append the offer-hire pairs they complete. Idempotent on replay."""
        label = f"batch{batch_id}"
        committed_labels = self._entries.labels()
        keys = self._entries.keys
        entries = checkpoint(
            batch_df.distinct().withColumn("arrival", lit(batch_id).cast("long"))
        )
        if committed_labels:
            combined_df = entries.unionByName(self._entries.read(matching=entries))
            entries = checkpoint(
                combined_df.groupBy(*batch_df.columns).agg(
                    F.min("arrival").alias("arrival")
                )
            )
        if label not in committed_labels:
            self._entries.upsert(entries, label)

        def select_stage_entries(stage: str, time_col: str) -> DataFrame:
            stage_df = entries.filter(col("stage_in_name") == stage)
            return stage_df.selectExpr(
                *keys,
                f"stage_in_time AS {time_col}",
                f"arrival = {batch_id} AS new_{time_col}",
            )

        offered_at = col("offered_at")
        hired_at = col("hired_at")
        pairs = (
            select_stage_entries(OFFERED, "offered_at")
            .join(select_stage_entries(HIRED, "hired_at"), keys)
            .filter("new_offered_at OR new_hired_at")
            .filter(
                hired_at.between(offered_at, offered_at + interval(ACCEPTANCE_PERIOD))
            )
            .select(
                *APPLICATION_KEY,
                offered_at,
                hired_at,
                units_between(offered_at, hired_at, DAY).alias("days_to_accept"),
            )
        )
        _write_batch(pairs, f"{self.folder}/table", batch_id)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/table").drop(BATCH_ID_COLUMN)
