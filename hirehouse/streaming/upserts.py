"""Streaming jobs that upsert into a keyed table. Each micro-batch writes only the keys it changes."""

from abc import abstractmethod
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from hirehouse.conventions import APPLICATION_KEY, CLOSING_STAGES, SLA
from hirehouse.functions.columns import all_not_null
from hirehouse.functions.text import null_if_sentinel
from hirehouse.functions.times import HOUR, floor_time, interval, time_literal
from hirehouse.plans.applications import (
    ENTRY_KEY,
    ENTRY_ORDER,
    filter_complete_entries,
    aggregate_by_application,
    progress_aggregates,
)
from hirehouse.plans.facts import funnel_step_conditions
from hirehouse.session import checkpoint
from hirehouse.sources.keyed import KeyedTable
from hirehouse.streaming.job import StreamJob, consume_batch, deduplicate_stream


class UpsertJob(StreamJob):
    """Base class for jobs that derive updates from a stream and upsert each micro-batch by ``keys``."""

    keys: tuple[str, ...]

    @cached_property
    def table(self) -> KeyedTable:
        """The target table."""
        return KeyedTable(self.spark, f"{self.folder}/table", self.keys)

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformation, which runs in update output mode."""

    def changed_rows(self, batch_df: DataFrame, is_first: bool) -> DataFrame:
        """Return the rows to upsert for a micro-batch. The table is not yet readable when ``is_first`` is true."""
        return batch_df

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, unless it was already committed before a restart."""
        label = f"batch{batch_id}"
        committed_labels = self.table.labels()
        if label in committed_labels:
            consume_batch(batch_df)
        else:
            self.table.upsert(
                self.changed_rows(batch_df, is_first=not committed_labels), label
            )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "table": self.updates(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store_batch)
        }

    def read(self) -> DataFrame:
        return self.table.read()


class HourlyStageCounts(UpsertJob):
    """Counts stage rows per hour and stage. Late rows are counted in their event-time hour."""

    keys = ("hour_start", "stage_in_name")

    def updates(self, stream: DataFrame) -> DataFrame:
        hour = floor_time(col("stage_in_time"), HOUR).alias("hour_start")
        stage = null_if_sentinel(col("stage_in_name")).alias("stage_in_name")
        return (
            stream.filter(isnotnull("stage_in_time"))
            .groupBy(hour, stage)
            .agg(count("*").alias("row_count"))
        )


class CurrentStages(UpsertJob):
    """Tracks each application's current stage. Late rows can backdate the start time but never revert the stage."""

    keys = APPLICATION_KEY

    def updates(self, stream: DataFrame) -> DataFrame:
        return aggregate_by_application(
            filter_complete_entries(stream), progress_aggregates()
        )


class OpeningFunnel(UpsertJob):
    """Maintains exact funnel counts for each opening's scorecard.

    State is keyed by application and funnel step, not by opening alone, so a hot opening is spread across
    all tasks. Each micro-batch increments the stored totals by the candidates who are new to each step.
    """

    keys = ("opening_id",)

    def updates(self, stream: DataFrame) -> DataFrame:
        reached_steps = array(
            *(
                when(condition, name)
                for name, condition in funnel_step_conditions().items()
            )
        )
        steps_df = stream.select(*APPLICATION_KEY, explode(reached_steps).alias("step"))
        return deduplicate_stream(steps_df.filter(all_not_null("opening_id", "step")))

    def changed_rows(self, batch_df: DataFrame, is_first: bool) -> DataFrame:
        step_names = list(funnel_step_conditions())
        increments = batch_df.groupBy(*self.keys).agg(
            *(
                count(when(col("step") == name, col("candidate_id"))).alias(name)
                for name in step_names
            )
        )
        if is_first:
            return increments
        increments = checkpoint(increments)
        combined_df = increments.unionByName(self.table.read(matching=increments))
        return combined_df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in step_names)
        )


class ServiceLevelBreaches(UpsertJob):
    """Tracks stage entries that exceeded the SLA without moving to another stage.

    Entries are assigned to time buckets as long as the SLA. Only an application's last entry in a bucket
    can breach, and the first entry in its next bucket resolves the breach. The table stores only the last
    entry and first timestamp per bucket, so an application's row count is bounded by its time span. A late
    row that fills a gap retracts the breach. Unresolved entries can breach without any new data arriving,
    so their deadlines are checked at read time.
    """

    keys = APPLICATION_KEY

    def updates(self, stream: DataFrame) -> DataFrame:
        return filter_complete_entries(stream).withColumn(
            "first_time", col("stage_in_time")
        )

    def changed_rows(self, batch_df: DataFrame, is_first: bool) -> DataFrame:
        if not is_first:
            batch_df = batch_df.unionByName(
                self.table.read(matching=batch_df).select(*batch_df.columns)
            )
        buckets = (
            batch_df.groupBy(*APPLICATION_KEY, floor_time(col("first_time"), SLA))
            .agg(
                F.max(struct(*ENTRY_ORDER)).alias("last"),
                F.min("first_time").alias("first_time"),
            )
            .select(*APPLICATION_KEY, "last.*", "first_time")
        )
        due_at = col("stage_in_time") + interval(SLA)
        resolved_at = lead("first_time").over(
            Window.partitionBy(*APPLICATION_KEY).orderBy("first_time")
        )
        is_unmet = ~col("stage_in_name").isin(*CLOSING_STAGES) & coalesce(
            resolved_at > due_at, lit(True)
        )
        return buckets.withColumns(
            {"due_at": due_at, "resolved_at": resolved_at, "unmet": is_unmet}
        )

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the SLA breaches as of ``now``, which defaults to the current time."""
        is_overdue = isnotnull("resolved_at") | (
            col("due_at") < time_literal(now or datetime.now(UTC))
        )
        return (
            self.table.read()
            .filter(col("unmet") & is_overdue)
            .select(*ENTRY_KEY, "due_at", "resolved_at")
        )
