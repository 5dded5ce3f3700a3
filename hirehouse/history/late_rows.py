"""Incrementally merge new and late-arriving rows into the stage log without a full rebuild."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirehouse.conventions import APPLICATION_KEY
from hirehouse.functions.times import time_literal
from hirehouse.operators.encoding import clean_text, with_times
from hirehouse.plans.facts import STAGE_IN_COLUMNS, stage_log
from hirehouse.session import checkpoint
from hirehouse.sources.keyed import KeyedTable


def split_by_arrival_time(
    stage_rows: DataFrame, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Batch rows by ``recorded_at`` at the ascending, exclusive ``cutoffs``. The last batch has the rest, including nulls."""
    recorded_at = col("recorded_at")
    remaining = stage_rows
    batches = []
    for cutoff in map(time_literal, cutoffs):
        batches.append(remaining.filter(recorded_at < cutoff))
        remaining = stage_rows.filter(recorded_at.isNull() | (recorded_at >= cutoff))
    return [*batches, remaining]


class IncrementalStageLog:
    """A persisted stage log that always matches a full rebuild from all rows merged so far.

    The table retains ``apply_id`` and raw text because they are needed to order late-arriving rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, APPLICATION_KEY)

    def merge(self, stage_rows: DataFrame, batch_id: str) -> None:
        """Recompute and upsert the applications affected by ``stage_rows``. Skips batches already merged."""
        merged_batch_ids = self.table.labels()
        if batch_id in merged_batch_ids:
            return
        passthrough_cols = ("note", "apply_id")
        df = with_times(
            stage_rows.select(*STAGE_IN_COLUMNS, *passthrough_cols), ["stage_in_time"]
        )
        if merged_batch_ids:
            df = checkpoint(
                df.unionByName(self.table.read(matching=df).select(*df.columns))
            )
        self.table.upsert(stage_log(df, passthrough_cols), batch_id)

    def read(self) -> DataFrame:
        """Read the log in warehouse format, with text cleaned and ``apply_id`` dropped."""
        return clean_text(self.table.read().drop("apply_id"))
