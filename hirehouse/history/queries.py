"""Queries that run the history jobs on a directory of Parquet extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirehouse.conventions import (
    APPLICATION_KEY,
    DEFAULT_RUN_TIME,
    LOAD_DATE,
    REPORTED_MONTHS,
)
from hirehouse.history import backfill, openings
from hirehouse.history.late_rows import IncrementalStageLog, split_by_arrival_time
from hirehouse.periods import add_months, get_last_full_day
from hirehouse.plans.storage import Storage
from hirehouse.session import new_run_folder
from hirehouse.sources.files import read_table, read_tables


def candidate_log_late_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the stage log from three arrival batches: before the last month, before the last day, and the rest."""
    log = IncrementalStageLog(spark, new_run_folder(spark))
    last_day = get_last_full_day(run_time)
    batches = split_by_arrival_time(
        read_table(spark, data_dir, "applyfor"), [last_day.replace(day=1), last_day]
    )
    for index, batch in enumerate(batches):
        log.merge(batch, f"arrival{index}")
    return log.read()


def dim_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 openings dimension, with one row per version and its validity dates."""
    snapshots = read_table(spark, data_dir, "ods_job_description")
    return Storage.fresh(spark).publish(
        "dim_job_history", openings.build_job_versions(snapshots)
    )


def stage_entry_job_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stage row to its opening's status and position count as of the entry date."""
    applyfor, snapshots = read_tables(
        spark, data_dir, "applyfor", "ods_job_description"
    )
    return openings.with_opening_state(
        applyfor.select("apply_id", *APPLICATION_KEY, "stage_in_time"), snapshots
    )


def scorecard_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backfill each opening's scorecard counts as of the start of each reporting month."""
    warehouse = Storage.fresh(spark).warehouse
    snapshot_dates = [
        add_months(run_time.date(), -months_ago)
        for months_ago in range(REPORTED_MONTHS)
    ]
    backfill.backfill_scorecard(
        warehouse, read_table(spark, data_dir, "applyfor"), snapshot_dates
    )
    counts = warehouse.read(backfill.HISTORY_TABLE)
    return counts.select("snapshot_date", *counts.drop("snapshot_date").columns)
