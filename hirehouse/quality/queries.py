"""Entry points that run the data quality checks on a folder of Parquet extracts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirehouse.conventions import DEFAULT_RUN_TIME, SOURCE_TABLES
from hirehouse.operators.encoding import encode_for_staging
from hirehouse.operators.frames import union_with_labels
from hirehouse.periods import get_last_full_day
from hirehouse.quality import keys, listings, people, stages
from hirehouse.sources.base import read_all
from hirehouse.sources.files import ExtractFolder, read_table, read_tables

LARGE_TABLES = ("applyfor", "candidates", "query_log")


def _read_source_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    return read_all(ExtractFolder(spark, data_dir), names)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key that the star schema relies on."""
    return keys.count_orphans(
        _read_source_tables(
            spark, data_dir, [name for name in SOURCE_TABLES if name != "query_log"]
        )
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys that would fan out a join, distinguishing exact duplicates from conflicts."""
    tables = _read_source_tables(spark, data_dir, list(keys.PRIMARY_KEYS))
    return union_with_labels(
        {
            name: keys.find_duplicate_keys(tables[name], key)
            for name, key in keys.PRIMARY_KEYS.items()
        }
    )


def next_stage_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose manually entered next stage, which the scorecard relies on, contradicts the stage history."""
    return stages.find_next_stage_mismatches(read_table(spark, data_dir, "applyfor"))


def refresh_append_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift per opening between the full-refresh and hourly stage logs built from the same rows."""
    return stages.compute_stage_log_drift(read_table(spark, data_dir, "applyfor"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of each day's stage rows, to help size a load's lookback window."""
    return stages.count_late_arrivals(read_table(spark, data_dir, "applyfor"))


def candidate_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates whose status, which feeds the candidate dimension, contradicts their applications."""
    return people.find_status_conflicts(
        *read_tables(spark, data_dir, "candidates", "applyfor")
    )


def employment_overlaps(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find employees with overlapping employment periods, whom a join on employment dates would double-count."""
    return people.find_employment_overlaps(
        read_table(spark, data_dir, "employee"), run_time.date()
    )


def snapshot_manifest(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the Avro snapshots in the storage listing, flagging the latest and those for the last full day."""
    return listings.build_manifest(
        read_table(spark, data_dir, "bucket_objects"), get_last_full_day(run_time)
    )


def snapshot_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export run in the storage listing, with the tables that it failed to write."""
    return listings.check_run_completeness(
        read_table(spark, data_dir, "bucket_objects")
    )


def snapshot_size_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots under half the size of the previous non-empty one, which suggests truncation."""
    return listings.find_size_drops(read_table(spark, data_dir, "bucket_objects"))


def snapshot_expiry_list(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List snapshots outside the retention policy (all for five weeks, then one per month). Nothing is deleted."""
    return listings.find_expired_snapshots(
        read_table(spark, data_dir, "bucket_objects"), run_time.date()
    )
