"""Entry points that run loads from a directory of Parquet extracts into scratch storage.

Each returns its output, or counts derived from it, so a load can be validated on real data
without affecting a deployment. With ``strict``, unparseable timestamps fail the load instead of
being logged.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from hirehouse.conventions import DEFAULT_RUN_TIME, SOURCE_TABLES, ODS_TABLES
from hirehouse.functions.times import DAY, HOUR
from hirehouse.operators.encoding import encode_for_export, encode_for_staging
from hirehouse.operators.frames import union_with_labels, union_all
from hirehouse.periods import get_last_full_day
from hirehouse.plans.applications import build_milestones
from hirehouse.plans.dimensions import TIME_COLUMNS
from hirehouse.plans.facts import scorecard
from hirehouse.plans.hourly import append_models, create_empty_tables, run_hourly_append
from hirehouse.plans.models import get_hourly_models, read_model
from hirehouse.plans.refresh import refresh_table, refresh_warehouse, run_full_refresh
from hirehouse.plans.storage import Storage
from hirehouse.plans.time_text import (
    QUARANTINE_SUFFIX,
    load_validated_tables,
    load_with_quarantine,
)
from hirehouse.session import run_concurrently
from hirehouse.sources.base import read_all
from hirehouse.sources.files import ExtractFolder, read_table, read_tables, table_path


def _open_source(spark: SparkSession, data_dir: str) -> ExtractFolder:
    return ExtractFolder(spark, data_dir, only=SOURCE_TABLES)


def _refresh_and_read(
    spark: SparkSession,
    data_dir: str,
    table: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    warehouse = Storage.fresh(spark).warehouse
    refresh_table(_open_source(spark, data_dir), warehouse, table, run_time, strict)
    return read_model(warehouse, table)


def dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the job dimension, with decoded status and dates as timestamps."""
    return _refresh_and_read(spark, data_dir, "dim_job")


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee dimension, with every source column and the employment dates as timestamps."""
    return _refresh_and_read(spark, data_dir, "dim_employee")


def dim_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the department dimension, a cleaned copy of its source."""
    return _refresh_and_read(spark, data_dir, "dim_department")


def dim_candidate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the candidate dimension, without contact details and with the application date parsed."""
    return _refresh_and_read(spark, data_dir, "dim_candidate", strict=strict)


def fact_candidate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stage log: each stage row with its next stage, duration in days and five-day SLA flag."""
    return _refresh_and_read(spark, data_dir, "fact_candidate_log")


def fact_pic_tracking(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the scorecard: applicants, hires, offers and on-time candidates per recruiter and opening."""
    return _refresh_and_read(spark, data_dir, "fact_pic_tracking", run_time)


def query_log_load(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the query log, with its timestamps parsed."""
    return _refresh_and_read(spark, data_dir, "query_log", strict=strict)


def application_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a fact table with one row per application, including its milestone times and current stage."""
    milestones_df = build_milestones(read_table(spark, data_dir, "applyfor"))
    return Storage.fresh(spark).publish("fact_application", milestones_df)


def staging_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the openings for staging, cleaning strings and serializing timestamps and nested values."""
    return encode_for_staging(read_table(spark, data_dir, "job_description"))


def warehouse_encode(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Export the stage history with timestamps as epoch microseconds, and read the Avro files back."""
    exports = Storage.fresh(spark).exports
    exports.write(
        "applyfor",
        run_time.date(),
        encode_for_export(read_table(spark, data_dir, "applyfor")),
    )
    return exports.read("applyfor", run_time.date())


def time_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the query log, quarantine rows with unparseable timestamps and return each row's parse status."""
    warehouse = Storage.fresh(spark).warehouse
    load_with_quarantine(
        warehouse, "query_log", read_table(spark, data_dir, "query_log"), "query_time"
    )
    status_by_table = {
        "query_log": when(isnull("parsed_time"), "missing").otherwise("ok"),
        "query_log" + QUARANTINE_SUFFIX: lit("unreadable"),
    }
    combined_df = union_all(
        warehouse.read(table).withColumn("verdict", status)
        for table, status in status_by_table.items()
    )
    return combined_df.select(
        "query_id",
        "user_id",
        col("query_time").alias("raw_time"),
        "parsed_time",
        "verdict",
    )
