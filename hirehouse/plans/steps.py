"""Individual pipeline steps, each run in isolation on a directory of Parquet extracts.

Each step's output is shown alongside its input to help debug unexpected warehouse values.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hirehouse.conventions import DEFAULT_RUN_TIME
from hirehouse.functions import times
from hirehouse.functions.columns import named
from hirehouse.functions.paths import snapshot_parts
from hirehouse.operators.encoding import clean_text, encode_for_staging, to_text
from hirehouse.operators.ranking import sort_across_partitions
from hirehouse.operators.versions import snapshot_of
from hirehouse.periods import get_last_full_day
from hirehouse.plans import facts
from hirehouse.plans.dimensions import JOB_COLUMNS, status_label
from hirehouse.plans.storage import Storage
from hirehouse.sources.files import read_table, read_tables


def _stored_time_columns() -> tuple[Column, Column]:
    return col("stage_in_time"), col("next_stage_time")


def _select_with_stored_times(
    spark: SparkSession, data_dir: str, **results: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "applyfor")
        .select("apply_id", *_stored_time_columns())
        .withColumns(results)
    )


def _select_opening_counts(
    spark: SparkSession, data_dir: str, *counts: str
) -> DataFrame:
    return facts.opening_counts(read_table(spark, data_dir, "applyfor")).select(
        "opening_id", *counts
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the opening columns used by the warehouse, before any conversion."""
    return read_table(spark, data_dir, "job_description").select(*JOB_COLUMNS)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening's status code and its decoded label."""
    return read_table(spark, data_dir, "job_description").select(
        "opening_id", "status", status_label().alias("label")
    )


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates with sentinel strings replaced by null."""
    return clean_text(read_table(spark, data_dir, "candidates"))


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all opening columns to strings, serializing arrays and structs as JSON."""
    jobs_df = read_table(spark, data_dir, "job_description")
    return jobs_df.select(
        *(
            to_text(named(field.name), field.dataType).alias(field.name)
            for field in jobs_df.schema
        )
    )


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's raw application date and its parsed timestamp (null if unparseable)."""
    applied_at = times.parse_time(col("apply_date")).alias("applied_at")
    return read_table(spark, data_dir, "candidates").select(
        "candidate_id", "apply_date", applied_at
    )


def format_iso_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both timestamps of each stage row alongside the ISO strings used in staging."""
    stage_in_text, next_stage_text = map(times.iso_seconds, _stored_time_columns())
    return _select_with_stored_times(
        spark, data_dir, stage_in_text=stage_in_text, next_stage_text=next_stage_text
    )


def epoch_micros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both timestamps of each stage row alongside the epoch microseconds used in exports."""
    stage_in_micros, next_stage_micros = map(times.epoch_micros, _stored_time_columns())
    return _select_with_stored_times(
        spark,
        data_dir,
        stage_in_micros=stage_in_micros,
        next_stage_micros=next_stage_micros,
    )


def elapsed_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional seconds and days from ``stage_in_time`` to ``next_stage_time``."""
    seconds, days = (
        times.units_between(*_stored_time_columns(), unit)
        for unit in (times.SECOND, times.DAY)
    )
    return _select_with_stored_times(spark, data_dir, seconds=seconds, days=days)


def elapsed_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whole seconds and days from ``stage_in_time`` to ``next_stage_time``."""
    seconds, days = (
        times.whole_units_between(*_stored_time_columns(), unit)
        for unit in (times.SECOND, times.DAY)
    )
    return _select_with_stored_times(spark, data_dir, seconds=seconds, days=days)


def sla_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether ``next_stage_time`` is within the SLA, at microsecond and whole-second precision."""
    on_time_micros, on_time_seconds = (
        times.within_sla(*_stored_time_columns(), unit=unit)
        for unit in (times.MICROSECOND, times.SECOND)
    )
    return _select_with_stored_times(
        spark,
        data_dir,
        on_time=on_time_micros,
        on_time_in_whole_seconds=on_time_seconds,
    )


def next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage row with its ``apply_id`` and the next row's stage name and timestamp."""
    return facts.with_stage_out(
        read_table(spark, data_dir, "applyfor"), carried=["apply_id"]
    )


def fact_candidate_log_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly stage log directly from the source, bypassing staging."""
    return facts.hourly_stage_log(read_table(spark, data_dir, "applyfor"))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct candidates per opening."""
    return _select_opening_counts(spark, data_dir, "total_uv")


def stage_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hired candidates and distinct candidates with an offer, per opening."""
    return _select_opening_counts(spark, data_dir, "total_hired", "total_offered")


def sla_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct candidates per opening with at least one stage transition within the SLA."""
    return _select_opening_counts(spark, data_dir, "total_sla_on_time")


def left_join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join assignments to the funnel counts of their openings."""
    return facts.with_opening_counts(
        *read_tables(spark, data_dir, "person_in_charge", "applyfor")
    )


def left_join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join assignments to opening status and number of positions. Duplicate openings cause fan-out."""
    return facts.join_assignments_to_openings(
        *read_tables(spark, data_dir, "person_in_charge", "job_description")
    )


def audit_stamp(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the assignments with audit columns for the run date and timestamp."""
    return facts.with_audit_columns(
        read_table(spark, data_dir, "person_in_charge"), run_time
    )


def sorted_output(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the scorecard before string cleaning, sorted by ``opening_id`` with nulls last."""
    source_dfs = read_tables(
        spark, data_dir, "person_in_charge", "applyfor", "job_description"
    )
    return sort_across_partitions(
        facts.scorecard(*source_dfs, run_time), ["opening_id"]
    )


def snapshot_date_filter(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the ODS snapshot of the openings for the last full day."""
    return snapshot_of(
        read_table(spark, data_dir, "ods_job_description"), get_last_full_day(run_time)
    )


def parse_snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the table and date from the name of each Avro file in the bucket listing."""
    object_name = col("object_name")
    avro_files_df = read_table(spark, data_dir, "bucket_objects").filter(
        object_name.endswith(".avro")
    )
    return avro_files_df.withColumn("parts", snapshot_parts(object_name)).select(
        "bucket_name", "object_name", "parts.*"
    )


def avro_snapshot_scan(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stage the candidates as a dated Avro snapshot and read them back with the date from its path."""
    staging = Storage.fresh(spark).staging
    encoded_df = encode_for_staging(read_table(spark, data_dir, "candidates"))
    return staging.read_together(
        [staging.write("candidates", run_time.date(), encoded_df)]
    )
