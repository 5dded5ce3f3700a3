"""Transformations for the dimension tables and the query log.

Each takes a raw or staged source table and preserves every row. Unparseable timestamps become null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, trim

from hirehouse.conventions import OPEN_STATUS_CODES, NULL_SENTINELS, STATUS_LABELS
from hirehouse.functions.text import decode, null_if_sentinel
from hirehouse.operators.encoding import with_times
from hirehouse.operators.frames import require_columns

JOB_COLUMNS = (
    "opening_id",
    "position_name",
    "status",
    "num_positions",
    "start_date",
    "end_date",
)
CANDIDATE_COLUMNS = (
    "candidate_id",
    "candidate_name",
    "status",
    "last_time_stage",
    "source",
    "assign_username",
    "reason",
    "apply_date",
)

# Columns stored as timestamps in the warehouse, by source table.
TIME_COLUMNS = {
    "job_description": ("start_date", "end_date"),
    "employee": ("onboard_date", "quit_date"),
    "candidates": ("last_time_stage", "apply_date"),
    "applyfor": ("stage_in_time", "next_stage_time"),
    "query_log": ("query_time",),
}


def status_label() -> Column:
    """Map an opening's ``status`` code to Open or Closed, or to null if the code is unknown."""
    return decode(col("status"), STATUS_LABELS)


def is_open() -> Column:
    """Return whether an opening is accepting applications, based on its ``status`` code."""
    return col("status").isin(*OPEN_STATUS_CODES)


def normalized_channel() -> Column:
    """Trim and lowercase a candidate's ``source``, then replace sentinel values with null."""
    return null_if_sentinel(
        lower(trim("source")), [sentinel.lower() for sentinel in NULL_SENTINELS]
    )


def job_dimension(jobs: DataFrame) -> DataFrame:
    """Build the job dimension, decoding the status and converting dates to timestamps."""
    require_columns(jobs, JOB_COLUMNS, "job_description")
    decoded_df = jobs.select(*JOB_COLUMNS).withColumn("status", status_label())
    return with_times(decoded_df, TIME_COLUMNS["job_description"])


def employee_dimension(employees: DataFrame) -> DataFrame:
    """Build the employee dimension, keeping all columns and converting employment dates to timestamps."""
    require_columns(employees, TIME_COLUMNS["employee"], "employee")
    return with_times(employees, TIME_COLUMNS["employee"])


def department_dimension(departments: DataFrame) -> DataFrame:
    """Return the source departments unchanged."""
    return departments


def candidate_dimension(candidates: DataFrame, *carried: str) -> DataFrame:
    """Build the candidate dimension, excluding contact details and passing through any ``carried`` columns."""
    require_columns(candidates, CANDIDATE_COLUMNS, "candidates")
    return with_times(
        candidates.select(*CANDIDATE_COLUMNS, *carried), TIME_COLUMNS["candidates"]
    )


def parsed_query_log(log: DataFrame) -> DataFrame:
    """Return all query log columns, with ``query_time`` parsed as a timestamp."""
    require_columns(log, TIME_COLUMNS["query_log"], "query_log")
    return with_times(log, TIME_COLUMNS["query_log"])
