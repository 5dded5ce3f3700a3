"""Consistency checks for candidate and employee source data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    isnotnull,
    least,
    lit,
    trim,
    when,
)

from hirehouse.conventions import CLOSING_STAGES, HIRED
from hirehouse.functions.text import has_value, lower_ascii
from hirehouse.operators.frames import lookup
from hirehouse.operators.intervals import count_overlapping_intervals
from hirehouse.plans.applications import (
    filter_complete_entries,
    first_entry_time,
    application_outcome,
    aggregate_by_application,
)

EXITED_STATUSES = ("rejected", "withdrawn")
WAITING_STATUSES = ("active", "on_hold")
STATUSES = ("new", "hired", *WAITING_STATUSES, *EXITED_STATUSES)


def find_status_conflicts(candidates: DataFrame, applyfor: DataFrame) -> DataFrame:
    """Return candidates whose status conflicts with their applications. ``problem`` is the first failed check."""
    applications = aggregate_by_application(
        filter_complete_entries(applyfor),
        {"outcome": application_outcome(), "hired_at": first_entry_time(HIRED)},
    )
    application_counts = applications.groupBy("candidate_id").agg(
        count("*").alias("applications"),
        count_if(~col("outcome").isin(*CLOSING_STAGES)).alias("undecided"),
        count("hired_at").alias("hires"),
    )
    status = col("status")
    was_hired = col("hires") > 0
    has_open_application = col("undecided") > 0
    problem = (
        when((status == "hired") & ~was_hired, "hire_not_in_history")
        .when((status != "hired") & was_hired, "hire_not_in_status")
        .when((status == "new") & (col("applications") > 0), "has_applied")
        .when(status.isin(*EXITED_STATUSES) & has_open_application, "still_waiting")
        .when(status.isin(*WAITING_STATUSES) & ~has_open_application, "nothing_open")
    )
    candidate_statuses = (
        candidates.select("candidate_id", lower_ascii(trim(status)).alias("status"))
        .filter(isnotnull("candidate_id") & status.isin(*STATUSES))
        .distinct()
    )
    statuses_with_counts = lookup(
        candidate_statuses, application_counts, ["candidate_id"]
    ).fillna(0)
    return statuses_with_counts.withColumn("problem", problem).filter(
        isnotnull("problem")
    )


def find_employment_overlaps(employees: DataFrame, as_of_date: date) -> DataFrame:
    """Return employees with distinct employment records whose periods overlap before ``as_of_date``."""
    employment_records = employees.filter(has_value(col("employee_code"))).distinct()
    periods = employment_records.withColumns(
        {"start": col("onboard_date"), "stop": least("quit_date", lit(as_of_date))}
    )
    return (
        count_overlapping_intervals(periods, "employee_code")
        .filter("level > 1")
        .groupBy("employee_code")
        .agg(
            F.min("start").alias("first_day"),
            date_sub(F.max("stop"), 1).alias("last_day"),
            F.sum(datediff("stop", "start")).alias("overlap_days"),
            F.max("level").alias("most_spells"),
        )
    )
