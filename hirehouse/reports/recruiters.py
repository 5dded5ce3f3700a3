"""Recruiter reports: performance, workload and unstaffed openings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
)

from hirehouse.functions.text import has_value
from hirehouse.operators.frames import lookup
from hirehouse.operators.intervals import count_overlapping_intervals
from hirehouse.operators.ranking import with_running_total
from hirehouse.plans.facts import with_opening_counts
from hirehouse.reports.openings import get_open_opening_ids
from hirehouse.reports.staff import is_employed_on
from hirehouse.session import checkpoint


def deduplicate_assignments(person_in_charge: DataFrame) -> DataFrame:
    """Return distinct recruiter-opening pairs, dropping rows with a missing key."""
    is_complete = has_value(col("employee_code")) & isnotnull("opening_id")
    return (
        person_in_charge.filter(is_complete)
        .select("employee_code", "opening_id")
        .distinct()
    )


def build_leaderboard(person_in_charge: DataFrame, applyfor: DataFrame) -> DataFrame:
    """Rank recruiters by their openings' hires. ``hire_credit`` splits each hire among the opening's recruiters."""
    assignments = deduplicate_assignments(person_in_charge)
    team_sizes = assignments.groupBy("opening_id").agg(count("*").alias("team"))
    openings = with_opening_counts(team_sizes, applyfor).fillna(0)
    recruiters = checkpoint(
        lookup(assignments, openings, ["opening_id"])
        .groupBy("employee_code")
        .agg(
            count("*").alias("openings"),
            F.sum("total_uv").alias("applicants"),
            F.sum("total_hired").alias("hires"),
            F.sum(col("total_hired") / col("team")).alias("hire_credit"),
        )
    )
    tie_counts = (
        recruiters.groupBy("hires").count().withColumn("most_first", -col("hires"))
    )
    ranks = with_running_total(
        tie_counts, [], ["most_first"], col("count"), "last_place"
    )
    return lookup(
        recruiters,
        ranks.selectExpr("hires", "last_place - count + 1 AS place"),
        ["hires"],
    )


def compute_peak_load(
    person_in_charge: DataFrame, jobs: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute each recruiter's peak concurrent openings, first peak date and active days through ``as_of_date``."""
    intervals = jobs.filter(isnotnull("opening_id")).select(
        "opening_id",
        col("start_date").alias("start"),
        date_add(least("end_date", lit(as_of_date)), 1).alias("stop"),
    )
    active_intervals = count_overlapping_intervals(intervals, "opening_id").drop(
        "level"
    )
    recruiter_intervals = lookup(
        deduplicate_assignments(person_in_charge),
        active_intervals,
        ["opening_id"],
        "inner",
    )
    return (
        count_overlapping_intervals(recruiter_intervals, "employee_code")
        .groupBy("employee_code")
        .agg(
            F.max("level").alias("peak_openings"),
            F.min(struct(-col("level"), "start"))["start"].alias("peak_day"),
            F.sum(datediff("stop", "start")).alias("busy_days"),
        )
    )


def find_unstaffed_openings(
    jobs: DataFrame,
    person_in_charge: DataFrame,
    employees: DataFrame,
    applyfor: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return open positions with no recruiter employed on ``as_of_date``, with their applicant counts."""
    active_employees = (
        employees.filter(is_employed_on(as_of_date))
        .select("employee_code", lit(True).alias("employed"))
        .distinct()
    )
    teams = (
        lookup(
            deduplicate_assignments(person_in_charge),
            active_employees,
            ["employee_code"],
        )
        .groupBy("opening_id")
        .agg(count("*").alias("assigned"), bool_or("employed").alias("staffed"))
    )
    unstaffed = (
        get_open_opening_ids(jobs)
        .join(teams, "opening_id", "left")
        .filter(isnull("staffed"))
    )
    unstaffed_with_counts = with_opening_counts(unstaffed, applyfor)
    return unstaffed_with_counts.select(
        "opening_id", "assigned", col("total_uv").alias("applicants")
    ).fillna(0)
