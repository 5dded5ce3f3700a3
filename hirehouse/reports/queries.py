"""Entry points that run each report on a directory of Parquet extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hirehouse.conventions import DEFAULT_RUN_TIME
from hirehouse.periods import list_month_starts, get_reporting_period
from hirehouse.plans.facts import opening_counts
from hirehouse.plans.storage import Storage
from hirehouse.reports import (
    candidates,
    duplicates,
    identity,
    openings,
    paths,
    recruiters,
    staff,
    stages,
    usage,
)
from hirehouse.sources.files import read_table, read_tables


def stage_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report compliance with the five-day SLA by stage and month."""
    return stages.compute_monthly_sla(read_table(spark, data_dir, "applyfor"))


def rolling_sla_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each department's on-time transition rate over a rolling 28-day window."""
    return stages.compute_rolling_sla(
        *read_tables(spark, data_dir, "applyfor", "job_description")
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transition count, share and exact median and p90 duration for each pair of stages."""
    return stages.summarize_transitions(read_table(spark, data_dir, "applyfor"))


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time spent in each stage, by month."""
    return stages.estimate_response_quantiles(read_table(spark, data_dir, "applyfor"))


def daily_stage_backlog(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the daily entry count and application backlog for each stage."""
    return stages.compute_daily_backlog(
        read_table(spark, data_dir, "applyfor"), *get_reporting_period(run_time)
    )


def stage_wait_survival(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate the share of candidates still waiting in a stage after each day, including ongoing waits."""
    return stages.estimate_wait_survival(
        read_table(spark, data_dir, "applyfor"), run_time
    )


def stage_hire_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that an application in each stage ends in a hire, by department."""
    return stages.compute_hire_probabilities(
        *read_tables(spark, data_dir, "applyfor", "job_description")
    )


def top_stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 most common application stage sequences."""
    return paths.find_top_paths(read_table(spark, data_dir, "applyfor"))


def opening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scorecard counts with one row per opening, so they can be summed without double counting."""
    return opening_counts(read_table(spark, data_dir, "applyfor"))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications per opening that reached the main stages in order."""
    return openings.compute_ordered_funnel(read_table(spark, data_dir, "applyfor"))


def time_to_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from first contact to hire, by department and month."""
    return openings.compute_time_to_hire(
        *read_tables(spark, data_dir, "applyfor", "job_description")
    )


def offer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offer outcomes and the acceptance rate of decided offers, by department and month."""
    return openings.compute_offer_outcomes(
        *read_tables(spark, data_dir, "applyfor", "job_description")
    )


def time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each opening's last position was filled and how many positions remain."""
    return openings.compute_time_to_fill(
        *read_tables(spark, data_dir, "applyfor", "job_description")
    )


def overdue_applications(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List applications to open positions that have been waiting for more than five days."""
    return openings.find_overdue_applications(
        *read_tables(spark, data_dir, "applyfor", "job_description"), run_time
    )


def department_hiring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report openings, positions, applicants and hires by department and status, with subtotals and a grand total."""
    return openings.compute_department_totals(
        *read_tables(spark, data_dir, "job_description", "applyfor", "department")
    )


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report positions, applicants and hires by required skill to identify skill shortages."""
    return openings.compute_skill_totals(
        *read_tables(spark, data_dir, "job_description", "applyfor")
    )


def competing_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each opening, list the five other openings with the most shared applicants."""
    return openings.find_competing_openings(read_table(spark, data_dir, "applyfor"))


def approx_busiest_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the openings that account for roughly 0.5% or more of a month's stage rows."""
    return openings.estimate_busiest_openings(read_table(spark, data_dir, "applyfor"))


def application_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five applications per opening for a hiring audit."""
    return openings.sample_applications(read_table(spark, data_dir, "applyfor"))


def recruiter_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recruiters by hires, with credit for each hire split among the opening's recruiters."""
    return recruiters.build_leaderboard(
        *read_tables(spark, data_dir, "person_in_charge", "applyfor")
    )


def recruiter_peak_load(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report each recruiter's peak number of concurrent openings and the date it was first reached."""
    assignments, jobs = read_tables(
        spark, data_dir, "person_in_charge", "job_description"
    )
    return recruiters.compute_peak_load(assignments, jobs, run_time.date())


def unstaffed_openings(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """List open positions with no currently employed recruiter."""
    tables = read_tables(
        spark, data_dir, "job_description", "person_in_charge", "employee", "applyfor"
    )
    return recruiters.find_unstaffed_openings(*tables, run_time.date())


def headcount_turnover(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report headcount, joiners, leavers and turnover by department and month."""
    return staff.compute_monthly_headcount(
        read_table(spark, data_dir, "employee"),
        list_month_starts(*get_reporting_period(run_time)),
    )


def department_tree_rollup(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count staff and open positions for each department, including all its descendants."""
    tables = read_tables(spark, data_dir, "department", "employee", "job_description")
    return staff.compute_subtree_totals(*tables, run_time.date())


def reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's hierarchy depth, top-level manager and number of reports."""
    return staff.summarize_management_chains(read_table(spark, data_dir, "employee"))


def source_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recruiting channels by applications, offers and hires."""
    return candidates.compute_channel_metrics(
        *read_tables(spark, data_dir, "candidates", "applyfor")
    )


def candidate_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates in each monthly cohort who were hired within one to twelve weeks."""
    return candidates.compute_hiring_cohorts(
        *read_tables(spark, data_dir, "candidates", "applyfor")
    )


def approx_active_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish compact daily sketches and use them to estimate active candidates for any period."""
    sketches = candidates.build_daily_activity_sketches(
        read_table(spark, data_dir, "applyfor")
    )
    return candidates.estimate_active_candidates(
        Storage.fresh(spark).publish("candidate_activity_sketches", sketches)
    )


def candidate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve candidate IDs to identities using shared email addresses and phone numbers."""
    return identity.resolve_identities(read_table(spark, data_dir, "candidates"))


def candidate_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score likely duplicate candidate pairs using fuzzy matching."""
    return duplicates.find_likely_duplicates(read_table(spark, data_dir, "candidates"))


def candidate_import_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each manually entered import to the registered candidate and first import for the same person."""
    return duplicates.match_imports(
        *read_tables(spark, data_dir, "candidate_imports", "candidates")
    )


def query_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reporting account's queries with a 30-minute inactivity timeout."""
    return usage.sessionize_query_log(read_table(spark, data_dir, "query_log"))


def query_log_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged statements by pattern, ignoring literals, to identify the most frequent queries."""
    return usage.count_statement_patterns(read_table(spark, data_dir, "query_log"))
