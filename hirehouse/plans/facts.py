"""Transformations for the two fact tables: the stage log and the recruiter scorecard.

They derive the next stage differently. The log uses the next row in the stage history, while the
scorecard uses the recruiter-entered ``next_stage`` columns, so the results can differ.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from hirehouse.conventions import APPLICATION_KEY, HIRED, OFFERED
from hirehouse.functions.times import (
    DAY,
    SECOND,
    time_literal,
    units_between,
    whole_units_between,
    within_sla,
)
from hirehouse.operators.encoding import with_times
from hirehouse.operators.frames import skewed_left_join, lookup, require_columns
from hirehouse.operators.funnels import count_distinct_by_step
from hirehouse.operators.ordered import OrderedGroups
from hirehouse.plans.dimensions import TIME_COLUMNS

STAGE_IN_COLUMNS = (*APPLICATION_KEY, "stage_in_name", "stage_in_time")
STAGE_OUT_COLUMN_MAP = {
    "stage_in_name": "stage_out_name",
    "stage_in_time": "stage_out_time",
}


def with_stage_out(
    applyfor: DataFrame,
    carried: Sequence[str] = ("note",),
    null_times_first: bool = False,
) -> DataFrame:
    """Add the next row's stage name and timestamp within each application, passing through ``carried`` columns.

    Timestamp ties are broken by ``apply_id``, if the source has it, and then by stage name.
    """
    require_columns(applyfor, [*STAGE_IN_COLUMNS, *carried], "applyfor")
    tiebreakers = ["apply_id"] if "apply_id" in applyfor.columns else []
    sort_columns = list(
        dict.fromkeys(["stage_in_time", *tiebreakers, "stage_in_name", *carried])
    )
    stages_df = with_times(
        applyfor.select(*APPLICATION_KEY, *sort_columns), ["stage_in_time"]
    )
    groups = OrderedGroups(
        stages_df,
        APPLICATION_KEY,
        sort_columns,
        nulls_first=["stage_in_time"] if null_times_first else [],
    )
    return groups.with_next(STAGE_OUT_COLUMN_MAP).select(
        *STAGE_IN_COLUMNS, *STAGE_OUT_COLUMN_MAP.values(), *carried
    )


def _with_response_metrics(
    log_df: DataFrame, days: Column, on_time: Column
) -> DataFrame:
    """Add response metrics. ``time_to_respond_minutes`` is in days, but dashboards depend on that name."""
    has_stage_names = isnotnull("stage_in_name") & isnotnull("stage_out_name")
    return log_df.withColumns(
        {
            "time_to_respond_minutes": when(has_stage_names, days.cast("double")),
            "check_sla_on_time": on_time,
        }
    )


def stage_log(applyfor: DataFrame, carried: Sequence[str] = ("note",)) -> DataFrame:
    """Return each stage row with its next stage, duration in fractional days and SLA flag."""
    stage_in_time = col("stage_in_time")
    stage_out_time = col("stage_out_time")
    log_df = with_stage_out(applyfor, carried)
    return _with_response_metrics(
        log_df,
        units_between(stage_in_time, stage_out_time, DAY),
        within_sla(stage_in_time, stage_out_time),
    )


def hourly_stage_log(
    applyfor: DataFrame, carried: Sequence[str] = ("note",)
) -> DataFrame:
    """Build the hourly stage log: durations in whole days, SLA in whole seconds and null timestamps first."""
    stage_in_time = col("stage_in_time")
    stage_out_time = col("stage_out_time")
    log_df = with_stage_out(applyfor, carried, null_times_first=True)
    return _with_response_metrics(
        log_df,
        whole_units_between(stage_in_time, stage_out_time, DAY),
        within_sla(stage_in_time, stage_out_time, unit=SECOND),
    )


def funnel_step_conditions() -> dict[str, Column]:
    """Map each scorecard metric to the condition a stage row must meet to be counted."""
    next_stage = col("next_stage_name")
    return {
        "total_uv": lit(True),
        "total_hired": next_stage == HIRED,
        "total_offered": next_stage == OFFERED,
        "total_sla_on_time": next_stage.isNotNull()
        & within_sla(col("stage_in_time"), col("next_stage_time")),
    }


def opening_counts(applyfor: DataFrame) -> DataFrame:
    """Count distinct candidates per opening who applied, were hired, got an offer or changed stage within the SLA."""
    require_columns(
        applyfor,
        [*APPLICATION_KEY, "next_stage_name", *TIME_COLUMNS["applyfor"]],
        "applyfor",
    )
    stages_df = with_times(applyfor, TIME_COLUMNS["applyfor"])
    return count_distinct_by_step(
        stages_df, ["opening_id"], "candidate_id", funnel_step_conditions()
    )


def with_opening_counts(df: DataFrame, applyfor: DataFrame) -> DataFrame:
    """Left join :func:`opening_counts` on ``opening_id``. Counts are null for openings without stage rows."""
    return lookup(df, opening_counts(applyfor), ["opening_id"])


def join_assignments_to_openings(assignments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Left join assignments to all matching opening rows, adding the raw status and number of positions."""
    require_columns(assignments, ["employee_code", "opening_id"], "person_in_charge")
    require_columns(jobs, ["opening_id", "status", "num_positions"], "job_description")
    joined_df = skewed_left_join(
        assignments.select("employee_code", "opening_id"),
        jobs.select("opening_id", "status", "num_positions"),
        ["opening_id"],
    )
    return joined_df.select("employee_code", "opening_id", "status", "num_positions")


def with_audit_columns(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run date as ``snapshot_date`` and the run timestamp as ``created_dt`` and ``updated_dt``."""
    run_ts = time_literal(run_time)
    return df.withColumns(
        {
            "snapshot_date": run_ts.cast("date"),
            "created_dt": run_ts,
            "updated_dt": run_ts,
        }
    )


def scorecard(
    assignments: DataFrame, applyfor: DataFrame, jobs: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the scorecard of funnel counts per recruiter and opening.

    An opening's counts repeat for each of its recruiters, so summing them overcounts.
    """
    joined_df = join_assignments_to_openings(assignments, jobs)
    scorecard_df = with_audit_columns(
        with_opening_counts(joined_df, applyfor), run_time
    )
    return scorecard_df.select(
        *joined_df.columns,
        "snapshot_date",
        *funnel_step_conditions(),
        "created_dt",
        "updated_dt"
    )
