"""Application-level transformations of the stage history, used by reports.

A *stage entry* is a distinct combination of candidate, opening, timestamp and stage name with no
missing values. An *application* is the set of entries for one candidate and opening, ordered by
timestamp and then stage name. A *transition* is a pair of consecutive entries in an application.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from hirehouse.conventions import APPLICATION_KEY, CLOSING_STAGES, HIRED, OFFERED
from hirehouse.functions.columns import all_not_null
from hirehouse.functions.text import has_value
from hirehouse.functions.times import DAY, units_between, within_sla
from hirehouse.operators.frames import lookup
from hirehouse.operators.ordered import OrderedGroups
from hirehouse.plans.facts import STAGE_OUT_COLUMN_MAP

ENTRY_ORDER = ("stage_in_time", "stage_in_name")
ENTRY_KEY = (*APPLICATION_KEY, *ENTRY_ORDER)

MILESTONES = {"interviewed_at": "Interview", "offered_at": OFFERED, "hired_at": HIRED}


def is_complete_entry() -> Column:
    """Return whether a stage row has a value in every entry key column. Never null."""
    return all_not_null(*ENTRY_KEY) & has_value(col("stage_in_name"))


def filter_complete_entries(applyfor: DataFrame) -> DataFrame:
    """Return complete entries without deduplicating, as duplicates do not affect a minimum or distinct count."""
    return applyfor.filter(is_complete_entry()).select(*ENTRY_KEY)


def group_entries_by_application(applyfor: DataFrame) -> OrderedGroups:
    """Group entries by application, ordered by timestamp and stage name."""
    return OrderedGroups(
        filter_complete_entries(applyfor), APPLICATION_KEY, ENTRY_ORDER
    )


def build_stage_entries(applyfor: DataFrame) -> DataFrame:
    """Deduplicate entries and add ``stage_out_name`` and ``stage_out_time`` from the next entry (null if none)."""
    return (
        group_entries_by_application(applyfor)
        .distinct_with_next(STAGE_OUT_COLUMN_MAP)
        .select(*ENTRY_KEY, *STAGE_OUT_COLUMN_MAP.values())
    )


def build_stage_transitions(applyfor: DataFrame) -> DataFrame:
    """Return each transition with its duration in fractional ``days`` and an ``on_time`` SLA flag."""
    stage_in_time = col("stage_in_time")
    stage_out_time = col("stage_out_time")
    metrics = {
        "days": units_between(stage_in_time, stage_out_time, DAY),
        "on_time": within_sla(stage_in_time, stage_out_time),
    }
    return (
        build_stage_entries(applyfor)
        .filter(stage_out_time.isNotNull())
        .withColumns(metrics)
    )


def first_entry_time(stage: str) -> Column:
    """Return an aggregate expression for the earliest entry time into ``stage``, or null if never reached."""
    return F.min(when(col("stage_in_name") == stage, col("stage_in_time")))


def progress_aggregates() -> Mapping[str, Column]:
    """Return aggregate expressions for an application's start time, current stage and time of entering it."""
    latest_entry = F.max(struct(*ENTRY_ORDER))
    return {
        "current_stage": latest_entry["stage_in_name"],
        "current_since": latest_entry["stage_in_time"],
        "started_at": F.min("stage_in_time"),
    }


def application_outcome() -> Column:
    """Return an aggregate expression for an application's latest stage, preferring closing stages on ties."""
    stage_name = col("stage_in_name")
    return F.max(struct("stage_in_time", stage_name.isin(*CLOSING_STAGES), stage_name))[
        "stage_in_name"
    ]


def aggregate_by_application(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Group by application and compute the named aggregates."""
    return df.groupBy(*APPLICATION_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def build_milestones(applyfor: DataFrame) -> DataFrame:
    """Return one row per application with milestone times, current stage, and entry and SLA breach counts."""
    is_late = isnotnull("stage_out_time") & ~within_sla(
        col("stage_in_time"), col("stage_out_time")
    )
    milestone_times = {
        name: first_entry_time(stage) for name, stage in MILESTONES.items()
    }
    counts = {"entries": count("*"), "late_moves": count_if(is_late)}
    summary_df = aggregate_by_application(
        build_stage_entries(applyfor),
        {**progress_aggregates(), **milestone_times, **counts},
    )
    return summary_df.select(
        *APPLICATION_KEY,
        "started_at",
        *milestone_times,
        "current_stage",
        "current_since",
        *counts
    )


def with_department(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Look up ``department_id`` by opening, using the maximum if values conflict and null if there is none."""
    departments_df = jobs.groupBy("opening_id").agg(
        F.max("department_id").alias("department_id")
    )
    return lookup(df, departments_df, ["opening_id"])


def build_stage_date_spine(
    spark: SparkSession, stages: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return one row per ``stage`` and ``day`` in an inclusive date range, to fill gaps in a time series."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = date_add(lit(start_date), col("id").cast("int"))
    return offsets_df.select(
        explode(lit(list(stages))).alias("stage"), day.alias("day")
    )
