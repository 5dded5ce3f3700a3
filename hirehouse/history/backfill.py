"""Backfill point-in-time scorecard counts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lead, lit, when

from hirehouse.functions.columns import all_not_null
from hirehouse.functions.times import date_array, count_dates_up_to
from hirehouse.plans.applications import aggregate_by_application
from hirehouse.plans.facts import funnel_step_conditions
from hirehouse.session import checkpoint
from hirehouse.sources.catalog import Database

HISTORY_TABLE = "scorecard_history"


def counts_as_of(applyfor: DataFrame, dates: Collection[date]) -> DataFrame:
    """Compute each opening's counts as of the start of each date, using only earlier events.

    Candidates never drop out of a count, so a single pass finds the first snapshot date on which each
    is counted. Running sums then produce the totals for any number of dates.
    """
    dates = sorted(set(dates))
    steps = funnel_step_conditions()
    entered_at = col("stage_in_time")
    next_stage_at = col("next_stage_time")
    transition_known_at = when(
        next_stage_at.isNotNull(), greatest(entered_at, next_stage_at)
    )
    first_date_aggs = {
        name: F.min(
            when(condition, entered_at if name == "total_uv" else transition_known_at)
        ).cast("date")
        for name, condition in steps.items()
    }
    applications = aggregate_by_application(
        applyfor.filter(all_not_null("opening_id", "stage_in_time")), first_date_aggs
    )

    def count_new_candidates(name: str) -> Column:
        return count(when(col("step") == name, col("candidate_id"))).alias(name)

    increments = (
        applications.unpivot(["opening_id", "candidate_id"], list(steps), "step", "day")
        .filter(col("day") < lit(dates[-1] if dates else None))
        .groupBy("opening_id", count_dates_up_to(col("day"), dates).alias("first"))
        .agg(*map(count_new_candidates, steps))
    )
    window = Window.partitionBy("opening_id").orderBy("first")
    run_length = lead("first", default=len(dates)).over(window) - col("first")
    totals = increments.select(
        "opening_id",
        F.slice(date_array(dates), col("first") + 1, run_length).alias("days"),
        *(F.sum(name).over(window).alias(name) for name in steps),
    )
    return totals.select(explode("days").alias("snapshot_date"), "opening_id", *steps)


def backfill_scorecard(
    warehouse: Database, applyfor: DataFrame, dates: Collection[date]
) -> None:
    """Write :func:`counts_as_of`, overwriting only the ``snapshot_date`` partitions for ``dates``."""
    counts = checkpoint(counts_as_of(applyfor, dates))
    warehouse.replace_partitions(HISTORY_TABLE, counts, "snapshot_date", dates)
