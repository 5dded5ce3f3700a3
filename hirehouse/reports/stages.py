"""Application stage reports: durations, SLA compliance, backlog and transitions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    product,
    try_divide,
    unix_date,
)

from hirehouse.conventions import CLOSING_STAGES, HIRED, WAITING_STAGES
from hirehouse.functions.text import null_if_sentinel
from hirehouse.functions.times import (
    DAY,
    month_start,
    time_literal,
    whole_units_between,
)
from hirehouse.operators.frames import union_all
from hirehouse.operators.ranking import GROUP_SIZE_COLUMN, compute_exact_quantiles
from hirehouse.operators.walks import compute_hitting_probabilities
from hirehouse.plans.applications import (
    build_stage_entries,
    build_stage_transitions,
    build_stage_date_spine,
    with_department,
)
from hirehouse.plans.facts import stage_log

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def compute_monthly_sla(applyfor: DataFrame) -> DataFrame:
    """Summarize stage log rows, completed transitions and SLA compliance by month and stage."""
    transition_count = count_if(
        isnotnull("stage_in_time") & isnotnull("stage_out_time")
    )
    on_time_count = count_if("check_sla_on_time")
    month = month_start(col("stage_in_time")).alias("month")
    stage = null_if_sentinel(col("stage_in_name")).alias("stage_in_name")
    log = stage_log(applyfor, carried=())
    return log.groupBy(month, stage).agg(
        count("*").alias("row_count"),
        transition_count.alias("moved_on"),
        on_time_count.alias("on_time"),
        try_divide(on_time_count, transition_count).alias("on_time_rate"),
        avg("time_to_respond_minutes").alias("avg_days"),
    )


def compute_rolling_sla(
    applyfor: DataFrame, jobs: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute the on-time rate over the trailing ``window_days`` for each department and day with a transition."""
    by_opening = (
        build_stage_transitions(applyfor)
        .groupBy("opening_id", col("stage_out_time").cast("date").alias("day"))
        .agg(count("*").alias("moves"), count_if("on_time").alias("on_time"))
    )
    daily = (
        with_department(by_opening, jobs)
        .groupBy("department_id", "day")
        .agg(F.sum("moves").alias("moves"), F.sum("on_time").alias("on_time"))
    )
    rolling_window = (
        Window.partitionBy("department_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    transition_count = F.sum("moves").over(rolling_window)
    on_time_count = F.sum("on_time").over(rolling_window)
    return daily.select(
        "department_id",
        "day",
        "moves",
        transition_count.alias(f"moves_{window_days}d"),
        on_time_count.alias(f"on_time_{window_days}d"),
        (on_time_count / transition_count).alias(f"rate_{window_days}d"),
    )


def summarize_transitions(applyfor: DataFrame) -> DataFrame:
    """Compute each stage pair's transition count, share of source stage exits and exact duration quantiles."""
    durations = build_stage_transitions(applyfor).selectExpr(
        "stage_in_name AS from_stage", "stage_out_name AS to_stage", "days"
    )
    stats = compute_exact_quantiles(
        durations,
        ["from_stage", "to_stage"],
        "days",
        {"median_days": 0.5, "p90_days": 0.9},
    )
    share = col(GROUP_SIZE_COLUMN) / F.sum(GROUP_SIZE_COLUMN).over(
        Window.partitionBy("from_stage")
    )
    return stats.select(
        "from_stage",
        "to_stage",
        col(GROUP_SIZE_COLUMN).alias("moves"),
        share.alias("share"),
        "median_days",
        "p90_days",
    )


def estimate_response_quantiles(applyfor: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 days until the next stage entry, by stage and month."""
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = percentile_approx("days", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        build_stage_transitions(applyfor)
        .groupBy(
            col("stage_in_name").alias("stage"),
            month_start(col("stage_in_time")).alias("month"),
        )
        .agg(
            count("*").alias("moves"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def compute_daily_backlog(
    applyfor: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the entry count and end-of-day backlog for every day and waiting stage.

    Each entry emits +1 for its stage and the next entry emits -1 for it, so the backlog is a running sum
    and applications need not be exploded by day. Events before ``start_date`` are attributed to that date.
    """
    delta_expr = expr(
        "inline(array(struct(date(stage_in_time) AS day, 1 AS step), struct(date(stage_out_time) AS day, -1 AS step)))"
    )
    deltas = (
        build_stage_entries(applyfor)
        .filter(col("stage_in_name").isin(*WAITING_STAGES))
        .select(col("stage_in_name").alias("stage"), delta_expr)
        .filter(col("day") <= end_date)
    )
    date_spine = build_stage_date_spine(
        applyfor.sparkSession, WAITING_STAGES, start_date, end_date
    ).withColumn("step", lit(0))
    entry_count = count_if((col("step") == 1) & (col("day") >= start_date))
    daily = (
        union_all([deltas, date_spine])
        .groupBy(greatest("day", lit(start_date)).alias("day"), "stage")
        .agg(entry_count.alias("entered"), F.sum("step").alias("step"))
    )
    backlog = F.sum("step").over(Window.partitionBy("stage").orderBy("day"))
    return daily.select("day", "stage", "entered", backlog.alias("waiting"))


def estimate_wait_survival(applyfor: DataFrame, run_time: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share still waiting in each stage, by days elapsed.

    Waits still ongoing at ``run_time`` are right-censored: they count as at risk for their observed duration.
    """
    now = time_literal(run_time)
    wait_days = whole_units_between(
        col("stage_in_time"), coalesce("stage_out_time", now), DAY
    )
    wait_counts = (
        build_stage_entries(applyfor.filter(col("stage_in_time") < now))
        .filter(col("stage_in_name").isin(*WAITING_STAGES))
        .groupBy(
            col("stage_in_name").alias("stage"),
            wait_days.cast("int").alias("wait_days"),
        )
        .agg(count("*").alias("waits"), count("stage_out_time").alias("ended"))
    )
    stage_window = Window.partitionBy("stage")
    survival_probability = product(1 - col("ended") / col("at_risk")).over(
        stage_window.orderBy("wait_days")
    )
    return (
        wait_counts.withColumn(
            "at_risk", F.sum("waits").over(stage_window.orderBy(desc("wait_days")))
        )
        .filter("ended > 0")
        .select(
            "stage",
            "wait_days",
            "at_risk",
            "ended",
            survival_probability.alias("still_waiting"),
        )
    )


def compute_hire_probabilities(
    applyfor: DataFrame, jobs: DataFrame, max_transitions: int = 20
) -> DataFrame:
    """Compute the hire probability by department and stage from observed transition frequencies."""
    transition_counts = (
        build_stage_transitions(applyfor)
        .filter(~col("stage_in_name").isin(*CLOSING_STAGES))
        .groupBy(
            "opening_id",
            col("stage_in_name").alias("state"),
            col("stage_out_name").alias("next_state"),
        )
        .count()
    )
    by_department = (
        with_department(transition_counts, jobs)
        .groupBy("department_id", "state", "next_state")
        .agg(F.sum("count").alias("moves"))
    )
    probabilities = compute_hitting_probabilities(
        by_department, ["department_id"], HIRED, max_transitions
    )
    return probabilities.withColumnsRenamed({"state": "stage", "chance": "hire_chance"})
