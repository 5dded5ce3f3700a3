"""Candidate reports: recruiting channel metrics, hiring cohorts and active candidate counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    posexplode,
    try_divide,
)

from hirehouse.conventions import HIRED, OFFERED
from hirehouse.functions.columns import all_not_null
from hirehouse.functions.times import month_start, parse_time
from hirehouse.operators.frames import union_with_labels, lookup
from hirehouse.operators.profiling import SKETCH_BITS
from hirehouse.plans.dimensions import normalized_channel


def compute_channel_metrics(candidates: DataFrame, applyfor: DataFrame) -> DataFrame:
    """Count the candidates who applied, received an offer and were hired, per recruiting channel."""
    candidate_channels = candidates.filter(isnotnull("candidate_id")).select(
        "candidate_id", normalized_channel().alias("channel")
    )
    next_stage = col("next_stage_name")
    outcomes = applyfor.groupBy("candidate_id").agg(
        lit(True).alias("applied"),
        bool_or(next_stage == OFFERED).alias("offered"),
        bool_or(next_stage == HIRED).alias("hired"),
    )
    return (
        lookup(candidate_channels.distinct(), outcomes, ["candidate_id"])
        .groupBy("channel")
        .agg(
            count("*").alias("candidates"),
            *(count_if(name).alias(name) for name in outcomes.columns[1:])
        )
        .withColumn("hire_rate", try_divide("hired", "applied"))
    )


def compute_hiring_cohorts(
    candidates: DataFrame, applyfor: DataFrame, weeks: int = 12
) -> DataFrame:
    """Compute cumulative hires by weeks since first application for each monthly cohort of new candidates."""
    first_apply_dates = (
        candidates.groupBy("candidate_id")
        .agg(F.min(parse_time(col("apply_date"))).cast("date").alias("start"))
        .dropna()
    )
    hire_dates = (
        applyfor.filter(col("next_stage_name") == HIRED)
        .groupBy("candidate_id")
        .agg(collect_set(col("next_stage_time").cast("date")).alias("hire_days"))
    )
    first_hire_date = array_min(F.filter("hire_days", lambda day: day >= col("start")))
    time_to_hire = first_apply_dates.join(hire_dates, "candidate_id", "left").select(
        month_start(col("start")).alias("cohort_month"),
        datediff(first_hire_date, "start").alias("days"),
    )
    cumulative_hires = array(
        *(count_if(col("days") < 7 * week) for week in range(1, weeks + 1))
    )
    return (
        time_to_hire.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"), cumulative_hires.alias("by_week"))
        .select(
            "cohort_month", "cohort_size", posexplode("by_week").alias("index", "hired")
        )
        .selectExpr(
            "cohort_month",
            "index + 1 AS week",
            "cohort_size",
            "hired",
            "hired / cohort_size AS hire_rate",
        )
    )


def build_daily_activity_sketches(applyfor: DataFrame) -> DataFrame:
    """Build one bounded-size HyperLogLog ``sketch`` per ``day`` of the candidates who entered a stage that day."""
    return (
        applyfor.filter(all_not_null("candidate_id", "stage_in_time"))
        .groupBy(col("stage_in_time").cast("date").alias("day"))
        .agg(hll_sketch_agg("candidate_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_active_candidates(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct candidates per day, per month and overall from daily sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("candidates")
    day = col("day")
    estimates_by_grain = {
        "day": sketches.groupBy(day.alias("period_start")).agg(estimate),
        "month": sketches.groupBy(month_start(day).alias("period_start")).agg(estimate),
        "all": sketches.agg(estimate),
    }
    return union_with_labels(estimates_by_grain, "grain")
