"""Predict hires and SLA breaches from features available at the start of an application or stage.

Both models train on data before a cutoff and score data after it. They return the actual
outcome with each prediction so that accuracy can be monitored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    floor,
    hour,
    isnan,
    least,
    lit,
    regexp_replace,
    rint,
    struct,
    weekday,
    when,
)

from hirehouse.conventions import APPLICATION_KEY, HIRED
from hirehouse.functions.text import lower_ascii
from hirehouse.functions.times import time_literal
from hirehouse.learning.logistic import fit_probability_model
from hirehouse.operators.frames import lookup
from hirehouse.plans.applications import (
    ENTRY_KEY,
    ENTRY_ORDER,
    filter_complete_entries,
    build_stage_transitions,
    aggregate_by_application,
    with_department,
)
from hirehouse.plans.dimensions import normalized_channel
from hirehouse.session import checkpoint

# Experience is centered on a typical value so that missing values are treated as typical.
TYPICAL_EXPERIENCE = 5.0
MAX_EXPERIENCE = 25.0

HOURS_PER_SHIFT = 4


def _normalize_stage_name(name: Column) -> Column:
    """Lowercase a stage name and remove whitespace to handle inconsistent manual entry."""
    return lower_ascii(regexp_replace(name, r"[\s\p{Z}]+", ""))


def predict_hire_probability(
    applyfor: DataFrame, candidates: DataFrame, jobs: DataFrame, start: date, end: date
) -> DataFrame:
    """Predict hire probability for applications started in ``[start, end)``, training on earlier applications."""
    years = col("years_experience")
    candidate_features = candidates.groupBy("candidate_id").agg(
        F.max(normalized_channel()).alias("channel"),
        F.max(
            when(~isnan(years) & (years >= 0), rint(least(years, lit(MAX_EXPERIENCE))))
        ).alias("years"),
    )
    aggregations = {
        "first": F.min(struct(*ENTRY_ORDER)),
        "hired": bool_or(col("stage_in_name") == HIRED),
    }
    started_at = col("first.stage_in_time")
    applications = aggregate_by_application(
        filter_complete_entries(applyfor), aggregations
    ).filter(started_at < time_literal(end))
    features = {
        "channel": col("channel"),
        "experience": col("years") / TYPICAL_EXPERIENCE - 1,
        "first_stage": _normalize_stage_name(col("first.stage_in_name")),
        "department": col("department_id").cast("string"),
    }
    examples = checkpoint(
        with_department(
            lookup(applications, candidate_features, ["candidate_id"]), jobs
        )
        .withColumns(features)
        .select(
            *APPLICATION_KEY,
            "hired",
            *features,
            (started_at < time_literal(start)).alias("past")
        )
    )
    model = fit_probability_model(examples.filter("past"), list(features), "hired")
    return model.predict(examples.filter("NOT past"), "score").select(
        *APPLICATION_KEY, "hired", "score"
    )


def predict_sla_breach_risk(
    applyfor: DataFrame, jobs: DataFrame, start: date
) -> DataFrame:
    """Predict SLA breach risk for transitions started on or after ``start``, training on those completed before it."""
    entered_at = col("stage_in_time")
    cutoff = time_literal(start)
    features = {
        "stage": _normalize_stage_name(col("stage_in_name")),
        "department": col("department_id").cast("string"),
        "weekday": weekday(entered_at.cast("date")).cast("string"),
        "shift": floor(hour(entered_at) / HOURS_PER_SHIFT).cast("string"),
    }
    examples = checkpoint(
        with_department(build_stage_transitions(applyfor), jobs).select(
            *ENTRY_KEY,
            "department_id",
            (~col("on_time")).alias("late"),
            (col("stage_out_time") < cutoff).alias("past")
        )
    ).withColumns(features)
    model = fit_probability_model(examples.filter("past"), list(features), "late")
    return model.predict(examples.filter(entered_at >= cutoff), "risk").select(
        *ENTRY_KEY, "late", "risk"
    )
