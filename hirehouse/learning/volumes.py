"""Forecast the daily number of entries into each stage."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    floor,
    lit,
    weekday,
    when,
)

from hirehouse.conventions import MAIN_STAGES
from hirehouse.operators.frames import union_all
from hirehouse.plans.applications import filter_complete_entries, build_stage_date_spine

# Exponential decay factors per week. The level tracks recent weeks closely, while day-of-week
# seasonality is more stable and is estimated from a longer history.
LEVEL_DECAY = 0.6
PATTERN_DECAY = 0.95

# Pseudocount added to every weekday to smooth the seasonality when data is sparse.
PATTERN_PRIOR = 10.0


def forecast_entries(
    applyfor: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` entry counts per main stage and day, starting at ``first_day``.

    The forecast is the smoothed weekly volume times the weekday's share, using only data before ``first_day``.
    """
    entries = (
        filter_complete_entries(applyfor)
        .filter(col("stage_in_name").isin(*MAIN_STAGES))
        .distinct()
        .selectExpr(
            "stage_in_name AS stage", "date(stage_in_time) AS day", "1 AS entered"
        )
    )
    last_day = first_day + timedelta(days=horizon_days - 1)
    days_ago = datediff(lit(first_day), "day")
    series = (
        union_all(
            [
                entries,
                build_stage_date_spine(
                    applyfor.sparkSession, MAIN_STAGES, first_day, last_day
                ),
            ]
        )
        .groupBy("stage", "day")
        .agg(count("entered").alias("actual"))
        .withColumn("weeks_ago", when(days_ago > 0, floor((days_ago - 1) / 7)))
    )
    by_stage = Window.partitionBy("stage")
    by_weekday = Window.partitionBy("stage", weekday("day"))

    def decayed_sum(decay: float, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(col("actual") * F.pow(decay, "weeks_ago")).over(window), lit(0.0)
        )

    history_weeks = coalesce(F.max("weeks_ago").over(by_stage), lit(0)) + 1
    weekly_level = (
        decayed_sum(LEVEL_DECAY, by_stage)
        * (1 - LEVEL_DECAY)
        / (1 - F.pow(LEVEL_DECAY, history_weeks))
    )
    share = (decayed_sum(PATTERN_DECAY, by_weekday) + PATTERN_PRIOR) / (
        decayed_sum(PATTERN_DECAY, by_stage) + 7 * PATTERN_PRIOR
    )
    forecasts = series.select(
        "stage", "day", "actual", (weekly_level * share).alias("forecast")
    )
    return forecasts.filter(col("day").between(first_day, last_day))
