"""Checks on the stage history: next-stage mismatches, stage log drift and late-arriving rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from hirehouse.conventions import APPLICATION_KEY
from hirehouse.functions.columns import all_not_null
from hirehouse.functions.times import DAY, HOUR, SECOND, interval, units_between
from hirehouse.operators.encoding import clean_text, encode_for_staging
from hirehouse.operators.frames import lookup, union_all
from hirehouse.operators.hot_keys import salted_lookup_join
from hirehouse.operators.ordered import OrderedGroups
from hirehouse.plans.facts import STAGE_IN_COLUMNS, hourly_stage_log, stage_log

EVENT_TIME_KEY = (*APPLICATION_KEY, "stage_in_time")
STORED_NEXT_STAGE_KEY = (*APPLICATION_KEY, "next_stage_time", "next_stage_name")

DELAY_THRESHOLDS = {"over_hour": HOUR, "over_day": DAY, "over_five_days": 5 * DAY}


def find_next_stage_mismatches(applyfor: DataFrame) -> DataFrame:
    """Return rows whose stored next stage does not match the stage history. ``problem`` is the first failed check."""
    stage_rows = clean_text(
        applyfor.select(
            "apply_id", *STAGE_IN_COLUMNS, "next_stage_time", "next_stage_name"
        )
    )
    stage_rows = stage_rows.filter(all_not_null(*EVENT_TIME_KEY))
    event_times = OrderedGroups(
        stage_rows.select(*EVENT_TIME_KEY), APPLICATION_KEY, ["stage_in_time"]
    )
    next_event_times = event_times.distinct_with_next(
        {"stage_in_time": "following_time"}
    ).select(*EVENT_TIME_KEY, "following_time")
    recorded_entries = (
        stage_rows.select(*EVENT_TIME_KEY, "stage_in_name")
        .distinct()
        .toDF(*STORED_NEXT_STAGE_KEY)
        .withColumn("recorded", lit(True))
    )

    name_is_null = isnull("next_stage_name")
    time_is_null = isnull("next_stage_time")
    problem = (
        when(
            name_is_null & time_is_null, when(isnotnull("following_time"), "not_stored")
        )
        .when(name_is_null | time_is_null, "half_stored")
        .when(col("next_stage_time") < col("stage_in_time"), "backwards")
        .when(isnull("recorded"), "no_such_entry")
        .when(col("following_time") < col("next_stage_time"), "skips_entry")
    )
    # Validate each distinct transition once, then join only the few mismatches back to their rows.
    transition_keys = [*EVENT_TIME_KEY, "next_stage_time", "next_stage_name"]
    transitions = lookup(
        lookup(
            stage_rows.select(*transition_keys).distinct(),
            next_event_times,
            EVENT_TIME_KEY,
        ),
        recorded_entries,
        STORED_NEXT_STAGE_KEY,
    )
    mismatches = transitions.select(*transition_keys, problem.alias("problem")).filter(
        isnotnull("problem")
    )
    return salted_lookup_join(
        stage_rows, mismatches, transition_keys, "inner", match_nulls=True
    ).select("apply_id", *EVENT_TIME_KEY, "problem")


def compute_stage_log_drift(applyfor: DataFrame) -> DataFrame:
    """Compare the full-refresh and append stage logs per opening: on-time responses, timed responses and total days."""
    stage_rows = applyfor.select("apply_id", *STAGE_IN_COLUMNS)
    logs = {
        "refresh": stage_log(stage_rows, carried=()),
        "append": hourly_stage_log(encode_for_staging(stage_rows), carried=()),
    }
    combined_logs = union_all(
        log.withColumn("form", lit(mode)) for mode, log in logs.items()
    )

    def column_for_mode(mode: str, column: str) -> Column:
        return when(col("form") == mode, col(column))

    response_days = {
        mode: column_for_mode(mode, "time_to_respond_minutes") for mode in logs
    }
    return combined_logs.groupBy("opening_id").agg(
        count(column_for_mode("refresh", "form")).alias("row_count"),
        *(
            count_if(column_for_mode(mode, "check_sla_on_time")).alias(
                f"{mode}_on_time"
            )
            for mode in logs
        ),
        *(count(response_days[mode]).alias(f"{mode}_timed") for mode in logs),
        *(
            coalesce(F.sum(response_days[mode]), lit(0.0)).alias(f"{mode}_days")
            for mode in logs
        ),
    )


def count_late_arrivals(applyfor: DataFrame) -> DataFrame:
    """Count the rows recorded more than an hour, a day and five days late, per arrival date."""
    event_time = col("stage_in_time")
    arrival_time = col("recorded_at")
    delay = arrival_time - event_time
    return applyfor.groupBy(arrival_time.cast("date").alias("arrival_date")).agg(
        count("*").alias("row_count"),
        count_if(delay.isNull()).alias("unknown_rows"),
        *(
            count_if(delay > interval(threshold)).alias(name)
            for name, threshold in DELAY_THRESHOLDS.items()
        ),
        F.max(units_between(event_time, arrival_time, SECOND)).alias(
            "max_delay_seconds"
        ),
    )
