"""Sessionize events and count overlapping intervals.

Rows are pre-aggregated by key and time bucket, so window partition sizes are bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lag, lead

from hirehouse.functions.times import floor_time, interval


def sessionize(events: DataFrame, key: str, time_col: str, gap: timedelta) -> DataFrame:
    """Return one row per session with its start, end and count of ``events``.

    Consecutive events at most ``gap`` apart share a session. That holds for all events in a time bucket
    of length ``gap``, so only the buckets need sorting. Events with a null timestamp are dropped.
    """
    buckets = events.groupBy(key, floor_time(col(time_col), gap).alias("slot")).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("events"),
    )
    window = Window.partitionBy(key).orderBy("slot")
    return (
        buckets.filter(isnotnull("first"))
        .withColumn(
            "after_pause", col("first") - lag("last").over(window) > interval(gap)
        )
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )


def count_overlapping_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Split each key's intervals into disjoint segments, with the number of intervals covering each as ``level``.

    Intervals are date ranges from ``start`` (inclusive) to ``stop`` (exclusive).
    """
    endpoints = expr(
        "inline(array(struct(start AS day, 1 AS step), struct(stop AS day, -1 AS step)))"
    )
    window = Window.partitionBy(key).orderBy("day")
    return (
        intervals.filter("start < stop")
        .select(key, endpoints)
        .groupBy(key, "day")
        .agg(F.sum("step").alias("step"))
        .select(
            key,
            col("day").alias("start"),
            lead("day").over(window).alias("stop"),
            F.sum("step").over(window).alias("level"),
        )
        .filter("level > 0")
    )
