"""Warehouse usage reports built from the query log. Duplicate log rows are counted once."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, regexp_replace, trim

from hirehouse.functions.text import has_value, lower_ascii
from hirehouse.functions.times import parse_time
from hirehouse.operators.intervals import sessionize

SESSION_GAP = timedelta(minutes=30)


def sessionize_query_log(
    query_log: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Group each user's queries into sessions, split by inactivity longer than ``gap``."""
    deduplicated = query_log.filter(isnotnull("user_id")).distinct()
    events = deduplicated.select("user_id", parse_time(col("query_time")).alias("time"))
    return sessionize(events, "user_id", "time", gap).withColumnRenamed(
        "events", "queries"
    )


def normalize_statement(statement: Column) -> Column:
    """Lowercase a statement, collapse whitespace and replace each literal or list of literals with ``?``."""
    without_literals = regexp_replace(lower_ascii(statement), "'[^']*'|[0-9]+", "?")
    normalized = trim(regexp_replace(without_literals, r"[ \t\r\n]+", " "))
    return regexp_replace(normalized, r"(?<=\?), ?\?", "")


def count_statement_patterns(query_log: DataFrame) -> DataFrame:
    """Count executions and distinct users for each pattern produced by :func:`normalize_statement`."""
    return (
        query_log.filter(has_value(col("query_text")))
        .distinct()
        .groupBy(normalize_statement(col("query_text")).alias("shape"), "user_id")
        .count()
        .groupBy("shape")
        .agg(F.sum("count").alias("runs"), count("user_id").alias("users"))
    )
