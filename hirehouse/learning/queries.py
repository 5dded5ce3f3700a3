"""Queries that train the models and score holdout data from a directory of Parquet extracts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hirehouse.conventions import DEFAULT_RUN_TIME
from hirehouse.learning import outcomes, recommendations, volumes
from hirehouse.periods import add_months
from hirehouse.sources.files import read_table, read_tables

# Hiring decisions take about two months, so skip the latest two months and score the two before them.
DECISION_MONTHS = 2
SCORED_APPLICATION_MONTHS = 2
SCORED_MOVE_MONTHS = 3
FORECAST_DAYS = 14


def hire_propensity(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the hire probability at application time and the actual outcome for recent applications."""
    end = add_months(run_time.date(), -DECISION_MONTHS)
    tables = read_tables(spark, data_dir, "applyfor", "candidates", "job_description")
    return outcomes.predict_hire_probability(
        *tables, add_months(end, -SCORED_APPLICATION_MONTHS), end
    )


def sla_breach_risk(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the predicted risk of breaching the five-day SLA and the actual outcome for recent stage entries."""
    start = add_months(run_time.date(), -SCORED_MOVE_MONTHS)
    return outcomes.predict_sla_breach_risk(
        *read_tables(spark, data_dir, "applyfor", "job_description"), start
    )


def stage_volume_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backtest daily entry forecasts for the main stages against actual counts for the last two weeks."""
    first_day = run_time.date() - timedelta(days=FORECAST_DAYS)
    return volumes.forecast_entries(
        read_table(spark, data_dir, "applyfor"), first_day, FORECAST_DAYS
    )


def opening_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five more openings for each active candidate, holding out their latest application."""
    return recommendations.recommend_with_holdout(
        read_table(spark, data_dir, "applyfor")
    )
