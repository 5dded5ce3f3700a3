"""Tests for model accuracy on holdout data and for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import to_date

from hirehouse.catalogue import load_shared_sql
from hirehouse.learning import outcomes, queries, recommendations, volumes
from hirehouse.learning.logistic import fit_probability_model
from hirehouse.sources.files import read_table, read_tables
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    run_sql,
    get_sample_data_dir,
)

APPLICATIONS_SQL = f"""
    SELECT
        candidate_id, opening_id, min(stage_in_time) AS began, bool_or(stage_in_name = 'Hired') AS hired,
        count(*) OVER (PARTITION BY candidate_id) >= 3
            AND row_number() OVER (PARTITION BY candidate_id ORDER BY began DESC, opening_id DESC) = 1 AS hidden
    FROM ({load_shared_sql("entries")})
    GROUP BY candidate_id, opening_id
"""


def assert_accurate(predictions, min_auc, max_bias):
    """Check AUC and bias. The last two columns must be the label and its predicted probability."""
    labels, probabilities = (
        pd.Series(values)
        for values in zip(*(row[-2:] for row in collect_rows(predictions)), strict=True)
    )
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert probabilities.between(0, 1).all()
    assert auc >= min_auc and abs(probabilities.mean() - labels.mean()) <= max_bias


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_hire_propensity_is_accurate_on_holdout_period(spark, size):
    scores = queries.hire_propensity(spark, get_sample_data_dir(size))
    sql = f"""
        SELECT candidate_id, opening_id, hired
        FROM ({APPLICATIONS_SQL}) WHERE began >= '2023-10-01' AND began < '2023-12-01'
    """
    assert_rows(scores.drop("score"), run_sql(get_sample_data_dir(size), sql)[1])
    assert_accurate(scores, min_auc=0.68, max_bias=0.05)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_sla_breach_risk_is_accurate_on_holdout_period(spark, size):
    risks = queries.sla_breach_risk(spark, get_sample_data_dir(size))
    sql = f"""
        SELECT candidate_id, opening_id, stage_in_time, stage_in_name, days > 5
        FROM ({load_shared_sql("moves")}) WHERE stage_in_time >= '2023-11-01'
    """
    assert_rows(risks.drop("risk"), run_sql(get_sample_data_dir(size), sql)[1])
    assert_accurate(risks, min_auc=0.72, max_bias=0.07)


def test_hire_scores_have_no_label_leakage(spark, awkward_dir):
    applyfor, *feature_tables = read_tables(
        spark, awkward_dir, "applyfor", "candidates", "job_description"
    )
    period = date(2023, 10, 1), date(2023, 12, 1)
    scores = outcomes.predict_hire_probability(applyfor, *feature_tables, *period)
    all_hired = scores.selectExpr(
        "candidate_id",
        "opening_id",
        "'Hired' AS stage_in_name",
        "TIMESTAMP_NTZ '2024-01-05' AS stage_in_time",
    )
    rescored = outcomes.predict_hire_probability(
        applyfor.unionByName(all_hired, allowMissingColumns=True),
        *feature_tables,
        *period,
    )
    before, after = (
        {row[:2]: row[3] for row in collect_rows(df)} for df in (scores, rescored)
    )
    assert before and after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([False, False], 0.25)])
def test_predicts_smoothed_base_rate_when_a_class_is_missing(spark, labels, expected):
    train_df = create_df(
        spark, "kind string, late boolean", [("a", label) for label in labels]
    )
    model = fit_probability_model(train_df, ["kind"], "late")
    assert_rows(
        model.predict(create_df(spark, "kind string", [(None,)]), "risk"),
        [(None, expected)],
    )


def test_forecast_beats_trailing_mean_and_ignores_future_data(spark):
    data_dir = get_sample_data_dir("sf0.1")
    first_day = date(2024, 1, 18)
    sql = f"SELECT stage_in_name, stage_in_time::DATE, count(*) FROM ({load_shared_sql('entries')}) GROUP BY ALL"
    counts = {row[:2]: row[2] for row in run_sql(data_dir, sql)[1]}
    result = queries.stage_volume_forecast(spark, data_dir)
    forecasts = collect_rows(result)
    error = 0
    baseline_error = 0
    for stage, day, actual, forecast in forecasts:
        assert actual == counts.get((stage, day), 0) and forecast >= 0
        trailing_total = sum(
            counts.get((stage, first_day - timedelta(days=lag)), 0)
            for lag in range(1, 29)
        )
        error = error + abs(actual - forecast)
        baseline_error = baseline_error + abs(actual - trailing_total / 28)
    assert len(forecasts) == 70 and error <= 0.85 * baseline_error

    train_df = read_table(spark, data_dir, "applyfor").where(
        to_date("stage_in_time") < first_day
    )
    assert_rows(
        volumes.forecast_entries(train_df, first_day, 14).drop("actual"),
        result.drop("actual"),
    )


def validate_and_get_hit_rate(spark, data_dir):
    applications = run_sql(
        data_dir, f"SELECT candidate_id, opening_id, hidden FROM ({APPLICATIONS_SQL})"
    )[1]
    holdout_pairs = {
        (candidate, opening)
        for candidate, opening, is_holdout in applications
        if is_holdout
    }
    train_pairs = {row[:2] for row in applications} - holdout_pairs
    recommendation_rows = collect_rows(queries.opening_recommendations(spark, data_dir))
    recommended_pairs = {
        (candidate, opening) for candidate, _, opening in recommendation_rows
    }
    expected_ranks = [
        (candidate, rank) for candidate, _ in holdout_pairs for rank in range(1, 6)
    ]
    assert sorted(row[:2] for row in recommendation_rows) == sorted(expected_ranks)
    assert (
        len(recommended_pairs) == len(recommendation_rows)
        and not recommended_pairs & train_pairs
    )
    assert {opening for _, opening in recommended_pairs} <= {
        opening for _, opening in train_pairs
    }
    return len(holdout_pairs & recommended_pairs) / len(holdout_pairs)


def test_recommendations_meet_minimum_holdout_hit_rate(spark):
    assert validate_and_get_hit_rate(spark, get_sample_data_dir("sf0.1")) >= 0.2


def test_recommendations_are_complete_and_ignore_holdout_applications(harsh):
    histories = {1: list(range(40)), 2: [0, 41, 99], 3: [42], 4: [None, 0, 1]}
    rows = [
        (candidate, opening, datetime(2024, 1, 1, 0, minute), "Applied")
        for candidate, history in histories.items()
        for minute, opening in enumerate(history)
    ]
    schema = "candidate_id long, opening_id long, stage_in_time timestamp_ntz, stage_in_name string"
    applyfor = create_df(harsh, schema, rows * 2)
    expected = [(1, 1, 41), (1, 2, 42), *((2, rank, rank) for rank in range(1, 6))]
    assert_rows(recommendations.recommend_with_holdout(applyfor), expected)


def test_recommendations_match_brute_force_scoring(harsh, awkward_dir):
    sql = f"SELECT candidate_id, opening_id, began::DATE - DATE '1970-01-01', hidden FROM ({APPLICATIONS_SQL})"
    histories = defaultdict(dict)
    days_by_opening = defaultdict(list)
    edge_weights = defaultdict(Counter)
    holdout_candidates = set()
    for candidate, opening, day, is_holdout in run_sql(
        awkward_dir, f"{sql} ORDER BY began, opening_id"
    )[1]:
        if is_holdout:
            holdout_candidates.add(candidate)
        else:
            histories[candidate][opening] = day
            days_by_opening[opening].append(day)
    for src, dst in (
        pair for history in histories.values() for pair in pairwise(history)
    ):
        edge_weights[src][dst] += 1
        edge_weights[dst][src] += 1

    def compute_sort_key(history, opening):
        reference_day = (max(history.values()) // 14 + 0.5) * 14
        application_days = days_by_opening[opening]
        with np.errstate(over="ignore"):
            open_probability = 1 / (
                1
                + np.exp(
                    1.7
                    * (reference_day - np.mean(application_days))
                    / (np.std(application_days) + 5)
                )
            )
        affinity = max(
            edge_weights[applied][opening] / edge_weights[applied].total()
            for applied in history
        )
        return (
            -np.float32(
                affinity
                * open_probability
                * np.exp(min(reference_day - min(application_days), 0) / 60)
            ),
            -len(application_days),
            opening,
        )

    expected = []
    for candidate in holdout_candidates:
        ranked = sorted(
            compute_sort_key(histories[candidate], opening)
            for opening in days_by_opening.keys() - histories[candidate]
        )
        expected += [
            (candidate, rank, row[-1]) for rank, row in enumerate(ranked[:5], 1)
        ]
    assert_rows(queries.opening_recommendations(harsh, awkward_dir), expected)
