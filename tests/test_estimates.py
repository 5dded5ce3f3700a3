"""Tests for sketch-based estimates and sampling against exact results."""

import math
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import to_date

from hirehouse.catalogue import load_shared_sql
from hirehouse.reports import openings, queries
from hirehouse.sources.files import read_table
from tests.support import assert_rows, collect_rows, run_sql, get_sample_data_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return get_sample_data_dir("sf0.1") if request.param == "sample" else awkward_dir


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_active_candidates_within_tolerance(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """
        SELECT grain, period_start, count(DISTINCT candidate_id)
        FROM (
            SELECT
                candidate_id, unnest(['day', 'month', 'all']) AS grain,
                unnest([stage_in_time::DATE, date_trunc('month', stage_in_time)::DATE, NULL]) AS period_start
            FROM applyfor WHERE candidate_id IS NOT NULL AND stage_in_time IS NOT NULL
        )
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_active_candidates(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    assert all(
        is_close_count(estimates[grain, start], count) for grain, start, count in exact
    )


def test_approx_response_quantiles_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT stage_in_name, date_trunc('month', stage_in_time)::DATE, list(days ORDER BY days)
        FROM ({load_shared_sql("moves")}) GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in run_sql(data_dir, sql)[1]}
    estimates = collect_rows(queries.approx_response_quantiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for stage, month, count, *quantiles in estimates:
        durations = exact[stage, month]
        assert count == len(durations) and quantiles == sorted(quantiles)
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((level - 0.005) * count), 1)
            max_rank = min(math.ceil((level + 0.005) * count) + 1, count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_busiest_openings_when_cardinality_exceeds_sketch_capacity(spark):
    applyfor = spark.range(400_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN bigint(exp(id % 1009 / 150)) ELSE nullif(id, 2) END AS opening_id",
        "IF(id % 101 = 0, NULL, make_timestamp_ntz(2024, int(1 + id % 2), 1, 0, 0, 0)) AS stage_in_time",
    )
    counts = (
        applyfor.dropna()
        .groupBy(to_date("stage_in_time").alias("month"), "opening_id")
        .count()
    )
    totals = dict(collect_rows(counts.groupBy("month").sum("count")))
    exact = {row[:2]: row[2] for row in collect_rows(counts.filter("count > 1"))}
    estimates = collect_rows(openings.estimate_busiest_openings(applyfor))
    assert {key for key, count in exact.items() if count >= 0.005 * totals[key[0]]} <= {
        row[:2] for row in estimates
    }
    for month, opening, estimate, month_total in estimates:
        assert (
            month_total == totals[month]
            and exact[month, opening] >= 0.0025 * month_total
        )
        assert abs(estimate - exact[month, opening]) <= 0.0025 * month_total


def test_audit_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    applyfor = read_table(spark, data_dir, "applyfor")
    applicants = defaultdict(list)
    sampled_applicants = defaultdict(set)
    for opening, candidate in sorted(
        collect_rows(applyfor.select("opening_id", "candidate_id").dropna().distinct())
    ):
        applicants[opening].append(candidate)
    sample = collect_rows(queries.application_audit_sample(spark, data_dir))
    relative_ranks = []
    for opening, candidate, count, weight in sample:
        sampled_applicants[opening].add(candidate)
        assert count == len(applicants[opening]) and weight == count / min(count, 5)
        relative_ranks.append((applicants[opening].index(candidate) + 0.5) / count)
    assert all(
        len(sampled_applicants[opening]) == min(len(ids), 5)
        for opening, ids in applicants.items()
    )
    assert abs(mean(relative_ranks) - 0.5) < 1 / math.sqrt(len(sample))
    assert_rows(
        openings.sample_applications(applyfor.union(applyfor).repartition(5)), sample
    )
    assert set(collect_rows(openings.sample_applications(applyfor, seed=1))) != set(
        sample
    )
