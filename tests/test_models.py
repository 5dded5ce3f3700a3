"""Tests for the warehouse models: hand-computed results and query plans."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirehouse.errors import SchemaMismatchError
from hirehouse.plans import dimensions, facts
from hirehouse.sources.files import read_table
from tests.support import (
    assert_rows,
    executed_plan,
    create_df,
    collect_rows,
    get_sample_data_dir,
)


def january_timestamp(day, hour=0, micros=0):
    return datetime(2024, 1, day, hour, 0, 0, micros)


HISTORY = [
    (1, 1, 100, "Applied", january_timestamp(1), "Offered", january_timestamp(6)),
    (
        2,
        1,
        100,
        "Offered",
        january_timestamp(6),
        "Hired",
        january_timestamp(11, micros=500000),
    ),
    (3, 1, 100, "Hired", january_timestamp(11, micros=500000), None, None),
    (
        4,
        2,
        100,
        "Applied",
        january_timestamp(1, 18),
        "Offered",
        january_timestamp(2, 6),
    ),
    (5, 2, 100, "Offered", january_timestamp(2, 6), "Offered", january_timestamp(3, 6)),
    (6, 2, 100, None, january_timestamp(3, 6), None, None),
    (7, 3, 200, "Applied", None, "hired", january_timestamp(5)),
    (8, 3, 200, "Interview", january_timestamp(5), "Rejected", january_timestamp(4)),
    (
        9,
        4,
        100,
        "Screen",
        january_timestamp(1),
        "Interview",
        january_timestamp(6, micros=500000),
    ),
    (10, 4, 100, "Applied", january_timestamp(1), None, january_timestamp(2)),
    (11, None, 200, "Applied", january_timestamp(1), "Hired", january_timestamp(2)),
    (12, 5, None, "Applied", january_timestamp(1), "Hired", january_timestamp(2)),
]


def history(spark, rows):
    schema = (
        "apply_id long, candidate_id long, opening_id long, stage_in_name string, stage_in_time timestamp_ntz, "
        "next_stage_name string, next_stage_time timestamp_ntz, note string"
    )
    return create_df(spark, schema, [(*row, None) for row in rows])


@pytest.fixture(scope="module")
def applyfor(spark):
    return history(spark, HISTORY)


def assert_log_outcomes(log_df, expected_by_id):
    outcomes_df = log_df.select(
        "apply_id", "stage_out_name", "time_to_respond_minutes", "check_sla_on_time"
    )
    assert_rows(
        outcomes_df,
        [(row[0], *expected_by_id.get(row[0], (None, None, False))) for row in HISTORY],
    )


def test_stage_log(applyfor):
    expected_by_id = {
        1: ("Offered", 5.0, True),
        2: ("Hired", 5 + 0.5 / 86400, False),
        4: ("Offered", 0.5, True),
        5: (None, None, True),
        8: ("Applied", None, False),
        9: ("Applied", 0.0, True),
    }
    assert_log_outcomes(facts.stage_log(applyfor, carried=["apply_id"]), expected_by_id)


def test_hourly_stage_log_truncates_durations_and_sorts_null_timestamps_first(applyfor):
    expected_by_id = {
        1: ("Offered", 5.0, True),
        2: ("Hired", 5.0, True),
        4: ("Offered", 0.0, True),
        5: (None, None, True),
        7: ("Interview", None, False),
        9: ("Applied", 0.0, True),
    }
    assert_log_outcomes(
        facts.hourly_stage_log(applyfor, carried=["apply_id"]), expected_by_id
    )


def test_stage_log_breaks_ties_by_name_without_apply_id(applyfor):
    log_df = facts.stage_log(applyfor.drop("apply_id")).filter("candidate_id = 4")
    assert_rows(
        log_df.select("stage_in_name", "stage_out_name"),
        [("Applied", "Screen"), ("Screen", None)],
    )


def test_scorecard(spark, applyfor):
    null_counts = (None, None, None, None)
    expected = [
        ("E1", 100, 10, 2, 3, 1, 2, 2),
        ("E2", 100, 10, 2, 3, 1, 2, 2),
        ("E1", 200, -1, 1, 1, 0, 0, 1),
        ("E3", 300, 7, 1, *null_counts),
        ("E3", 300, 7, 4, *null_counts),
        ("E4", 999, None, None, *null_counts),
        ("E5", None, None, None, *null_counts),
    ]
    assignments_df = create_df(
        spark, "employee_code string, opening_id long", {row[:2] for row in expected}
    )
    jobs_df = create_df(
        spark,
        "opening_id long, status int, num_positions long",
        [
            (100, 10, 2),
            (200, -1, 1),
            (300, 7, 1),
            (300, 7, 4),
            (400, 3, 5),
            (None, 10, 1),
        ],
    )
    run_time = datetime(2024, 3, 5, 23, 30)
    audit_columns = ("snapshot_date", "created_dt", "updated_dt")
    scorecard_df = facts.scorecard(assignments_df, applyfor, jobs_df, run_time)
    assert_rows(scorecard_df.drop(*audit_columns), expected)
    assert_rows(
        scorecard_df.select(*audit_columns).distinct(),
        [(date(2024, 3, 5), run_time, run_time)],
    )


IDS = st.sampled_from([None, 1, 2])
NAMES = st.sampled_from([None, "", "Offered", "Hired"])
TIMES = st.sampled_from(
    [None, january_timestamp(1), january_timestamp(6), january_timestamp(6, micros=1)]
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(IDS, IDS, IDS, NAMES, TIMES, NAMES, TIMES), max_size=40))
def test_facts_ignore_row_order_and_counts_ignore_duplicates(spark, rows):
    log_rows = collect_rows(facts.stage_log(history(spark, rows)))
    counts = collect_rows(facts.opening_counts(history(spark, rows)))
    assert len(log_rows) == len(rows)
    assert all(
        max(stage_counts) <= applicant_count
        for _, applicant_count, *stage_counts in counts
    )
    assert_rows(facts.stage_log(history(spark, rows[::-1])), log_rows)
    assert_rows(facts.opening_counts(history(spark, rows[::-1] * 2)), counts)


@pytest.mark.parametrize(
    "model, table, column",
    [
        (dimensions.job_dimension, "job_description", "num_positions"),
        (dimensions.employee_dimension, "employee", "quit_date"),
        (dimensions.candidate_dimension, "candidates", "reason"),
        (dimensions.parsed_query_log, "query_log", "query_time"),
        (facts.stage_log, "applyfor", "note"),
        (facts.opening_counts, "applyfor", "next_stage_time"),
    ],
)
def test_schema_error_reports_missing_column(spark, empty_dir, model, table, column):
    with pytest.raises(
        SchemaMismatchError, match=f"{table} lacks the columns {column}"
    ):
        model(read_table(spark, empty_dir, table).drop(column))


def test_opening_counts_prunes_columns_and_avoids_expand(spark):
    plan = executed_plan(
        facts.opening_counts(
            read_table(spark, get_sample_data_dir("sf0.001"), "applyfor")
        )
    )
    assert plan.count("Exchange ") == 2
    assert "Expand" not in plan and "note" not in plan
