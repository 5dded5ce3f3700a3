"""Tests for reports and data quality checks against hand-computed results."""

from datetime import date, datetime

from hirehouse.quality.listings import find_expired_snapshots, find_size_drops
from hirehouse.quality.people import find_employment_overlaps, find_status_conflicts
from hirehouse.reports.openings import compute_offer_outcomes, compute_skill_totals
from hirehouse.streaming.inputs import STAGE_ROW_SCHEMA
from tests.support import assert_rows, create_df

EARLY = datetime(2023, 5, 10)
LATE = datetime(2023, 6, 2)


def history(spark, *entries):
    return create_df(
        spark,
        STAGE_ROW_SCHEMA,
        [(None, *entry, None, None, None, None)[:9] for entry in entries],
    )


def create_object_listing(spark, sizes):
    rows = [
        ("site", f"data/dwh/t/t_{day:%Y%m%d}.avro", size, EARLY)
        for day, size in sizes.items()
    ]
    return create_df(
        spark,
        "bucket_name string, object_name string, size_bytes long, updated_at timestamp_ntz",
        rows,
    )


def test_hire_at_offer_timestamp_counts_as_accepted(spark):
    offers = [(candidate, 7, "Offered", EARLY) for candidate in range(5)]
    outcomes = [
        (0, 7, "Hired", EARLY),
        (1, 7, "Hired", LATE),
        (2, 7, "Rejected", LATE),
        (3, 7, "On Hold", LATE),
    ]
    applyfor = history(
        spark, *offers, *outcomes, (9, 7, "Hired", LATE), (9, 8, "Offered", LATE)
    )
    assert_rows(
        compute_offer_outcomes(
            applyfor, create_df(spark, "opening_id long, department_id long", [(7, 1)])
        ),
        [
            (1, date(2023, 5, 1), 5, 2, 1, 0, 2, 2 / 3),
            (None, date(2023, 6, 1), 1, 0, 0, 0, 1, None),
        ],
    )


def test_finds_statuses_that_conflict_with_application_history(spark):
    statuses = [
        "hired",
        " Active",
        "new",
        "rejected",
        "on_hold",
        "withdrawn",
        "hired",
        "new",
        "other",
    ]
    applyfor = history(
        spark,
        *((candidate, 7, "Screen", EARLY) for candidate in (0, 1, 2, 3, 4, 5, 6, 8)),
        *(
            (1, 7, "Hired", LATE),
            (4, 7, "Rejected", LATE),
            (5, 7, "Rejected", EARLY),
            (6, 7, "Hired", EARLY),
        ),
    )
    expected = [
        (0, "hired", 1, 1, 0, "hire_not_in_history"),
        (1, "active", 1, 0, 1, "hire_not_in_status"),
        (2, "new", 1, 1, 0, "has_applied"),
        (3, "rejected", 1, 1, 0, "still_waiting"),
        (4, "on_hold", 1, 0, 0, "nothing_open"),
    ]
    candidates = create_df(
        spark, "candidate_id long, status string", enumerate(statuses)
    )
    assert_rows(find_status_conflicts(candidates, applyfor), expected)


def test_skill_totals_count_each_opening_once_per_skill(spark):
    openings = [
        (1, 2, ["sql", "sql", "go"]),
        (1, 3, ["sql"]),
        (2, 1, ["sql", None, "nan"]),
        (3, 0, ["c"]),
        (4, 5, []),
    ]
    jobs = create_df(
        spark, "opening_id long, num_positions long, skills array<string>", openings
    )
    applyfor = history(
        spark,
        (1, 1, "Offered", EARLY, "Hired"),
        (1, 1, "Hired", LATE),
        (2, 1, "Applied", EARLY),
    )
    totals = compute_skill_totals(jobs, applyfor).select(
        "skill", "openings", "seats", "applicants", "applicants_per_seat"
    )
    assert_rows(
        totals, [("sql", 2, 4, 2, 0.5), ("go", 1, 2, 2, 1.0), ("c", 1, 0, 0, None)]
    )


def test_employment_overlaps_exclude_duplicate_and_adjacent_periods(spark):
    periods = [
        ("a", 1, 10),
        ("a", 5, 20),
        ("a", 8, None),
        ("b", 1, 10),
        ("b", 10, 20),
        ("c", 1, 9),
        ("c", 1, 9),
    ]
    rows = [
        (code, date(2024, 1, start), end and date(2024, 1, end))
        for code, start, end in periods
    ]
    employees = create_df(
        spark, "employee_code string, onboard_date date, quit_date date", rows
    )
    assert_rows(
        find_employment_overlaps(employees, date(2024, 2, 1)),
        [("a", date(2024, 1, 5), date(2024, 1, 19), 15, 3)],
    )


def test_size_drop_is_measured_against_last_non_empty_file(spark):
    sizes = {
        date(2024, 1, day): size for day, size in enumerate([100, 50, 0, 24, 200], 1)
    }
    drops = find_size_drops(create_object_listing(spark, sizes)).select(
        "load_date", "previous_bytes"
    )
    assert_rows(drops, [(date(2024, 1, 3), 50), (date(2024, 1, 4), 50)])


def test_old_snapshots_expire_except_last_non_empty_per_month(spark):
    sizes = {date(2023, 11, 1): 5, date(2023, 11, 20): 5, date(2023, 11, 30): 0}
    sizes |= {date(2023, 12, day): 5 for day in (27, 28, 29)}
    expired = find_expired_snapshots(
        create_object_listing(spark, sizes), date(2024, 2, 1)
    ).select("load_date")
    assert_rows(
        expired, [(date(2023, 11, 1),), (date(2023, 11, 30),), (date(2023, 12, 27),)]
    )
