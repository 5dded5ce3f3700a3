"""Tests for the streaming jobs: late data, duplicates, restarts and batch replays."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from hirehouse.session import session_settings
from hirehouse.sources.snapshots import SnapshotFolder
from hirehouse.streaming.appends import CandidateAppend, EntryIngest, OfferHireMatch
from hirehouse.streaming.inputs import (
    STAGED_CANDIDATE_SCHEMA,
    STAGE_ROW_SCHEMA,
    snapshot_stream,
    stage_row_stream,
)
from hirehouse.streaming.upserts import (
    CurrentStages,
    HourlyStageCounts,
    OpeningFunnel,
    ServiceLevelBreaches,
)
from tests.support import SimulatedCrash, assert_rows, create_df


def day(offset):
    return datetime(2023, 3, 1, 2, 30) + timedelta(days=offset)


def make_history_row(candidate, stage, event_time, next_stage=None, opening=7):
    return (
        None,
        candidate,
        opening,
        stage,
        event_time,
        next_stage,
        event_time,
        None,
        None,
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes rows to the landing folder, processes them with a new job and returns the job."""

    def run_job(job_class, *rows):
        landing_path = str(tmp_path / "landing")
        if rows:
            create_df(spark, STAGE_ROW_SCHEMA, rows).coalesce(1).write.mode(
                "append"
            ).parquet(landing_path)
        job = job_class(spark, tmp_path / "job")
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            job.run(stage_row_stream(spark, landing_path))
        return job

    return run_job


def test_each_snapshot_file_is_appended_once(spark, tmp_path):
    landing = SnapshotFolder(spark, tmp_path / "landing")
    staged_df = create_df(
        spark,
        STAGED_CANDIDATE_SCHEMA,
        [(1, "nan", "new", None, None, None, None, "2023-05-06")] * 2,
    )
    load_dates = [date(2024, 1, 1), date(2024, 1, 2)]
    for load_date in (load_dates[0], None, load_dates[1]):
        if load_date:
            landing.write("candidates", load_date, staged_df)
        CandidateAppend(spark, tmp_path / "job").run(
            snapshot_stream(spark, landing.table_path("candidates"))
        )
    expected = [
        (1, None, "new", None, None, None, None, datetime(2023, 5, 6), expected_date)
        for expected_date in load_dates * 2
    ]
    assert_rows(CandidateAppend(spark, tmp_path / "job").read(), expected)


def test_ingest_deduplicates_late_entries_and_quarantines_incomplete_rows(deliver):
    incomplete_rows = [
        make_history_row(None, "Applied", day(0)),
        make_history_row(1, "nan", day(0)),
        make_history_row(1, "Applied", None),
    ]
    deliver(
        EntryIngest,
        make_history_row(1, "Applied", day(0)),
        make_history_row(1, "Applied", day(0)),
        make_history_row(1, "Hired", day(900)),
        *incomplete_rows
    )
    job = deliver(
        EntryIngest,
        make_history_row(1, "Applied", day(0), "Screen"),
        make_history_row(1, "Screen", day(1)),
        incomplete_rows[0],
    )
    assert_rows(
        job.read(),
        [
            (1, 7, day(0), "Applied"),
            (1, 7, day(1), "Screen"),
            (1, 7, day(900), "Hired"),
        ],
    )
    assert_rows(job.quarantined(), [*incomplete_rows, incomplete_rows[0]])


def test_late_row_is_counted_in_its_event_time_hour(harsh, deliver):
    dst_gap_hour = datetime(2023, 3, 12, 2)
    deliver(
        HourlyStageCounts,
        make_history_row(1, "None", day(11)),
        make_history_row(2, "Hired", day(900)),
        make_history_row(3, "Hired", None),
    )
    job = deliver(HourlyStageCounts, make_history_row(None, None, dst_gap_hour))
    assert_rows(
        job.read(), [(dst_gap_hour, None, 2), (day(900).replace(minute=0), "Hired", 1)]
    )


def test_late_row_updates_start_time_but_not_current_stage(deliver):
    deliver(
        CurrentStages,
        make_history_row(1, "Screen", day(5)),
        make_history_row(2, "Offered", day(5)),
        make_history_row(3, "Applied", day(1)),
    )
    job = deliver(
        CurrentStages,
        make_history_row(1, "Applied", day(0)),
        make_history_row(2, "Rejected", day(5)),
    )
    expected = [
        (1, 7, "Screen", day(5), day(0)),
        (2, 7, "Rejected", day(5), day(5)),
        (3, 7, "Applied", day(1), day(1)),
    ]
    assert_rows(job.read(), expected)


@pytest.mark.parametrize("stored_before_stop", [False, True])
def test_funnel_counts_replayed_batch_once(deliver, stored_before_stop):
    class CrashingFunnel(OpeningFunnel):
        def store_batch(self, batch_df, batch_id):
            if stored_before_stop:
                super().store_batch(batch_df, batch_id)
            raise SimulatedCrash

    deliver(
        OpeningFunnel,
        make_history_row(1, "Applied", day(0)),
        make_history_row(None, "Applied", day(0), "Hired", opening=8),
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            CrashingFunnel,
            make_history_row(1, "Interview", day(1), "Offered"),
            make_history_row(2, "Applied", None, "Offered"),
        )
    job = deliver(
        OpeningFunnel,
        make_history_row(2, "Applied", None, "Offered"),
        make_history_row(1, "Offered", day(2), "Hired"),
    )
    assert_rows(job.read(), [(7, 2, 1, 2, 1), (8, 0, 0, 0, 0)])


def test_sla_breaches_are_retracted_by_late_rows_and_triggered_by_elapsed_time(deliver):
    job = deliver(
        ServiceLevelBreaches,
        make_history_row(1, "Applied", day(0)),
        make_history_row(1, "Rejected", day(10)),
        make_history_row(2, "Test", day(8)),
    )
    assert_rows(job.read(now=day(13)), [(1, 7, day(0), "Applied", day(5), day(10))])
    job = deliver(
        ServiceLevelBreaches,
        make_history_row(1, "Screen", day(5)),
        make_history_row(1, "Applied", day(0)),
    )
    assert_rows(job.read(now=day(13)), [])
    assert_rows(job.read(), [(2, 7, day(8), "Test", day(13), None)])


def test_offers_match_hires_regardless_of_arrival_order(deliver):
    after_match_window = day(14) + timedelta(microseconds=1)
    deliver(
        OfferHireMatch,
        make_history_row(1, "Hired", day(14)),
        make_history_row(2, "Offered", day(0)),
        make_history_row(1, "Offered", day(14)),
    )
    late_rows = [
        make_history_row(1, "Offered", day(0)),
        make_history_row(1, "Hired", day(14)),
        make_history_row(1, "Offered", day(15)),
        make_history_row(2, "Hired", after_match_window),
    ]
    job = deliver(OfferHireMatch, *late_rows, make_history_row(2, "Hired", day(1.5)))
    expected = [
        (1, 7, day(0), day(14), 14.0),
        (1, 7, day(14), day(14), 0.0),
        (2, 7, day(0), day(1.5), 1.5),
    ]
    assert_rows(job.read(), expected)
