"""Tests for merges, late-arriving rows, erasure and backfills under replays, interruptions and reordering."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from hirehouse.history.backfill import HISTORY_TABLE, backfill_scorecard, counts_as_of
from hirehouse.history.late_rows import IncrementalStageLog
from hirehouse.operators.encoding import clean_text
from hirehouse.plans.facts import stage_log
from hirehouse.sources.files import read_table
from hirehouse.sources.keyed import KeyedTable
from tests.support import assert_rows, delete_paths, create_df

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
SNAPSHOTS = {
    MONDAY: [(1, "a"), (2, "b"), (3, "c"), (4, None)],
    TUESDAY: [(1, None), (2, "b"), (4, None)],
    WEDNESDAY: [(1, None), (3, "c"), (4, None)],
}


def create_snapshot(spark, snapshot_date):
    return create_df(spark, "id long, value string", SNAPSHOTS[snapshot_date])


def test_incremental_stage_log_is_independent_of_batching(spark, awkward_dir, tmp_path):
    applyfor = read_table(spark, awkward_dir, "applyfor")
    log = IncrementalStageLog(spark, tmp_path)
    for batch in (2, 0, 2, 1, 0):
        log.merge(applyfor.filter(pmod(F.hash("apply_id"), 3) == batch), f"b{batch}")
    assert_rows(log.read(), clean_text(stage_log(applyfor)))

    existing_files = set(log.table.stored_rows().inputFiles())
    log.merge(applyfor.filter("candidate_id = 2 AND opening_id = 39"), "one_pair")
    written_df = spark.read.parquet(
        *set(log.table.stored_rows().inputFiles()) - existing_files
    )
    assert_rows(written_df.select("candidate_id", "opening_id").distinct(), [(2, 39)])


def test_replay_is_idempotent_after_superseded_files_are_deleted(
    spark, awkward_dir, tmp_path
):
    applyfor = read_table(spark, awkward_dir, "applyfor")
    log = IncrementalStageLog(spark, tmp_path)
    log.table = KeyedTable(spark, tmp_path, log.table.keys, max_changes=1)
    for batch in (0, 1, 2, 0, 1):
        log.merge(applyfor.filter(pmod(F.hash("apply_id"), 3) == batch), f"b{batch}")
        delete_paths(log.table.superseded())
    assert log.read().count() == applyfor.count()


def test_backfill_overwrites_only_requested_dates(spark, storage, awkward_dir):
    applyfor = read_table(spark, awkward_dir, "applyfor")
    dates = [date(2023, 3, 1), date(2023, 6, 1), date(2023, 9, 1)]
    corrected = applyfor.filter("stage_in_time >= '2023-07-01'")
    backfill_scorecard(storage.warehouse, applyfor, dates)
    backfill_scorecard(storage.warehouse, corrected, dates[1:])
    expected = counts_as_of(applyfor, dates[:1]).union(
        counts_as_of(corrected, dates[2:])
    )
    assert_rows(
        storage.warehouse.read(HISTORY_TABLE).select(*expected.columns), expected
    )
