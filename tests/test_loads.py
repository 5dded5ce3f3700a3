"""Tests for the store load, refresh and hourly run: reruns, failures and schema drift.

Invalid timestamps such as "soon" are synthetic test values.
"""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from hirehouse.conventions import SOURCE_TABLES
from hirehouse.errors import MissingTableError, SchemaMismatchError, UnreadableTimeError
from hirehouse.plans.hourly import append_models, run_hourly_append
from hirehouse.plans.models import get_hourly_models, read_model
from hirehouse.plans.refresh import (
    refresh_store,
    refresh_table,
    refresh_warehouse,
    replace_model,
    restore_warehouse,
)
from hirehouse.plans.time_text import InvalidTimestampSummary, load_validated_tables
from hirehouse.sources.files import ExtractFolder
from tests.support import (
    SimulatedCrash,
    assert_rows,
    create_df,
    get_sample_data_dir,
    inject_crash,
)

RUN_TIME = datetime(2024, 2, 1)
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


class ModifiedSource(ExtractFolder):
    """Sample data source that applies a transformation to one table."""

    def __init__(self, spark, table=None, change=None):
        super().__init__(spark, get_sample_data_dir("sf0.001"), SOURCE_TABLES)
        self._table, self._change = table, change

    def read(self, table):
        df = super().read(table)
        return self._change(df) if table == self._table else df


def test_hourly_run_fails_on_never_loaded_input_unless_declared_empty(spark, storage):
    source = ModifiedSource(spark, "applyfor", lambda df: df.limit(0))
    refresh_store(source, storage, RUN_TIME.date())
    with pytest.raises(MissingTableError, match="never loaded .*: applyfor"):
        run_hourly_append(storage.store, storage.temp, storage.warehouse, RUN_TIME)
    assert storage.temp.tables() == storage.warehouse.tables() == []
    refresh_store(source, storage, RUN_TIME.date(), declare_empty=True)
    run_hourly_append(storage.store, storage.temp, storage.warehouse, RUN_TIME)
    assert storage.warehouse.read("fact_candidate_log").isEmpty()


def test_failed_validation_or_export_leaves_warehouse_unchanged(spark, storage):
    with pytest.raises(SchemaMismatchError):
        refresh_warehouse(
            ModifiedSource(spark, "candidates", lambda df: df.drop("reason")),
            storage,
            RUN_TIME,
        )
    invalid_source = ModifiedSource(
        spark, "query_log", lambda df: df.withColumn("query_time", lit("soon"))
    )
    with pytest.raises(UnreadableTimeError):
        refresh_warehouse(invalid_source, storage, RUN_TIME, strict=True)
    assert storage.exports.tables() == []
    with inject_crash(storage.exports, "write", call=7), pytest.raises(SimulatedCrash):
        refresh_warehouse(invalid_source, storage, RUN_TIME)
    with pytest.raises(MissingTableError, match="No day has exports"):
        restore_warehouse(storage.exports, storage.warehouse)
    assert storage.warehouse.tables() == []


def test_non_strict_refresh_logs_invalid_timestamps(spark, storage, caplog):
    source = ModifiedSource(
        spark, "query_log", lambda df: df.limit(3).withColumn("query_time", lit("soon"))
    )
    refresh_table(source, storage.warehouse, "query_log", RUN_TIME)
    assert (
        "query_log has 3 rows with unreadable time text, such as 'soon'" in caplog.text
    )
    assert_rows(storage.warehouse.read("query_log").select("query_time"), [(None,)] * 3)


def test_hourly_run_handles_stale_columns_and_types(spark, storage):
    models = {"dim_department": get_hourly_models(RUN_TIME)["dim_department"]}
    replace_model(
        storage.warehouse,
        "dim_department",
        create_df(spark, "id long, name string", []),
    )
    staged_df = create_df(
        spark,
        "name string, dropped string, id double",
        [("Sales", None, 1.0), ("Data", None, math.nan)],
    )
    append_models({"department": staged_df}, storage.warehouse, models, "h01")
    assert_rows(
        read_model(storage.warehouse, "dim_department"), [(1, "Sales"), (None, "Data")]
    )


def test_strict_load_preserves_failed_target_and_loads_other_tables(spark, storage):
    def create_intervals_df(*rows):
        return create_df(spark, "start string, stop string", rows)

    timestamp_columns = dict.fromkeys(["one", "two"], ["start", "stop"])
    load_validated_tables(
        storage.warehouse,
        {"one": create_intervals_df(("2024-01-01", "nan"))},
        timestamp_columns,
    )
    tables = {
        "one": create_intervals_df(("soon", "later"), ("2024-01-02", None)),
        "two": create_intervals_df(("", "2024-01-03")),
    }
    summaries = load_validated_tables(storage.warehouse, tables, timestamp_columns)
    assert summaries == {
        "one": InvalidTimestampSummary(1, "later"),
        "two": InvalidTimestampSummary(),
    }
    assert_rows(storage.warehouse.read("one"), [(datetime(2024, 1, 1), None)])
    assert_rows(storage.warehouse.read("two"), [(None, datetime(2024, 1, 3))])
