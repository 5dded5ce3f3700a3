"""Full refresh that rebuilds the warehouse from the source.

Every step overwrites its output, so a failed run can be recovered by rerunning it.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from hirehouse.conventions import DEFAULT_RUN_TIME
from hirehouse.errors import MissingTableError
from hirehouse.functions.times import as_utc
from hirehouse.operators.encoding import clean_text, encode_for_export, with_times
from hirehouse.operators.schemas import match_by_name
from hirehouse.plans.dimensions import TIME_COLUMNS
from hirehouse.plans.export import export_schema
from hirehouse.plans.models import (
    REFRESH_BATCH_ID,
    Model,
    get_batch_column_name,
    get_refresh_models,
    get_source_tables,
)
from hirehouse.plans.storage import Storage
from hirehouse.plans.store import declare_empty_tables, load_store
from hirehouse.plans.time_text import validate_timestamps
from hirehouse.session import run_concurrently
from hirehouse.sources.base import Source, materialize_source
from hirehouse.sources.catalog import Database
from hirehouse.sources.jdbc import JdbcSchema
from hirehouse.sources.snapshots import SnapshotFolder

# Columns exported as epoch microseconds, by warehouse table.
EXPORTED_TIME_COLUMNS = {
    "dim_job": TIME_COLUMNS["job_description"],
    "dim_employee": TIME_COLUMNS["employee"],
    "dim_candidate": TIME_COLUMNS["candidates"],
    "fact_candidate_log": ("stage_in_time", "stage_out_time"),
    "fact_pic_tracking": ("created_dt", "updated_dt"),
    "query_log": TIME_COLUMNS["query_log"],
}


def build_models(
    source: Source, models: Mapping[str, Model], strict: bool = False
) -> dict[str, DataFrame]:
    """Validate source timestamps and build a DataFrame for each model. Nothing is written.

    Strings are cleaned after each transformation, so a model still sees the stage name ``"None"`` as non-null.
    """

    def read_and_validate(table: str) -> DataFrame:
        df = source.read(table)
        validate_timestamps(df, table, TIME_COLUMNS.get(table, ()), strict)
        return df

    source_dfs = run_concurrently(
        source.spark, read_and_validate, get_source_tables(models)
    )

    def build_model(table: str) -> DataFrame:
        return clean_text(
            models[table].build(*(source_dfs[name] for name in models[table].sources))
        )

    return run_concurrently(source.spark, build_model, models)


def replace_model(warehouse: Database, table: str, df: DataFrame) -> None:
    """Overwrite a warehouse table with ``df`` as its only batch."""
    warehouse.replace_by_partition(
        table, df, get_batch_column_name(df.columns), REFRESH_BATCH_ID
    )


def refresh_table(
    source: Source,
    warehouse: Database,
    table: str,
    run_time: datetime,
    strict: bool = False,
) -> None:
    """Rebuild one warehouse table directly from the source, without an export."""
    model_dfs = build_models(
        source, {table: get_refresh_models(run_time)[table]}, strict
    )
    replace_model(warehouse, table, model_dfs[table])


def load_export(
    exports: SnapshotFolder,
    warehouse: Database,
    table: str,
    load_date: date | None = None,
) -> None:
    """Overwrite a warehouse table with the export for ``load_date``, or the latest export by default.

    Column types are restored from the recorded schema. Exports from other tools only have known time columns converted.
    """
    export_df = exports.read(table, load_date)
    schema = exports.decoded_schema(table, load_date)
    typed_df = (
        match_by_name(export_df, schema)
        if schema
        else with_times(export_df, EXPORTED_TIME_COLUMNS.get(table, ()))
    )
    replace_model(warehouse, table, typed_df)


def restore_warehouse(exports: SnapshotFolder, warehouse: Database) -> date:
    """Restore all seven tables from the latest date with a complete set of exports, and return that date."""
    tables = list(get_refresh_models(DEFAULT_RUN_TIME))
    complete_dates = set.intersection(
        *(
            {snapshot.load_date for snapshot in exports.snapshots(table)}
            for table in tables
        )
    )
    if not complete_dates:
        raise MissingTableError(f"No day has exports of all of {', '.join(tables)}")
    run_concurrently(
        warehouse.spark,
        lambda table: load_export(exports, warehouse, table, max(complete_dates)),
        tables,
    )
    return max(complete_dates)


def refresh_warehouse(
    source: Source, storage: Storage, run_time: datetime, strict: bool = False
) -> None:
    """Export the seven models and then overwrite the warehouse tables with those exports.

    The warehouse is not modified until every export is complete. With ``strict``, unparseable
    timestamps fail the run before anything is written.
    """
    run_date = as_utc(run_time).date()
    exports = storage.exports
    warehouse = storage.warehouse
    model_dfs = build_models(source, get_refresh_models(run_time), strict)

    def export_table(table: str) -> None:
        exports.write(
            table,
            run_date,
            encode_for_export(model_dfs[table]),
            model_dfs[table].schema,
        )

    def load_table(table: str) -> None:
        load_export(exports, warehouse, table, run_date)

    for step in (export_table, load_table):
        run_concurrently(storage.spark, step, model_dfs)


def refresh_store(
    source: Source, storage: Storage, run_date: date, declare_empty: bool = False
) -> None:
    """Stage the source and sync the operational data store with all staged snapshots.

    A source table that has always been empty is not loaded, which fails the hourly run.
    If that is expected, set ``declare_empty`` to create it as an empty table.
    """
    export_schema(source, storage.staging, run_date)
    load_store(storage.staging, storage.store, reload=[run_date])
    if declare_empty:
        declare_empty_tables(source, storage.store)


def run_full_refresh(
    source: Source,
    storage: Storage,
    run_time: datetime,
    strict: bool = False,
    declare_empty: bool = False,
) -> None:
    """Stage the source, load the operational data store and rebuild the warehouse for ``run_time``.

    A JDBC source is materialized once, before anything is written to ``storage``.
    """
    if isinstance(source, JdbcSchema):
        source = materialize_source(source)
    refresh_store(source, storage, as_utc(run_time).date(), declare_empty)
    refresh_warehouse(source, storage, run_time, strict)
