"""Hourly load that appends the day's staged data to the warehouse without merging on keys.

Each run writes its own batch partition in every table. Rerunning a batch overwrites that
partition, so retries are idempotent and need no checkpoint.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hirehouse.errors import MissingTableError
from hirehouse.functions.columns import named
from hirehouse.functions.times import as_utc
from hirehouse.operators.schemas import match_by_name
from hirehouse.plans.models import (
    REFRESH_BATCH_ID,
    Model,
    get_batch_column_name,
    get_hourly_models,
    read_model,
    get_source_tables,
)
from hirehouse.plans.store import TEMP_PREFIX, stage_day
from hirehouse.session import run_concurrently
from hirehouse.sources.base import Source
from hirehouse.sources.catalog import Database


def create_empty_tables(
    source: Source, warehouse: Database, models: Mapping[str, Model]
) -> None:
    """Create missing model tables with schemas derived from the source, so appends can run without a refresh."""

    def create_table(table: str) -> None:
        if not warehouse.has(table):
            empty_df = models[table].build(
                *(source.read(name).limit(0) for name in models[table].sources)
            )
            batch_column = get_batch_column_name(empty_df.columns)
            warehouse.define(
                table,
                empty_df.withColumn(batch_column, lit(REFRESH_BATCH_ID)).schema,
                batch_column,
            )

    run_concurrently(warehouse.spark, create_table, models)


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align to ``schema``, ignoring extra all-null columns, which the store retains after the source drops them."""
    extra_columns = df.drop(*schema.names).columns
    non_null_counts = (
        df.agg(*(F.count(named(name)) for name in extra_columns)).first()
        if extra_columns
        else ()
    )
    return match_by_name(
        df.drop(
            *(
                name
                for name, count in zip(extra_columns, non_null_counts, strict=True)
                if not count
            )
        ),
        schema,
    )


def append_models(
    staged_dfs: Mapping[str, DataFrame],
    warehouse: Database,
    models: Mapping[str, Model],
    batch_id: str,
) -> None:
    """Append one batch to each model's table. Nothing is written if any model has a schema mismatch."""
    if batch_id == REFRESH_BATCH_ID:
        raise ValueError(
            f"The batch id {REFRESH_BATCH_ID!r} belongs to the full refresh"
        )

    def build_batch(table: str) -> DataFrame:
        model = models[table]
        df = model.build(*(staged_dfs[name] for name in model.sources))
        return (
            _align_to_schema(df, read_model(warehouse, table).schema)
            if warehouse.has(table)
            else df
        )

    def write_batch(table: str) -> None:
        warehouse.replace_partition(
            table,
            batch_dfs[table],
            get_batch_column_name(batch_dfs[table].columns),
            batch_id,
        )

    batch_dfs = run_concurrently(warehouse.spark, build_batch, models)
    run_concurrently(warehouse.spark, write_batch, batch_dfs)


def run_hourly_append(
    store: Database,
    temp: Database,
    warehouse: Database,
    run_time: datetime,
    batch_id: str | None = None,
) -> None:
    """Stage the run date's snapshots and append to the four dimension tables and two fact tables.

    ``batch_id`` defaults to the UTC date and hour of ``run_time``.
    """
    run_time = as_utc(run_time)
    models = get_hourly_models(run_time)
    source_tables = get_source_tables(models)
    missing_tables = [table for table in source_tables if not store.has(table)]
    if missing_tables:
        raise MissingTableError(
            f"These tables were never loaded into {store.name}: {', '.join(missing_tables)}"
        )
    stage_day(store, temp, run_time.date(), source_tables)
    staged_dfs = {table: temp.read(TEMP_PREFIX + table) for table in source_tables}
    append_models(staged_dfs, warehouse, models, batch_id or f"{run_time:%Y%m%dT%H}")
