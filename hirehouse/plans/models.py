"""Model definitions that map each warehouse table to its source tables and transformation."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from hirehouse.plans import dimensions, facts
from hirehouse.sources.catalog import Database

# Warehouse tables are partitioned by the ID of the batch that loaded each row.
BATCH_ID_COLUMN = "batch_id"
REFRESH_BATCH_ID = "refresh"


@dataclass(frozen=True)
class Model:
    """Definition of a warehouse table. ``build`` takes one DataFrame per table in ``sources``, in order."""

    sources: tuple[str, ...]
    build: Callable[..., DataFrame]


def get_refresh_models(run_time: datetime) -> dict[str, Model]:
    """Return the seven full refresh models, keyed by table name."""
    return {
        "dim_job": Model(("job_description",), dimensions.job_dimension),
        "dim_employee": Model(("employee",), dimensions.employee_dimension),
        "dim_department": Model(("department",), dimensions.department_dimension),
        "dim_candidate": Model(("candidates",), dimensions.candidate_dimension),
        "fact_candidate_log": Model(("applyfor",), facts.stage_log),
        "fact_pic_tracking": Model(
            ("person_in_charge", "applyfor", "job_description"),
            partial(facts.scorecard, run_time=run_time),
        ),
        "query_log": Model(("query_log",), dimensions.parsed_query_log),
    }


def get_hourly_models(run_time: datetime) -> dict[str, Model]:
    """Return the six hourly models, which measure durations in whole days and exclude the query log."""
    models = get_refresh_models(run_time)
    del models["query_log"]
    models["fact_candidate_log"] = replace(
        models["fact_candidate_log"], build=facts.hourly_stage_log
    )
    return models


def get_source_tables(models: dict[str, Model]) -> list[str]:
    """Return the sorted, distinct names of the models' source tables."""
    return sorted({table for model in models.values() for table in model.sources})


def get_batch_column_name(columns: Iterable[str]) -> str:
    """Return ``batch_id``, prefixed with underscores as needed to avoid a name collision with ``columns``."""
    existing_names = {column.lower() for column in columns}
    name = BATCH_ID_COLUMN
    while name in existing_names:
        name = f"_{name}"
    return name


def read_model(warehouse: Database, table: str) -> DataFrame:
    """Read all batches of a warehouse table, dropping the batch partition column."""
    df = warehouse.read(table)
    partition_column = warehouse.partition_column(table)
    return df.drop(partition_column) if partition_column else df
