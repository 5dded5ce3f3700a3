"""Test helpers for comparing DataFrames with expected rows and DuckDB query results."""

import itertools
import math
import os
import shutil
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirehouse.operators.hot_keys import SLICE_ROWS_SETTING
from hirehouse.sources.snapshots import write_avro

# Force small inputs through the large-input code paths, in a time zone with daylight saving time.
STRESS_TEST_SETTINGS = {
    SLICE_ROWS_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Spark still plans broadcasts for small tables, but each broadcast fails at runtime.
BROADCAST_FAILURE_SETTINGS = {"spark.sql.maxBroadcastTableSize": "1b"}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow so that no Python worker is needed to read it."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_avro_file(df: DataFrame, path: Path) -> None:
    """Write ``df`` as a single Avro file, simulating a single-node export."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with tempfile.TemporaryDirectory() as tmp_dir:
        write_avro(df.coalesce(1), f"{tmp_dir}/parts", "record")
        path.write_bytes(next(Path(tmp_dir).rglob("*.avro")).read_bytes())


def delete_paths(urls: Iterable[str]) -> None:
    """Delete files and directories created by the test, simulating a retention policy."""
    for path in (Path(urlparse(url).path) for url in urls):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as plain tuples."""
    return [tuple(row) for row in df.collect()]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows(df: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that ``df`` has exactly the expected rows, counting duplicates but ignoring order and float rounding."""
    actual_rows = _sort_rows(collect_rows(df))
    expected_rows = _sort_rows(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_rows(df, expected)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def run_selected_checks(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` concurrently for the ``name`` parameter of every selected test that uses this fixture.

    Small queries are dominated by Spark's stage scheduling overhead, so running them concurrently is much faster.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in test_items
        if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def inject_crash(
    target: object, method_name: str, call: int = 1
) -> AbstractContextManager:
    """Temporarily patch a method to raise :class:`SimulatedCrash` from call number ``call`` (1-based) onward."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target, method_name, call_or_crash)
