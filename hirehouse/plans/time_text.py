"""Strategies for handling unparseable timestamps during a load: log, reject or quarantine."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, count, when

from hirehouse.errors import UnreadableTimeError
from hirehouse.functions.columns import named
from hirehouse.functions.times import is_unreadable_time, parse_time
from hirehouse.operators.encoding import text_columns, with_times
from hirehouse.session import run_concurrently
from hirehouse.sources.catalog import Database

logger = logging.getLogger(__name__)

QUARANTINE_SUFFIX = "_quarantine"


@dataclass(frozen=True)
class InvalidTimestampSummary:
    """The number of rows with unparseable timestamps and the lexicographically smallest invalid value."""

    rows: int = 0
    first_value: str | None = None


def _get_string_time_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    requested_names = {name.lower() for name in columns}
    return [name for name in text_columns(df) if name.lower() in requested_names]


def validate_timestamps(
    df: DataFrame, table: str, columns: Sequence[str], strict: bool = False
) -> InvalidTimestampSummary:
    """Check string-typed ``columns`` for unparseable timestamps. Log a warning, or raise if ``strict``."""
    string_columns = [named(name) for name in _get_string_time_columns(df, columns)]
    if not string_columns:
        return InvalidTimestampSummary()
    min_invalid = array_min(
        array(*(when(is_unreadable_time(column), column) for column in string_columns))
    )
    summary = InvalidTimestampSummary(
        *df.select(min_invalid.alias("text"))
        .dropna()
        .agg(count("*"), F.min("text"))
        .first()
    )
    if summary.rows:
        message = f"Table {table} has {summary.rows} rows with unreadable time text, such as {summary.first_value!r}"
        if strict:
            raise UnreadableTimeError(message)
        logger.warning(message)
    return summary


def load_validated_tables(
    target: Database,
    tables: Mapping[str, DataFrame],
    time_columns: Mapping[str, Sequence[str]],
) -> dict[str, InvalidTimestampSummary]:
    """Load each table whose timestamps are all valid or missing, and return a validation summary per table.

    A table that fails validation keeps its existing data, or is created empty, and does not block the others.
    """

    def validate_and_load(table: str) -> InvalidTimestampSummary:
        df, columns = tables[table], time_columns[table]
        summary = validate_timestamps(df, table, columns)
        parsed_columns = {
            name: parse_time(named(name), strict=True)
            for name in _get_string_time_columns(df, columns)
        }
        parsed_df = with_times(df.withColumns(parsed_columns), columns)
        if not summary.rows:
            target.replace(table, parsed_df)
        elif not target.has(table):
            target.define(table, parsed_df.schema)
        return summary

    return run_concurrently(target.spark, validate_and_load, tables)


def load_with_quarantine(
    target: Database, table: str, df: DataFrame, column: str
) -> None:
    """Load ``df`` with ``column`` parsed into ``parsed_time``, quarantining rows that fail to parse.

    Invalid rows are written unchanged to ``{table}_quarantine``, where they can be repaired.
    """
    is_invalid = is_unreadable_time(named(column))
    output_dfs = {
        table: df.filter(~is_invalid).withColumn(
            "parsed_time", parse_time(named(column))
        ),
        table + QUARANTINE_SUFFIX: df.filter(is_invalid),
    }
    run_concurrently(
        target.spark, lambda name: target.replace(name, output_dfs[name]), output_dfs
    )
