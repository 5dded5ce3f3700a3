"""Parse table names and load dates from snapshot file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    left,
    length,
    lit,
    regexp_extract,
    right,
    struct,
    substring_index,
    when,
)

# Single-file snapshots are named {table}_{YYYYMMDD}.avro.
FILE_EXTENSION = ".avro"
DATED_SUFFIX = "_YYYYMMDD.avro"

# Multi-file snapshots are stored under {table}/load_date={YYYY-MM-DD}. Reruns for the same date
# are stored under {table}/rerun={n}/load_date={YYYY-MM-DD}.
RERUN = "rerun"
DATE_PARTITION_PATTERN = r"([^/]+)/(?:rerun=\d+/)?load_date=(\d{4}-\d\d-\d\d)/[^/]*\z"


def _drop_last_chars(text: Column, num_chars: Column | int) -> Column:
    return left(text, length(text) - num_chars)


def parent_dir(path: Column) -> Column:
    """Return the part of ``path`` before the last slash."""
    return _drop_last_chars(path, length(substring_index(path, "/", -1)) + 1)


def parse_dated_filename(path: Column) -> Column:
    """Parse an ``.avro`` filename into a struct of ``table_name`` and ``load_date``.

    Without a valid date suffix, the whole stem is the table name and the date is null.
    """
    suffix = right(path, lit(len(DATED_SUFFIX)))
    iso_date = concat_ws(
        "-", suffix.substr(2, 4), suffix.substr(6, 2), suffix.substr(8, 2)
    )
    load_date = when(suffix.rlike(r"\A_(?!0000)\d{8}\.avro"), iso_date.try_cast("date"))
    suffix_length = when(load_date.isNull(), len(FILE_EXTENSION)).otherwise(
        len(DATED_SUFFIX)
    )
    table_name = _drop_last_chars(substring_index(path, "/", -1), suffix_length)
    return struct(table_name.alias("table_name"), load_date.alias("load_date"))


def snapshot_parts(path: Column) -> Column:
    """Parse the table name and load date from the partition path, falling back to :func:`parse_dated_filename`."""
    load_date = regexp_extract(path, DATE_PARTITION_PATTERN, 2).try_cast("date")
    partition_parts = struct(
        regexp_extract(path, DATE_PARTITION_PATTERN, 1).alias("table_name"),
        load_date.alias("load_date"),
    )
    return when(load_date.isNotNull(), partition_parts).otherwise(
        parse_dated_filename(path)
    )


def extract_partition_date(path: Column) -> Column:
    """Extract the ``load_date`` partition value from a path. Avoids regex, so it is cheap enough to run per row."""
    return left(
        substring_index(path, "/load_date=", -1), lit(len("YYYY-MM-DD"))
    ).try_cast("date")
