"""Checks on snapshot files, based on a listing of the storage buckets.

Object names are unique within a bucket, so a folder holds at most one file per table and day. Group
sizes are therefore bounded by the number of days or of tables in a schema, regardless of bucket size.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    greatest,
    inline,
    isnotnull,
    last,
    lit,
    nullif,
    sort_array,
    when,
)

from hirehouse.conventions import LOAD_DATE, SOURCE_SCHEMA
from hirehouse.functions.paths import FILE_EXTENSION, parse_dated_filename, parent_dir
from hirehouse.functions.times import month_start
from hirehouse.operators.frames import lookup

STAGING_PREFIX = "data/staging/"
EXPORT_PREFIX = "data/dwh/"


def parse_snapshot_files(objects: DataFrame) -> DataFrame:
    """Return the ``.avro`` objects in the two snapshot layers, with their layer, table and date."""
    object_name = col("object_name")
    layer = when(object_name.startswith(STAGING_PREFIX), "staging").otherwise("dwh")
    in_snapshot_layer = object_name.startswith(STAGING_PREFIX) | object_name.startswith(
        EXPORT_PREFIX
    )
    # A generator parses the name once; a projection would parse it again for every filter on the parsed fields.
    parsed_fields = inline(array(parse_dated_filename(object_name)))
    files = objects.filter(in_snapshot_layer & object_name.endswith(FILE_EXTENSION))
    return files.select(
        "bucket_name", "object_name", "size_bytes", layer.alias("layer"), parsed_fields
    )


def _table_window(*extra_keys: Column) -> WindowSpec:
    return Window.partitionBy(
        "bucket_name", parent_dir(col("object_name")), "table_name", *extra_keys
    )


def build_manifest(objects: DataFrame, run_date: date) -> DataFrame:
    """List the snapshot files, flagging those for ``run_date`` and the latest per folder and table."""
    load_date = col(LOAD_DATE)
    latest_date = F.max(load_date).over(_table_window())
    return parse_snapshot_files(objects).withColumns(
        {
            "is_run_date": load_date.eqNullSafe(run_date),
            "is_newest": coalesce(load_date == latest_date, lit(False)),
        }
    )


def check_run_completeness(
    objects: DataFrame, schema: str = SOURCE_SCHEMA
) -> DataFrame:
    """Count non-empty files per bucket, layer and day, and list the layer's tables that lack one."""
    layer_prefix = when(
        col("layer") == "staging", f"{STAGING_PREFIX}{schema}/"
    ).otherwise(EXPORT_PREFIX)
    in_table_folder = parent_dir(col("object_name")) == concat(
        layer_prefix, "table_name"
    )
    files = parse_snapshot_files(objects).filter(
        isnotnull(LOAD_DATE) & (col("table_name") != "") & in_table_folder
    )

    layer_keys = ["bucket_name", "layer"]
    is_non_empty = col("size_bytes") > 0
    expected_tables = files.groupBy(*layer_keys).agg(
        collect_set("table_name").alias("expected")
    )
    runs = files.groupBy(*layer_keys, LOAD_DATE).agg(
        count_if(is_non_empty).alias("tables_found"),
        F.sum(greatest("size_bytes", lit(0))).alias("total_bytes"),
        collect_set(when(is_non_empty, col("table_name"))).alias("found"),
    )
    missing_tables = nullif(
        array_join(sort_array(array_except("expected", "found")), ","), lit("")
    )
    return (
        lookup(runs, expected_tables, layer_keys)
        .withColumn("missing_tables", missing_tables)
        .drop("expected", "found")
    )


def find_size_drops(objects: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Return snapshots smaller than ``min_ratio`` times the size of the table's previous non-empty snapshot."""
    preceding_window = (
        _table_window().orderBy(LOAD_DATE).rowsBetween(Window.unboundedPreceding, -1)
    )
    size = col("size_bytes")
    return (
        parse_snapshot_files(objects)
        .filter(isnotnull(LOAD_DATE))
        .withColumn(
            "previous_bytes",
            last(when(size > 0, size), ignorenulls=True).over(preceding_window),
        )
        .filter(size < min_ratio * col("previous_bytes"))
    )


def find_expired_snapshots(
    objects: DataFrame, as_of_date: date, retention_days: int = 35
) -> DataFrame:
    """Return snapshots older than ``retention_days``, except each table's last non-empty snapshot per month."""
    load_date = col(LOAD_DATE)
    retained_date = F.max(when(col("size_bytes") > 0, load_date)).over(
        _table_window(month_start(load_date))
    )
    return (
        parse_snapshot_files(objects)
        .withColumn("kept_instead", retained_date)
        .filter(
            (load_date < as_of_date - timedelta(days=retention_days))
            & ~load_date.eqNullSafe(col("kept_instead"))
        )
    )
