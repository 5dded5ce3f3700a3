"""Range-partitioned Parquet files with a min/max key index for file pruning."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
)

from hirehouse.functions.columns import count_leading
from hirehouse.operators.encoding import JSON_OPTIONS
from hirehouse.operators.ranking import sort_across_partitions
from hirehouse.sources.files import Folder

KEY_RANGES_FILE = "_ranges.json"

# Caps the size of the range index, which is a literal in the query plan. Past this limit, files get larger instead.
MAX_FILES = 2**16


def write_range_partitioned(
    df: DataFrame, keys: Sequence[str], num_files: int, folder: Folder
) -> None:
    """Write ``df`` sorted by key and index each file's min and max key. A hot key spans multiple files."""
    sorted_df = sort_across_partitions(
        df.withColumn("_key", struct(*keys)), ["_key"], min(num_files, MAX_FILES)
    )
    sorted_df.drop("_key").write.parquet(folder.path)
    write_key_ranges(df.sparkSession, keys, folder)


def write_key_ranges(spark: SparkSession, keys: Sequence[str], folder: Folder) -> None:
    """Write an index of each file's min and max key. The data in ``folder`` must already be sorted by key."""
    ranges_df = (
        spark.read.parquet(folder.path)
        .groupBy(col("_metadata.file_name").alias("file"))
        .agg(F.min(struct(*keys)).alias("first"), F.max(struct(*keys)).alias("last"))
        .agg(
            to_json(
                sort_array(collect_list(struct("first", "last", "file"))), JSON_OPTIONS
            )
        )
    )
    folder.write_text(ranges_df.first()[0], KEY_RANGES_FILE)


def find_files_for_keys(folder: Folder, keys_df: DataFrame) -> list[str]:
    """Return the files whose range covers a key in ``keys_df``, or the whole folder if it has no range index."""
    if not folder.exists(KEY_RANGES_FILE):
        return [folder.path]
    index_json = folder.read_text(KEY_RANGES_FILE)
    key = struct(*keys_df.columns)
    key_type = keys_df.schema.simpleString()
    names = [entry["file"] for entry in json.loads(index_json)]
    ranges = from_json(
        lit(index_json),
        f"array<struct<first: {key_type}, last: {key_type}>>",
        JSON_OPTIONS,
    )
    bounds_df = keys_df.select(
        count_leading(
            ranges, len(names), lambda key_range: key_range["last"] < key
        ).alias("start"),
        count_leading(
            ranges, len(names), lambda key_range: key_range["first"] <= key
        ).alias("end"),
    )
    return sorted(
        {
            folder.child(name)
            for start, end in bounds_df.distinct().collect()
            for name in names[start:end]
        }
    )
