"""Streaming file sources for landing directories, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirehouse.conventions import LOAD_DATE
from hirehouse.functions.paths import extract_partition_date
from hirehouse.sources.snapshots import AVRO

STAGE_ROW_SCHEMA = (
    "apply_id bigint, candidate_id bigint, opening_id bigint, stage_in_name string, "
    "stage_in_time timestamp_ntz, next_stage_name string, next_stage_time timestamp_ntz, "
    "note string, recorded_at timestamp_ntz"
)
STAGED_CANDIDATE_SCHEMA = (
    "candidate_id bigint, candidate_name string, status string, last_time_stage string, "
    "source string, assign_username string, reason string, apply_date string"
)

# A backlog is processed in micro-batches of at most this size, each committed separately.
MAX_BATCH_BYTES = 64 * 2**30


def stage_row_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream stage history rows from the Parquet files that land at ``path``."""
    return (
        spark.readStream.schema(STAGE_ROW_SCHEMA)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def snapshot_stream(
    spark: SparkSession,
    path: str,
    schema: str = STAGED_CANDIDATE_SCHEMA,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table's date-partitioned Avro snapshots under ``path``, adding a ``load_date`` column.

    Progress is tracked by file name. Re-exporting a day creates new files, so that day is ingested again.
    """
    reader = (
        spark.readStream.format(AVRO).schema(schema).option("recursiveFileLookup", True)
    )
    stream = reader.options(
        maxBytesPerTrigger=max_batch_bytes, pathGlobFilter="*.avro"
    ).load(path)
    return stream.withColumn(
        LOAD_DATE, extract_partition_date(col("_metadata.file_path"))
    )
