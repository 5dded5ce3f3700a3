"""Job opening history, built from daily snapshots in the operational store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirehouse.conventions import LOAD_DATE
from hirehouse.operators.versions import as_of_join, greatest_rows, load_dates, versions
from hirehouse.plans.dimensions import JOB_COLUMNS, status_label


def _deduplicate_and_decode(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by opening and load date. Duplicates are resolved on the raw status code, before decoding."""
    deduplicated = greatest_rows(
        snapshots.select(LOAD_DATE, *columns), ["opening_id", LOAD_DATE]
    )
    return deduplicated.withColumn("status", status_label())


def build_job_versions(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 history per opening. A change between status codes with the same label adds no version."""
    return versions(
        _deduplicate_and_decode(snapshots, *JOB_COLUMNS),
        "opening_id",
        load_dates(snapshots),
    )


def with_opening_state(stage_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the opening's status and position count from its latest snapshot as of each row's stage entry date."""
    states = _deduplicate_and_decode(snapshots, "opening_id", "status", "num_positions")
    entry_date = col("stage_in_time").cast("date")
    return as_of_join(
        stage_rows, entry_date, states, "opening_id", load_dates(snapshots)
    )
