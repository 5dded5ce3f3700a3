"""Tests that skewed joins distribute hot keys across tasks without broadcast joins or adaptive query execution."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from hirehouse.learning.recommendations import join_top_ranks
from hirehouse.quality.stages import find_next_stage_mismatches
from hirehouse.session import session_settings
from hirehouse.streaming.appends import OfferHireMatch


@pytest.fixture
def unaided(harsh):
    with session_settings(harsh, {"spark.sql.adaptive.enabled": "false"}):
        yield harsh


def assert_balanced_partitions(df, expected_count):
    partition_sizes = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) <= 0.4 * expected_count
    )


def create_skewed_duplicates(spark):
    return spark.range(32_000, numPartitions=16).selectExpr(
        "1L AS candidate_id",
        "7L AS opening_id",
        "TIMESTAMP_NTZ '2023-05-01' AS stage_in_time",
        "IF(id = 0, 'Hired', 'Offered') AS stage_in_name",
    )


def test_duplicate_next_stage_mismatches_are_balanced_across_partitions(unaided):
    mismatch_columns = {
        "apply_id": lit(1),
        "next_stage_name": lit("Test"),
        "next_stage_time": col("stage_in_time"),
    }
    assert_balanced_partitions(
        find_next_stage_mismatches(
            create_skewed_duplicates(unaided).withColumns(mismatch_columns)
        ),
        32_000,
    )


def test_top_ranks_join_is_balanced_when_all_candidates_need_same_ranks(unaided):
    candidates_df = unaided.range(5_000).selectExpr("id AS candidate_id", "6 AS needed")
    assert_balanced_partitions(
        join_top_ranks(candidates_df, unaided.range(1, 100).toDF("rank"), []), 30_000
    )


def test_offer_hire_match_deduplicates_offers_and_is_idempotent_on_replay(
    unaided, tmp_path
):
    job = OfferHireMatch(unaided, tmp_path)
    batch_df = create_skewed_duplicates(unaided).withColumn("slot", lit(0))
    for batch_id in (0, 0, 1, 1):
        job.match_batch(batch_df, batch_id)
        assert job.read().count() == 1
