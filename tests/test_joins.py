"""Tests that joins preserve SQL semantics and let adaptive query execution (AQE) split skewed partitions."""

import pytest
from pyspark.sql.functions import asc, spark_partition_id

from hirehouse.operators.frames import broadcast_if_small, skewed_left_join, lookup
from hirehouse.operators.hot_keys import salted_lookup_join
from hirehouse.operators.ranking import get_top_n_per_group
from hirehouse.session import session_settings
from tests.support import (
    STRESS_TEST_SETTINGS,
    assert_rows,
    executed_plan,
    create_df,
    collect_rows,
)

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        yield spark.range(30_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
        )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, "key long", [(0,), (1,), (None,)])
    lookup_df = create_df(
        spark, "key long, label string", [(0, "zero"), (None, "null")]
    )
    assert_rows(lookup(df, lookup_df, ["key"]), [(0, "zero"), (1, None), (None, None)])
    assert_rows(
        lookup(df, lookup_df, ["key"], match_nulls=True),
        [(0, "zero"), (1, None), (None, "null")],
    )
    assert_rows(lookup(df, lookup_df, ["key"], "left_anti"), [(1,), (None,)])


def test_lookup_on_aggregate_uses_skew_join_unlike_plain_join(skewed):
    key_counts = skewed.groupBy("key").count()
    assert "skew=true" not in executed_plan(skewed.join(key_counts, "key", "left"))
    assert "skew=true" in executed_plan(lookup(skewed, key_counts, ["key"]))


def test_skewed_left_join_splits_hot_key_on_right_side(spark, skewed):
    left = create_df(spark, "key long", [(0,), (1,), (1,), (3,), (None,)])
    joined = skewed_left_join(left, skewed, ["key"])
    assert_rows(joined, left.join(skewed, "key", "left"))
    assert "skew=true" in executed_plan(joined)


def test_broadcast_if_small_respects_size_threshold(skewed, monkeypatch):
    keys = skewed.select("key").distinct()
    assert "BroadcastHashJoin" in executed_plan(
        lookup(skewed, broadcast_if_small(keys), ["key"], "left_anti")
    )
    monkeypatch.setattr("hirehouse.operators.frames.MAX_BROADCAST_BYTES", 1_000)
    assert "Broadcast" not in executed_plan(
        lookup(skewed, broadcast_if_small(keys), ["key"], "left_anti")
    )


@pytest.mark.parametrize("how, match_nulls", [("left", False), ("inner", True)])
def test_salting_distributes_hot_and_null_keys_without_changing_result(
    spark, how, match_nulls
):
    df = spark.range(9_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = create_df(
        spark, "key long, label string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    force_salting_settings = {
        **STRESS_TEST_SETTINGS,
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, force_salting_settings):
        joined = salted_lookup_join(df, lookup_df, ["key"], how, match_nulls)
        assert_rows(joined, lookup(df, lookup_df, ["key"], how, match_nulls))
        key_partitions = set(collect_rows(joined.select("key", spark_partition_id())))
    assert all(
        sum(key == hot_key for key, _ in key_partitions) >= 4 for hot_key in (0, None)
    )


def test_top_n_applies_limit_before_shuffle(skewed):
    plan = executed_plan(get_top_n_per_group(skewed, ["key"], [asc("load")], 5))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
