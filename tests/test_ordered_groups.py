"""Tests that sliced windows and ranks match unsliced results and distribute skewed groups."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    lead,
    lit,
    spark_partition_id,
)

from hirehouse.operators import ordered
from hirehouse.operators.funnels import count_steps_reached
from hirehouse.operators.hot_keys import SLICE_ROWS_SETTING
from hirehouse.operators.ordered import OrderedGroups
from hirehouse.operators.ranking import (
    compute_exact_quantiles,
    with_running_total,
    sort_across_partitions,
    get_values_at_ranks,
)
from hirehouse.session import session_settings
from tests.support import assert_rows, executed_plan, create_df, collect_rows

LEAD_COLUMNS = {"time": "next_time", "name": "next_name"}


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a null key, a non-null hot key and added duplicates each make up 25% of the rows."""
    rng = random.Random(1)

    def make_event(key):
        return (
            key,
            rng.choice([None, *range(40)]),
            rng.choice([None, "a", "b", "c", "～", "😀"]),
        )

    rows = [
        make_event(key)
        for key in [None, 1] * 300 + [rng.randrange(2, 90) for _ in range(300)]
    ]
    rows += [(1, 20, "b")] * 200 + [(99, None, None)] * 100
    rng.shuffle(rows)
    return create_df(spark, "key long, time long, name string", rows)


def add_lead_columns_with_window(df, time_order):
    window = Window.partitionBy("key").orderBy(time_order, asc_nulls_last("name"))
    return df.withColumns(
        {
            lead_col: lead(source_col).over(window)
            for source_col, lead_col in LEAD_COLUMNS.items()
        }
    )


@pytest.mark.parametrize("slice_rows", ["16", "40"])
@pytest.mark.parametrize("nulls_first", [(), ("time",)])
def test_sliced_lead_matches_window_lead(spark, events, slice_rows, nulls_first):
    with session_settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        groups = OrderedGroups(events, ["key"], ["time"], nulls_first)
    time_order = asc_nulls_first("time") if nulls_first else asc_nulls_last("time")
    assert groups.is_sliced
    assert_rows(
        groups.with_next(LEAD_COLUMNS), add_lead_columns_with_window(events, time_order)
    )
    distinct_df = groups.distinct_with_next(LEAD_COLUMNS).select(
        *events.columns, *LEAD_COLUMNS.values()
    )
    assert_rows(
        distinct_df, add_lead_columns_with_window(events.distinct(), time_order)
    )


def test_small_groups_use_one_shuffle_and_one_window(events):
    groups = OrderedGroups(events, ["key"], ["time"])
    plan = executed_plan(groups.distinct_with_next(LEAD_COLUMNS))
    assert not groups.is_sliced
    assert (plan.count("Exchange "), plan.count("Window ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_slice_size_is_bounded_with_hot_key_and_duplicate_rows(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 2, id, id % 3) AS key", "IF(id % 3 = 1, 0, hash(id)) AS time"
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "500"}):
        groups = OrderedGroups(df, ["key"], ["time"])
    assert (
        groups.slices()
        .groupBy(*groups.slice_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_500
    )
    expected_df = df.withColumn(
        "next", lead("time").over(Window.partitionBy("key").orderBy("time"))
    )
    sliced_df = groups.with_next({"time": "next"})
    assert sliced_df.count() == 300_000 and sliced_df.exceptAll(expected_df).isEmpty()


def test_slice_size_increases_until_boundaries_fit_broadcast_limit(
    harsh, events, monkeypatch
):
    def count_slices():
        groups = OrderedGroups(events, ["key"], ["time"])
        assert_rows(
            groups.with_next(LEAD_COLUMNS),
            add_lead_columns_with_window(events, asc_nulls_last("time")),
        )
        return (
            groups.slices()
            .filter(ordered.IS_BOUNDARY_COLUMN)
            .select(*groups.slice_keys)
            .distinct()
            .count()
        )

    baseline_count = count_slices()
    monkeypatch.setattr(ordered, "MAX_CUT_BYTES", 2_000)
    assert count_slices() < baseline_count


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_accumulate_across_slices(harsh, events, keys):
    counts_df = events.groupBy(*events.columns).count()
    order_columns = [name for name in events.columns if name not in keys]
    window = Window.partitionBy(*keys)
    expected_df = counts_df.select(
        "*",
        F.sum("count").over(window.orderBy(*map(asc_nulls_last, order_columns))),
        F.sum("count").over(window),
    )
    assert_rows(
        with_running_total(
            counts_df, keys, order_columns, col("count"), "running", "total"
        ),
        expected_df,
    )


def test_quantiles_and_ranks_are_exact(harsh, events):
    values_by_key = {}
    for key, time, _ in collect_rows(events.filter("time IS NOT NULL")):
        values_by_key.setdefault(key, []).append(time)
    quantiles = {"least": 0.0, "median": 0.5, "tail": 0.9}
    assert_rows(
        compute_exact_quantiles(events, ["key"], "time", quantiles),
        [
            (
                key,
                len(values),
                float(np.mean(values)),
                *np.quantile(values, list(quantiles.values())).tolist(),
            )
            for key, values in values_by_key.items()
        ],
    )
    assert_rows(
        get_values_at_ranks(events, ["key"], "time", {"hundredth": lit(100)}),
        [
            (key, len(values), sorted(values)[99] if len(values) >= 100 else None)
            for key, values in values_by_key.items()
        ],
    )


def test_funnel_steps_are_matched_in_order_across_slices(harsh):
    rng = random.Random(2)
    steps = ["a", "b", "c"]
    rows = []
    expected = []
    for key in range(25):
        history = [
            (rng.randrange(80), rng.choice([*steps, *"x" * 40])) for _ in range(70)
        ]
        steps_reached = 0
        for _, name in sorted(history):
            steps_reached += steps[steps_reached : steps_reached + 1] == [name]
        rows += [(key, *event) for event in history]
        expected.append((key, steps_reached))
    assert {steps_reached for _, steps_reached in expected} == {0, 1, 2, 3}
    events_df = create_df(harsh, "key long, time long, name string", rows)
    assert_rows(
        count_steps_reached(events_df, ["key"], "time", "name", steps), expected
    )


def test_sort_distributes_ties_across_partitions(spark):
    skewed_key_expr = "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 7 END AS key"
    df = spark.range(8_000, numPartitions=8).selectExpr(skewed_key_expr)
    sorted_rows = collect_rows(
        sort_across_partitions(df, ["key"], partitions=8).withColumn(
            "part", spark_partition_id()
        )
    )
    keys = [key for key, _ in sorted_rows]
    assert keys == sorted(keys, key=lambda key: (key is None, key))
    assert len({partition_id for key, partition_id in sorted_rows if key == 7}) >= 3
