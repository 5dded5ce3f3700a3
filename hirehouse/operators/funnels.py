"""Funnel analysis: count how many entities reach each step of a process."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from hirehouse.operators.ordered import SLICE_COLUMN, OrderedGroups


def count_distinct_by_step(
    df: DataFrame, keys: Sequence[str], entity: str, steps: Mapping[str, Column]
) -> DataFrame:
    """Return the exact distinct count of non-null entities that meet each step's condition, per group.

    Rows are first aggregated into one set of flags per entity. This distributes large groups across the
    cluster and avoids the per-step row expansion caused by multiple ``count_distinct`` calls.
    """
    flags = df.groupBy(*keys, entity).agg(
        *(bool_or(condition).alias(name) for name, condition in steps.items())
    )
    return flags.groupBy(*keys).agg(
        *(count(when(col(name), col(entity))).alias(name) for name in steps)
    )


def count_steps_reached(
    df: DataFrame, keys: Sequence[str], time: str, event: str, steps: Sequence[str]
) -> DataFrame:
    """Count how many ``steps`` each group completes in order, as ``reached``.

    A step is reached by the earliest event with that name at or after the previous step's time.
    Each slice of a large group computes its furthest step from every possible starting step, and
    these transitions are then composed in slice order.
    """
    step_number = array_position(lit(list(steps)), col(event))
    groups = OrderedGroups(
        df.select(*keys, time, step_number.alias("_step")), keys, [time, "_step"]
    )
    slice_window = Window.partitionBy(*groups.slice_keys)
    starts = range(len(steps)) if groups.is_sliced else range(1)

    def get_step_time(start: int, step: int) -> Column:
        condition = col("_step") == step
        if step > start + 1:
            condition &= col(time) >= col(f"_at_{start}_{step - 1}")
        return F.min(when(condition, col(time))).over(slice_window)

    def get_furthest_step(start: int) -> Column:
        time_columns = (
            f"_at_{start}_{step}" for step in range(start + 1, len(steps) + 1)
        )
        return F.max(
            sum((isnotnull(column).cast("int") for column in time_columns), lit(start))
        )

    events = groups.slices()
    for offset in range(1, len(steps) + 1):
        valid_starts = [start for start in starts if start + offset <= len(steps)]
        events = events.withColumns(
            {
                f"_at_{s}_{s + offset}": get_step_time(s, s + offset)
                for s in valid_starts
            }
        )
    if not groups.is_sliced:
        return events.groupBy(*keys).agg(get_furthest_step(0).alias("reached"))

    slice_transitions = array(*map(get_furthest_step, starts), lit(len(steps)))
    slices = events.groupBy(*groups.slice_keys).agg(
        slice_transitions.alias("_leads_to")
    )
    ordered_transitions = sort_array(collect_list(struct(SLICE_COLUMN, "_leads_to")))[
        "_leads_to"
    ]
    reached = aggregate(
        ordered_transitions, lit(0), lambda start, transitions: get(transitions, start)
    )
    return slices.groupBy(*keys).agg(reached.alias("reached"))
