"""Compute the probability that a random walk reaches a goal state, given transition counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_zip_with,
    sequence,
    struct,
    transform_values,
    try_element_at,
    when,
)

from hirehouse.operators.frames import lookup
from hirehouse.session import checkpoint, write_through

# Maximum number of transitions for a group to be collected and solved in a single row.
MAX_TRANSITIONS_PER_ROW = 2_000


def compute_hitting_probabilities(
    transitions: DataFrame,
    keys: Sequence[str],
    goal: str,
    steps: int,
    max_transitions_per_row: int = MAX_TRANSITIONS_PER_ROW,
) -> DataFrame:
    """Return the probability (``chance``) of reaching ``goal`` within ``steps`` for each group and ``state``.

    ``transitions`` has one row per group, ``state`` and ``next_state``, with the transition count in ``moves``.
    The result also includes each state's total outgoing ``moves``. A state with no outgoing transitions is
    terminal. If any group has too many transitions to fit in one row, each step runs as a join.
    """
    transitions = checkpoint(transitions)
    fits_in_row = (
        transitions.groupBy(*keys)
        .count()
        .filter(col("count") > max_transitions_per_row)
        .isEmpty()
    )
    return (_iterate_with_arrays if fits_in_row else _iterate_with_joins)(
        transitions, keys, goal, steps
    )


def _next_state_hitting_probability(
    next_state: Column, next_probability: Column, goal: str
) -> Column:
    return when(next_state == goal, 1.0).otherwise(coalesce(next_probability, lit(0.0)))


def _iterate_with_arrays(
    transitions: DataFrame, keys: Sequence[str], goal: str, steps: int
) -> DataFrame:
    outgoing_struct = struct(
        F.sum("moves").alias("moves"),
        collect_list(struct("next_state", "moves")).alias("ways"),
    )
    states = transitions.groupBy(*keys, "state").agg(outgoing_struct.alias("exits"))
    groups = states.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("state", "exits"))).alias("exits")
    )

    def update_probabilities(probabilities: Column, _: Column) -> Column:
        def add_weighted_probability(acc: Column, transition: Column) -> Column:
            next_probability = try_element_at(probabilities, transition["next_state"])
            return acc + transition["moves"] * _next_state_hitting_probability(
                transition["next_state"], next_probability, goal
            )

        return transform_values(
            "exits",
            lambda _, outgoing: aggregate(
                outgoing["ways"], lit(0.0), add_weighted_probability
            )
            / outgoing["moves"],
        )

    initial_probabilities = transform_values("exits", lambda _, outgoing: lit(0.0))
    probabilities = aggregate(
        sequence(lit(1), lit(steps)), initial_probabilities, update_probabilities
    )
    results = map_zip_with(
        "exits",
        probabilities,
        lambda _, outgoing, probability: struct(
            outgoing["moves"].alias("moves"), probability.alias("chance")
        ),
    )
    return groups.select(*keys, explode(results).alias("state", "result")).select(
        *keys, "state", "result.*"
    )


def _iterate_with_joins(
    transitions: DataFrame, keys: Sequence[str], goal: str, steps: int
) -> DataFrame:
    weighted_probability = col("moves") * _next_state_hitting_probability(
        col("next_state"), col("chance"), goal
    )
    aggregations = F.sum("moves").alias("moves"), (
        F.sum(weighted_probability) / F.sum("moves")
    ).alias("chance")
    probabilities = (
        transitions.withColumn("chance", lit(0.0))
        .groupBy(*keys, "state")
        .agg(*aggregations)
    )
    for _ in range(steps - 1):
        next_probabilities = write_through(
            probabilities.select(*keys, col("state").alias("next_state"), "chance")
        )
        joined_df = lookup(
            transitions, next_probabilities, [*keys, "next_state"], match_nulls=True
        )
        probabilities = joined_df.groupBy(*keys, "state").agg(*aggregations)
    return probabilities
