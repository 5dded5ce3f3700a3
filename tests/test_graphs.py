"""Tests for the graph, set overlap and random walk operators against brute-force results."""

import random
from collections import defaultdict

import pytest

from hirehouse.operators import overlap, reach
from hirehouse.operators.graphs import connected_components
from hirehouse.operators.hierarchy import summarize_hierarchy
from hirehouse.operators.walks import compute_hitting_probabilities
from hirehouse.session import write_through
from tests.support import assert_rows, create_df


def compute_shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(60)] + [
        (150, node) for node in range(100, 200)
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {
        node: min(compute_shortest_distances(node, neighbours)) for node in neighbours
    }
    components = connected_components(
        create_df(spark, "one long, other long", [*edges, *edges[:9], (5, None)])
    )
    assert_rows(
        components, [(node, root) for node, root in roots.items() if node != root]
    )


def test_hierarchy_with_cycles_and_multiple_parents(spark):
    rng, rows = random.Random(4), []
    for first_node in range(0, 600, 15):
        members = range(first_node, first_node + 15)
        rows += [
            (node, rng.choice([*members, None, -1]))
            for node in [*members, *rng.choices(members, k=first_node % 4)]
        ]
    parents = {
        node: {
            parent
            for child, parent in rows
            if child == node and parent not in (None, -1, node)
        }
        for node, _ in rows
    }
    ancestor_distances = {
        node: compute_shortest_distances(node, parents) for node in parents
    }
    expected = [
        (
            node,
            *min(
                (
                    (depth, ancestor)
                    for ancestor, depth in ancestor_distances[node].items()
                    if not parents[ancestor]
                ),
                default=(None, None),
            ),
            sum(node in parent_ids for parent_ids in parents.values()),
            sum(node in ancestors for ancestors in ancestor_distances.values()) - 1,
        )
        for node in parents
    ]
    assert_rows(
        summarize_hierarchy(create_df(spark, "node long, parent long", rows)), expected
    )


def test_hierarchy_with_long_chain_and_long_cycle(spark):
    size = 2_000
    chain = [(node, node - 1) for node in range(size)]
    cycle = [(size + node, size + (node + 1) % size) for node in range(size)]
    expected = [
        (node, node, 0, int(node < size - 1), size - 1 - node) for node, _ in chain
    ]
    expected += [(node, None, None, 1, size - 1) for node, _ in cycle]
    assert_rows(
        summarize_hierarchy(create_df(spark, "node long, parent long", chain + cycle)),
        expected,
    )


def test_two_parent_chain_does_not_materialize_transitive_closure(spark, monkeypatch):
    size, materialized_dfs = 300, []
    monkeypatch.setattr(
        reach,
        "write_through",
        lambda df: materialized_dfs.append(write_through(df)) or materialized_dfs[-1],
    )
    rows = [(node, node - step) for node in range(size) for step in (1, 2)]
    expected = [
        (node, (node + 1) // 2, 0, min(size - 1 - node, 2), size - 1 - node)
        for node in range(size)
    ]
    assert_rows(
        summarize_hierarchy(create_df(spark, "node long, parent long", rows)), expected
    )
    assert max(df.count() for df in materialized_dfs) < 4 * size


@pytest.mark.parametrize(
    "hub_sets, max_hubs", [(1_000, 100), (8, 100), (2, 5), (0, 100)]
)
def test_top_overlaps_are_exact_regardless_of_hub_thresholds(
    spark, monkeypatch, hub_sets, max_hubs
):
    rng = random.Random(5)
    degrees = [60, 55, 30, 30, 12, *(rng.randint(1, 4) for _ in range(70))]
    rows = [
        (item, member)
        for member, degree in enumerate(degrees)
        for item in rng.sample(range(70), degree)
    ]
    members_by_item = defaultdict(set)
    for item, member in rows:
        members_by_item[item].add(member)
    expected = []
    for item, members in members_by_item.items():
        ranked = sorted(
            (-len(members & other_members), other)
            for other, other_members in members_by_item.items()
            if other != item
        )
        for rank, (neg_overlap, other) in enumerate(ranked[:5], 1):
            if -neg_overlap >= 2:
                expected.append(
                    (
                        item,
                        rank,
                        other,
                        -neg_overlap,
                        -neg_overlap / len(members | members_by_item[other]),
                    )
                )

    monkeypatch.setattr(overlap, "MAX_HUBS", max_hubs)
    monkeypatch.setattr(overlap, "BLOCK_SETS", 16)
    memberships = create_df(
        spark,
        "item long, member long",
        [*rows, *rows[:20], (None, 1), (1, None), (2, None)],
    )
    assert_rows(overlap.find_top_overlaps(memberships, 5, 2, hub_sets), expected)


@pytest.mark.parametrize("max_in_row", [100, 1])
def test_hitting_probabilities_match_for_in_row_and_join_strategies(spark, max_in_row):
    transitions = create_df(
        spark,
        "team long, state string, next_state string, moves long",
        [
            (None, "a", "a", 2),
            (None, "a", "goal", 1),
            (None, "a", "lost", 1),
            (None, "b", "a", 3),
            (1, "a", "b", 5),
            (1, "b", "a", 5),
        ],
    )
    expected = [(None, "a", 4, 1 / 4 + 1 / 8 + 1 / 16), (None, "b", 3, 1 / 4 + 1 / 8)]
    expected += [(1, "a", 5, 0.0), (1, "b", 5, 0.0)]
    assert_rows(
        compute_hitting_probabilities(transitions, ["team"], "goal", 3, max_in_row),
        expected,
    )
