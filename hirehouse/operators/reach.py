"""Compute reachability and nearest roots in a graph with contiguous node IDs, without a row per node pair.

Node sets are stored as bitsets: each row has a ``block`` of 64 IDs and the ``bits`` of the members in that block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    expr,
    lit,
    struct,
)

from hirehouse.operators.frames import lookup
from hirehouse.session import write_through


def to_singleton_bitset(id_col: str) -> list[Column]:
    """Return the ``block`` and ``bits`` columns of a bitset containing only the node in ``id_col``."""
    return [
        expr(f"{id_col} DIV 64 AS block"),
        expr(f"shiftleft(1L, int({id_col} % 64)) AS bits"),
    ]


def compute_descendant_sets(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a bitset for each ``node`` containing itself and its descendants via ``edges`` (``node``, ``parent``).

    Each iteration merges in the sets of a set's members, 64 members at a time, doubling the path length covered.
    """

    def merge_bitsets(df: DataFrame) -> tuple[DataFrame, int]:
        bitsets = write_through(
            df.groupBy("node", "block").agg(bit_or("bits").alias("bits"))
        )
        return bitsets, bitsets.agg(F.sum(bit_count("bits"))).first()[0]

    bitsets, size = merge_bitsets(
        nodes.select("node", *to_singleton_bitset("node")).union(
            edges.select("parent", *to_singleton_bitset("node"))
        )
    )
    while True:
        members_by_block = (
            bitsets.select(
                *to_singleton_bitset("node"),
                col("block").alias("far_block"),
                col("bits").alias("far_bits"),
            )
            .groupBy("block", "far_block")
            .agg(collect_list(struct("bits", "far_bits")).alias("members"))
        )
        reachable_expr = "aggregate(members, 0L, (found, each) -> IF(each.bits & bits = 0, found, found | each.far_bits))"
        expanded = lookup(bitsets, members_by_block, ["block"], "inner").selectExpr(
            "node", "far_block", reachable_expr
        )
        previous_size, (bitsets, size) = size, merge_bitsets(
            expanded.toDF(*bitsets.columns).filter("bits <> 0")
        )
        if size == previous_size:
            return bitsets


def find_nearest_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest root (``top``) and its ``distance`` for each ``node`` that can reach any of ``roots``.

    Ties are broken by the smallest root ID. ``edges`` has ``node``, ``parent``, a positive ``distance`` and a
    heuristic priority, ``promise``. Uses policy iteration: each node selects one edge, the resulting paths are
    evaluated, and nodes switch to a better edge until none improves. The heuristic only affects convergence speed.
    """
    initial_edge = F.max(struct("promise", "parent", "distance")).alias("link")
    selected_edges = (
        edges.groupBy("node")
        .agg(initial_edge)
        .select("node", "link.parent", "link.distance")
    )
    while True:
        resolved = _resolve_roots(roots, selected_edges)
        candidates = lookup(
            edges, resolved.toDF("parent", "top", "rest"), ["parent"], "inner"
        )
        path = struct(expr("distance + rest AS total"), "top", "parent", "distance")
        best_paths = write_through(
            candidates.groupBy("node")
            .agg(F.min(path).alias("way"))
            .select("node", "way.*")
        )
        if best_paths.select("node", "top", "total").subtract(resolved).isEmpty():
            return resolved
        selected_edges = best_paths.select("node", "parent", "distance")


def _resolve_roots(roots: DataFrame, selected_edges: DataFrame) -> DataFrame:
    """Use pointer doubling to find the root (``top``) and ``distance`` of each node whose path reaches a root."""
    paths = write_through(
        roots.selectExpr(
            "node", "node AS parent", "0L AS distance", "true AS arrived"
        ).union(selected_edges.withColumn("arrived", lit(False)))
    )
    unresolved_count = paths.filter("NOT arrived").count()
    while unresolved_count:
        parent_paths = paths.toDF("parent", "far", "rest", "arrived")
        extended_paths = lookup(
            paths.drop("arrived"), parent_paths, ["parent"], "inner"
        )
        paths = write_through(
            extended_paths.selectExpr(
                "node", "far AS parent", "distance + rest AS distance", "arrived"
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT arrived").count()
        if unresolved_count == previous_count:
            break
    return paths.filter("arrived").selectExpr("node", "parent AS top", "distance")
