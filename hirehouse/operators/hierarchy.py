"""Compute depths and descendant counts in a hierarchy that may have cycles and multiple parents.

A full transitive closure would be quadratic for a long chain. Since nearly all nodes have one parent,
the hierarchy is decomposed into trees, each rooted at an *anchor*: a node with no parent or multiple
parents, or one chosen to break a cycle. Within each tree, pointer doubling computes depths and subtree
sizes with one row per node. Reachability between trees is stored as bitsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from hirehouse.operators.frames import lookup, union_all
from hirehouse.operators.ranking import with_running_total
from hirehouse.operators.reach import (
    to_singleton_bitset,
    compute_descendant_sets,
    find_nearest_roots,
)
from hirehouse.session import write_through


def summarize_hierarchy(df: DataFrame) -> DataFrame:
    """Return each ``node``'s nearest root (``top``), ``depth``, and counts of ``children`` and ``descendants``.

    ``df`` has columns ``node`` and ``parent``. Self-references and parents missing from ``node`` are ignored.
    A root is a node without a parent. ``depth`` and ``top`` are null if no root is reachable.
    """
    nodes = df.select("node").distinct()
    edges = write_through(
        lookup(
            df.filter("node <> parent").distinct(),
            nodes.toDF("parent"),
            ["parent"],
            "inner",
        )
    )
    anchored_nodes, jump_tables = _find_anchors(nodes, edges)
    anchors = anchored_nodes.filter("steps = 0").select("anchor", "is_top")
    anchors = write_through(with_running_total(anchors, [], ["anchor"], lit(1), "tree"))
    anchored_nodes = write_through(
        lookup(anchored_nodes, anchors.drop("is_top"), ["anchor"])
    )

    # An exit edge links the tree ``origin`` to its anchor's parent, in another tree or, for a cycle, the same one.
    exit_edges = lookup(
        edges.select(col("node").alias("anchor"), "parent"),
        anchors,
        ["anchor"],
        "inner",
    )
    exit_edges = write_through(
        lookup(
            exit_edges.selectExpr("tree AS origin", "parent AS node"),
            anchored_nodes,
            ["node"],
            "inner",
        )
    )
    tree_edges = exit_edges.selectExpr(
        "origin AS node", "tree AS parent", "steps + 1L AS distance"
    )
    descendant_sets = compute_descendant_sets(
        anchors.selectExpr("tree AS node"), tree_edges
    )
    priorities = descendant_sets.groupBy(col("node").alias("parent")).agg(
        F.sum(bit_count("bits")).alias("promise")
    )
    roots = anchors.filter("is_top")
    nearest_roots = find_nearest_roots(
        roots.selectExpr("tree AS node"), lookup(tree_edges, priorities, ["parent"])
    )
    root_names = roots.selectExpr("tree AS top_tree", "anchor AS top")
    nearest_roots = lookup(
        nearest_roots.toDF("tree", "top_tree", "distance"), root_names, ["top_tree"]
    )
    child_counts = edges.groupBy(col("parent").alias("node")).agg(
        count("*").alias("children")
    )
    return (
        lookup(anchored_nodes, nearest_roots, ["tree"])
        .join(child_counts, "node", "left")
        .join(
            _count_descendants(
                anchored_nodes, jump_tables, exit_edges, descendant_sets
            ),
            "node",
        )
        .selectExpr(
            "node",
            "int(steps + distance) AS depth",
            "top",
            "coalesce(children, 0) AS children",
            "descendants",
        )
    )


def _find_anchors(
    nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's ``anchor`` and ``steps`` to it, plus jump tables of the ancestors 1, 2, 4... steps up.

    The anchor is the node where the single-parent chain ends or, if the chain enters a cycle, the node on it
    with the smallest hash. Each iteration doubles the search distance, until no node finds a better anchor.
    """
    parent_count = count("parent")
    best = col("best")
    self_candidate = struct(
        (parent_count == 1).alias("passable"),
        xxhash64("node").alias("lot"),
        col("node").alias("anchor"),
        lit(0).alias("steps"),
        (parent_count == 0).alias("is_top"),
    )
    only_parent = when(parent_count == 1, F.min("parent"))
    state = write_through(
        union_all([nodes, edges])
        .groupBy("node")
        .agg(only_parent.alias("up"), self_candidate.alias("best"))
    )
    jump_tables = []
    while True:
        candidate = col("best_above").withField(
            "steps", col("best_above.steps") + 2 ** len(jump_tables)
        )
        next_state = write_through(
            lookup(state, state.toDF("up", "up_above", "best_above"), ["up"])
            .withColumns(
                {
                    "up": col("up_above"),
                    "best": least(best, candidate),
                    "moved": candidate < best,
                }
            )
            .drop("up_above", "best_above")
        )
        if next_state.filter("moved").isEmpty():
            return (
                state.select("node", "best.anchor", "best.steps", "best.is_top"),
                jump_tables,
            )
        jump_tables.append(state.select("node", "up"))
        state = next_state.drop("moved")


def _count_descendants(
    anchored_nodes: DataFrame,
    jump_tables: list[DataFrame],
    exit_edges: DataFrame,
    descendant_sets: DataFrame,
) -> DataFrame:
    """Count each node's descendants: its own subtree plus every tree whose anchor can reach that subtree.

    Each node and exit edge emits a token that is propagated once to every ancestor up to its anchor, by
    taking or skipping each jump. Tokens at the same node are aggregated after every jump.
    """
    tokens = union_all([anchored_nodes, exit_edges]).select(
        "origin", "node", "tree", "steps", lit(1).alias("size")
    )
    for level, jump_table in enumerate(jump_tables):
        propagate_expr = f"inline(array(struct(node, steps), struct(up AS node, steps - {2**level} AS steps)))"
        tokens = (
            lookup(tokens, jump_table, ["node"])
            .selectExpr("origin", propagate_expr, "tree", "size")
            .filter("steps >= 0")
            .groupBy("origin", "node", "tree", "steps")
            .agg(F.sum("size").alias("size"))
        )
    tokens = write_through(tokens)
    subtrees = tokens.filter("origin IS NULL")
    trees = subtrees.filter("steps = 0").select(*to_singleton_bitset("tree"), "size")
    tree_sizes = trees.groupBy("block").agg(
        collect_list(struct("bits", "size")).alias("trees")
    )
    descendant_trees = (
        tokens.join(descendant_sets.withColumnRenamed("node", "origin"), "origin")
        .groupBy("node", "tree", "block")
        .agg(bit_or("bits").alias("bits"))
    )
    descendant_trees = lookup(descendant_trees, tree_sizes, ["block"]).selectExpr(
        "node",
        "block = tree DIV 64 AND getbit(bits, int(tree % 64)) = 1 AS has_own_tree",
        "aggregate(trees, 0L, (total, each) -> IF(each.bits & bits = 0, total, total + each.size)) AS tree_size",
    )
    partial_counts = union_all([descendant_trees, subtrees.select("node", "size")])
    # Avoid double counting: if the node's own tree reaches it through a cycle, that tree already includes its subtree.
    subtree_size = when(bool_or("has_own_tree"), 0).otherwise(F.sum("size"))
    return partial_counts.groupBy("node").agg(
        (subtree_size + coalesce(F.sum("tree_size"), lit(0)) - 1).alias("descendants")
    )
