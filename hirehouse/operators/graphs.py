"""Reachability and connected components over edge tables.

For both, the number of iterations grows with the logarithm of the longest path. Each iteration is
written to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct

from hirehouse.operators.frames import shuffled_lookup
from hirehouse.session import write_through


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Return every ``ancestor`` reachable from each ``node``, excluding itself, with the shortest ``distance``.

    ``edges`` has ``node``, ``parent`` and a positive ``distance``; cycles and multiple parents are
    allowed. Each iteration extends the paths with the most hops by all known paths, which doubles the
    number of hops covered.
    """

    def keep_shortest(candidates: DataFrame) -> DataFrame:
        shortest = F.min(struct("distance", "links")).alias("best")
        pairs = (
            candidates.filter("node <> ancestor")
            .groupBy("node", "ancestor")
            .agg(shortest)
        )
        return write_through(pairs.select("node", "ancestor", "best.*"))

    paths = keep_shortest(
        edges.selectExpr("node", "parent AS ancestor", "distance", "1 AS links")
    )
    max_hops = 1
    while True:
        frontier = paths.filter(col("links") == max_hops).selectExpr(
            "node", "ancestor AS via", "distance AS so_far"
        )
        if frontier.isEmpty():
            return paths.drop("links")
        extended = frontier.join(
            paths.withColumnRenamed("node", "via"), "via"
        ).selectExpr(
            "node",
            "ancestor",
            "so_far + distance AS distance",
            f"{max_hops} + links AS links",
        )
        paths = keep_shortest(paths.unionByName(extended))
        max_hops = max_hops * 2


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its component. Roots get no row of their own.

    ``input_edges`` has two columns of nodes. This is the alternating algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the number of edges.
    """
    pairs = input_edges.toDF("one", "other").filter("one <> other")
    edges = write_through(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = write_through(_small_star(_large_star(edges)))
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return shuffled_lookup(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = shuffled_lookup(
        edges, _get_min_neighbours(edges), ["node"], "inner"
    )
    return edges_with_min.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS links), struct(root AS id, false AS links)))"
    )
    violation_flags = endpoints.groupBy("id").agg(
        (bool_or("links") & (count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").isEmpty()
