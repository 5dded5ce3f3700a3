"""Link dense clusters of near duplicates without pairwise comparisons.

A cluster's *centre* is the set of shingles present in most of its members. Two sets containing ``a`` and ``b``
of a centre's ``c`` shingles share at least ``a + b - c``. If that lower bound meets the threshold they are
guaranteed to match, so a cluster of any size is resolved with one comparison per member.

Cluster assignment affects only performance. Unassigned sets go through the regular join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    lit,
    mode,
    size,
    sort_array,
    xxhash64,
)

from hirehouse.llm.shingles import Similarity
from hirehouse.operators.frames import lookup
from hirehouse.operators.hot_keys import salted_lookup_join
from hirehouse.session import write_through

# A set is assigned to a cluster by this many of its smallest shingle hashes, so an edit rarely changes the result.
NUM_MINHASHES = 16

# Minimum cluster size. Smaller groups are cheaper to compare in a tile.
MIN_CROWD = 100


def resolve_dense_clusters(
    sets: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return each resolved ``node`` with its cluster (``crowd``), the cluster's minimum node (``root``) and ``partners``.

    ``sets`` has ``node``, ``size``, ``weight`` and ``core``. ``partners`` is the total weight of the other members.
    With ``count_links``, a member must match all other members. Otherwise it only has to match the most
    central one, which resolves clusters with up to twice the radius.
    """
    clustered = write_through(sets.join(_assign_clusters(sets), "node"))
    if clustered.isEmpty():
        return clustered.selectExpr(
            "node", "crowd", "node AS root", "weight AS partners"
        )

    # Margins are linear, so a pair's margin is at least the mean of its two sets' margins.
    overlap = 2 * size(array_intersect("core", "centre")).cast("long") - size("centre")
    margin = similarity.margin(overlap, col("size"), col("size")).alias("margin")
    with_centres = salted_lookup_join(
        clustered, _compute_cluster_centres(clustered), ["crowd"], "inner"
    )
    margins = write_through(with_centres.select("node", "crowd", "weight", margin))

    min_margin = lit(0) if count_links else -F.max("margin")
    thresholds = margins.groupBy("crowd").agg(min_margin.alias("least_margin"))
    members = lookup(margins, thresholds, ["crowd"], "inner").filter(
        "margin >= least_margin"
    )
    totals = members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    return lookup(members, totals, ["crowd"], "inner").selectExpr(
        "node", "crowd", "root", "total - weight AS partners"
    )


def _assign_clusters(sets: DataFrame) -> DataFrame:
    """Assign a cluster to each ``node`` whose minhashes are mostly frequent. Each votes for its minimum node."""
    minhashes = sets.select(
        "node", F.slice(sort_array("core"), 1, NUM_MINHASHES).alias("lowest")
    ).selectExpr("node", "size(lowest) AS ballots", "explode(lowest) AS shingle")
    frequent_hashes = (
        minhashes.groupBy("shingle")
        .agg(xxhash64(F.min("node")).alias("crowd"), count("*").alias("holders"))
        .filter(col("holders") >= MIN_CROWD)
    )
    return (
        lookup(minhashes, frequent_hashes, ["shingle"], "inner")
        .groupBy("node", "ballots")
        .agg(
            mode("crowd", deterministic=True).alias("crowd"),
            count("*").alias("popular"),
        )
        .filter(2 * col("popular") > col("ballots"))
        .select("node", "crowd")
    )


def _compute_cluster_centres(members: DataFrame) -> DataFrame:
    """Compute each cluster's ``centre``, whose size is less than twice the mean core size of its members."""
    shingle_counts = (
        members.select("crowd", explode("core").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    cluster_sizes = members.groupBy("crowd").agg(count("*").alias("members"))
    majority_shingles = lookup(
        shingle_counts, cluster_sizes, ["crowd"], "inner"
    ).filter("2 * count > members")
    return majority_shingles.groupBy("crowd").agg(
        collect_list("shingle").alias("centre")
    )
