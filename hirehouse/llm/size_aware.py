"""Candidate generation: find blocks of indexed sets that may share at least two elements with a probe set.

Implements the size-aware overlap join from Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018). *Small* sets are joined on their two-element subsets, which are few in number and
stay selective even when every individual element is frequent. Pairs involving a *large* set are found by
scanning each element's posting list and counting matches. The size boundary between small and large is
chosen to minimise cost; it affects performance only, never which matches are found.

Posting lists reference blocks rather than individual sets, so they stay short when many sets are similar. Sets
in the same resolved cluster (``crowd``) are already known to match, so they skip each other's postings.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    log2,
    xxhash64,
)

from hirehouse.operators.frames import lookup

SUBSET_SIZE = 2

# Costs are aggregated by size class, so at most 31 times this many rows are collected for any input.
CLASSES_PER_DOUBLING = 4


def find_candidate_blocks(
    probes: DataFrame, indexed: DataFrame, size_boundary: int | None = None
) -> DataFrame:
    """Pair each probe ``node`` with every ``block`` outside its cluster that has a set sharing two of its elements.

    ``probes`` has a ``node`` column and ``indexed`` has a ``block`` column. Both have ``elements`` in the same
    global order, a ``length`` that classifies the set as small (at most ``size_boundary``) or large, and a
    nullable cluster id, ``crowd``. The result may contain duplicates and false positives.
    """
    if size_boundary is None:
        size_boundary = choose_size_boundary(
            probes, indexed.withColumn("block", coalesce("crowd", "block"))
        )
    is_large = col("length") > size_boundary

    subset_index = _explode_subsets(
        indexed.filter(~is_large), "block", "crowd"
    ).distinct()
    subset_candidates = _probe_index(
        _explode_subsets(probes.filter(~is_large), "node", "crowd"),
        subset_index,
        "subset",
    )

    postings = _explode_postings(indexed, "block", "crowd")
    element_index = postings.groupBy("element", "block", "crowd").agg(
        bool_or(is_large).alias("has_large")
    )
    element_matches = _probe_index(
        _explode_postings(probes, "node", "crowd"), element_index, "element"
    ).filter(is_large | col("has_large"))
    scan_candidates = (
        element_matches.groupBy("node", "block")
        .count()
        .filter(col("count") >= SUBSET_SIZE)
    )

    return subset_candidates.select("node", "block").union(
        scan_candidates.select("node", "block")
    )


def choose_size_boundary(probes: DataFrame, indexed: DataFrame) -> int:
    """Return the boundary that minimises subsets enumerated for small sets plus postings scanned for large sets."""
    posting_counts = (
        _explode_postings(indexed, "block")
        .groupBy("element")
        .agg(count_distinct("block").alias("scanning"))
    )
    scan_costs = lookup(
        _explode_postings(probes, "node"), posting_counts, ["element"], "inner"
    ).select("length", "scanning")
    subset_costs = (
        probes.select("length", "elements")
        .union(indexed.select("length", "elements"))
        .selectExpr("length", "size(elements) / 2 * (size(elements) - 1) AS subsets")
    )
    size_classes = sorted(
        scan_costs.unionByName(subset_costs, allowMissingColumns=True)
        .fillna(0)
        .groupBy(ceil(CLASSES_PER_DOUBLING * log2("length")))
        .agg(
            F.max("length").alias("longest"),
            (F.sum("scanning") - F.sum("subsets")).alias("saving"),
        )
        .select("longest", "saving")
        .collect()
    )
    boundaries = [0, *(row.longest for row in size_classes)]
    savings = list(accumulate((row.saving for row in size_classes), initial=0))
    return boundaries[savings.index(max(savings))]


def _probe_index(probes: DataFrame, index: DataFrame, join_key: str) -> DataFrame:
    """Join probes to postings on ``join_key``, matching clusters first to skip each probe's own cluster."""
    cluster_matches = lookup(
        probes.withColumnRenamed("crowd", "own"),
        index.select(join_key, "crowd").distinct(),
        [join_key],
        "inner",
    )
    return lookup(
        cluster_matches.filter("(own = crowd) IS NOT TRUE"),
        index,
        [join_key, "crowd"],
        "inner",
        match_nulls=True,
    )


def _explode_postings(sets: DataFrame, *id_columns: str) -> DataFrame:
    return sets.select(*id_columns, "length", explode("elements").alias("element"))


def _explode_subsets(sets: DataFrame, *id_columns: str) -> DataFrame:
    return (
        sets.selectExpr(
            *id_columns, "elements", "posexplode(elements) AS (place, later)"
        )
        .selectExpr(
            *id_columns, "later", "explode(slice(elements, 1, place)) AS earlier"
        )
        .select(*id_columns, xxhash64("earlier", "later").alias("subset"))
    )
