"""Exact verification of candidate pairs in tiles of bounded size.

A *block* is a bounded group of indexed sets that are likely to be similar. A *tile* pairs a block with
a bounded partition of the sets that probe it. Each task computes a tile's overlaps by matrix multiplication and
returns one row per matched set, so the pairs in a near-duplicate cluster are never materialised as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, pmod, xxhash64

from hirehouse.llm.shingles import Similarity
from hirehouse.operators.frames import lookup

# A set's load is its shared shingle count plus a fixed overhead, so a load limit bounds both shingles and sets.
SET_OVERHEAD = 128
BLOCK_LOAD = 2**17
VISITOR_LOAD = 2**19

# Maximum number of shingles per matrix multiplication.
MATRIX_COLUMNS = 1024


def with_blocks(indexed: DataFrame) -> DataFrame:
    """Add a ``block`` column, hashing each ``anchor``'s sets into as many blocks as their ``core_size`` requires."""
    joined_df = lookup(
        indexed, _count_partitions(indexed, "anchor", BLOCK_LOAD), ["anchor"], "inner"
    )
    return joined_df.select(
        *indexed.columns,
        xxhash64("anchor", pmod(xxhash64("node"), "parts")).alias("block"),
    )


def verify_candidates(
    candidates: DataFrame, indexed: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each matched ``node`` per tile, with the total ``weight`` of its matches and its component's ``root``.

    ``candidates`` has columns ``node``, ``block`` and ``core_size``; ``indexed`` has ``node`` and ``block``;
    ``sets`` has ``node``, ``size``, ``weight`` and ``core``. A pair is counted only where the larger set
    probes the smaller, which happens in exactly one tile.
    """
    partition_counts = _count_partitions(candidates, "block", VISITOR_LOAD)
    probe_side = lookup(candidates, partition_counts, ["block"], "inner").selectExpr(
        "node", "block", "pmod(xxhash64(node, block), parts) AS part", "true AS visits"
    )
    indexed_side = lookup(indexed, partition_counts, ["block"], "inner").selectExpr(
        "node", "block", "explode(sequence(0, parts - 1)) AS part", "false AS visits"
    )
    tile_assignments = (
        probe_side.union(indexed_side)
        .groupBy("node", "block", "part")
        .agg(
            bool_or("visits").alias("visits"), bool_or(~col("visits")).alias("resides")
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, similarity)

    tiles = tile_assignments.join(sets, "node").groupBy("block", "part")
    return tiles.applyInArrow(verify_tile, "node long, root long, partners long")


def _count_partitions(sets: DataFrame, key: str, target_load: int) -> DataFrame:
    return sets.groupBy(key).agg(
        ceil(F.sum(col("core_size") + SET_OVERHEAD) / target_load).alias("parts")
    )


def _links_in_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
    node, size, weight, is_probe, is_indexed = (
        tile[name].to_numpy()
        for name in ("node", "size", "weight", "visits", "resides")
    )
    probe_rows = np.flatnonzero(is_probe)
    indexed_rows = np.flatnonzero(is_indexed)
    overlaps = _count_overlaps(tile["core"].combine_chunks(), probe_rows, indexed_rows)
    is_match = similarity.links(
        overlaps, size[probe_rows, None], size[indexed_rows]
    ) & (probe_rows[:, None] > indexed_rows)

    match_weights = np.zeros(len(node), np.int64)
    match_weights[probe_rows] += is_match @ weight[indexed_rows]
    match_weights[indexed_rows] += weight[probe_rows] @ is_match
    rows, columns = np.nonzero(is_match)
    root = node[_label_components(len(node), probe_rows[rows], indexed_rows[columns])]
    return pa.table({"node": node, "root": root, "partners": match_weights}).filter(
        match_weights > 0
    )


def _count_overlaps(
    shingle_sets: pa.ListArray, probe_rows: np.ndarray, indexed_rows: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe set shares with each indexed set. Self-pairs may be undercounted."""
    shingle_codes = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_codes) > 1
    shared_positions = np.flatnonzero(is_shared[shingle_codes])
    shared_positions = shared_positions[np.argsort(shingle_codes[shared_positions])]
    rows = pc.list_parent_indices(shingle_sets).to_numpy()[shared_positions]
    columns = (np.cumsum(is_shared) - 1)[shingle_codes[shared_positions]]

    overlaps = np.zeros((len(probe_rows), len(indexed_rows)), np.int64)
    n_columns = is_shared.sum()
    for column_offset in range(0, n_columns, MATRIX_COLUMNS):
        start, end = columns.searchsorted(
            [column_offset, column_offset + MATRIX_COLUMNS]
        )
        incidence = np.zeros(
            (len(shingle_sets), min(MATRIX_COLUMNS, n_columns - column_offset)),
            np.float32,
        )
        incidence[rows[start:end], columns[start:end] - column_offset] = 1
        overlaps += (incidence[probe_rows] @ incidence[indexed_rows].T).astype(np.int64)
    return overlaps


def _label_components(n_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given edges ``(one[i], other[i])``."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[one] != labels[other]).any():
        one = one[labels_differ]
        other = other[labels_differ]
        np.minimum.at(
            labels,
            np.maximum(labels[one], labels[other]),
            np.minimum(labels[one], labels[other]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
