"""Partitioning of a corpus into equal-sized shards along a Hilbert curve over its metadata columns.

Rows that are close on the curve are close in every dimension, so a filter on any dimension prunes most
shards, files and row groups. Shard boundaries are found by sorting only keys and sizes, in range partitions
that can split a skewed cell like any other. Texts are shuffled once, and only when writing.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    get,
    isnull,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from hirehouse.functions.columns import named
from hirehouse.llm.columns import count_edges_up_to, unused_column_name, text_or_empty
from hirehouse.llm.hilbert import Curve, fit_curve, to_sorted_array_literal
from hirehouse.operators.ranking import sort_across_partitions
from hirehouse.session import write_through

# Cell and shard boundaries are sent to every task, so cap how many there can be.
MAX_BITS = 16
MAX_SHARDS = 2**20

# Within a cell, sort by checksum to colocate identical texts, then by id.
SORT_KEYS = ["curve_index", "text_crc32", "id"]


@dataclass(frozen=True)
class ShardLayout:
    """Sharding config: the number of ``shards`` and the curve's ``dimensions``, each quantised to ``bits`` bits."""

    dimensions: Sequence[str]
    shards: int
    bits: int = 8
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if not (0 < self.shards <= MAX_SHARDS and 0 < self.bits <= MAX_BITS):
            raise ValueError(
                f"A layout has from 1 to {MAX_SHARDS} shards and from 1 to {MAX_BITS} bits"
            )


def assign_shards(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return each row's id, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and zero-based ``slot`` in the shard.

    ``size`` is the text's UTF-8 byte length plus one, with null treated as empty. Shard sizes differ from the
    mean by at most the size of the largest row, so a shard may be empty if rows are few or very large. Null
    dimension values map to the lowest cell, null ids sort last, and duplicate rows get separate slots. Other
    columns are ignored, and empty input gives empty output.
    """
    sharded_df = write_through(
        _split_into_shards(
            docs, layout, fit_curve(docs, layout.dimensions, layout.bits)
        )
    )
    first_ranks = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return sharded_df.join(broadcast(first_ranks), "shard").select(
        col("id").alias(layout.id_column),
        *("size", "text_crc32", "curve_index", "shard"),
        (col("rank") - col("first_rank")).alias("slot"),
    )


def write_shards(docs: DataFrame, layout: ShardLayout, path: str) -> DataFrame:
    """Write ``docs`` to the new directory ``path`` as Parquet, partitioned by shard and sorted in curve order.

    Assignment matches :func:`assign_shards`, except that duplicate rows stay together. Partition directories
    are named ``shard=N``, with underscores added if the name collides with a column. Returns a manifest
    for partition pruning, with each shard's ``n_rows`` and the ``min_`` and ``max_`` of every dimension.
    """
    curve = fit_curve(docs, layout.dimensions, layout.bits)
    sort_key = struct(
        "curve_index", "text_crc32", isnull("id").alias("has_no_id"), "id"
    )
    boundaries, n_boundaries = to_sorted_array_literal(
        _split_into_shards(docs, layout, curve)
        .groupBy("shard")
        .agg(F.min(sort_key).alias("first"))
    )

    sorted_df = sort_across_partitions(
        _with_sort_keys(
            docs, layout, curve, struct(*map(named, docs.columns)).alias("row")
        ),
        SORT_KEYS,
    )
    shard_column = unused_column_name(docs, "shard")
    sort_column = unused_column_name(docs, "_position")
    shard_id = get(
        boundaries["shard"],
        count_edges_up_to(sort_key, boundaries["first"], n_boundaries) - 1,
    )
    sharded_df = (
        sorted_df.select(
            "row.*", shard_id.alias(shard_column), sort_key.alias(sort_column)
        )
        .sortWithinPartitions(shard_column, sort_column)
        .drop(sort_column)
    )
    sharded_df.write.partitionBy(shard_column).parquet(path)

    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    min_max_aggs = (
        agg_fn(named(name)).alias(f"{prefix}_{name}")
        for name in layout.dimensions
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    )
    return written_df.groupBy(col(shard_column).alias("shard")).agg(
        count("*").alias("n_rows"), *min_max_aggs
    )


def _with_sort_keys(
    docs: DataFrame, layout: ShardLayout, curve: Curve, payload: Column
) -> DataFrame:
    index_column = unused_column_name(docs, "_curve_index")
    return curve.with_index(docs, index_column).select(
        col(index_column).alias("curve_index"),
        crc32(text_or_empty(layout.text_column).cast("binary")).alias("text_crc32"),
        named(layout.id_column).alias("id"),
        payload,
    )


def _split_into_shards(docs: DataFrame, layout: ShardLayout, curve: Curve) -> DataFrame:
    """Return each row's sort keys, ``size``, ``rank`` and the ``shard`` whose byte range contains its midpoint.

    Each task sorts one range partition (``run``) of the curve. Per-partition totals give the starting offsets.
    """
    size = octet_length(text_or_empty(layout.text_column)).cast("long") + 1
    sorted_df = sort_across_partitions(
        write_through(_with_sort_keys(docs, layout, curve, size.alias("size"))),
        SORT_KEYS,
    )
    partitioned_df = write_through(
        sorted_df.withColumns(
            {"run": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_offsets = (
        partitioned_df.groupBy("run")
        .agg(F.sum("size").alias("bytes"), count("*").alias("n_rows"))
        .selectExpr(
            "run",
            "sum(bytes) OVER (ORDER BY run) - bytes AS bytes_before",
            "sum(n_rows) OVER (ORDER BY run) - n_rows AS rows_before",
            "sum(bytes) OVER () AS total",
        )
    )
    partition_window = Window.partitionBy("run").orderBy("place")
    cumulative_df = partitioned_df.join(
        broadcast(partition_offsets), "run"
    ).withColumns(
        {
            "through": col("bytes_before") + F.sum("size").over(partition_window),
            "rank": col("rows_before") + row_number().over(partition_window),
        }
    )
    shard_id = expr(
        f"int(CAST(2 * through - size AS DECIMAL(20)) * {layout.shards} DIV (2 * total))"
    )
    return cumulative_df.select(*SORT_KEYS, "size", "rank", shard_id.alias("shard"))
