"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source to derive a target size and sampling rate. Each document is emitted
``floor(rate)`` times, plus once more if a hash of its id is below the fractional part of the rate. Sampling
is deterministic for a given seed, regardless of partitioning or task retries. Sources are never collected
into Python, whatever their cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hirehouse.functions.columns import named
from hirehouse.operators.frames import fits_broadcast, lookup
from hirehouse.operators.hot_keys import salted_lookup_join
from hirehouse.operators.ranking import with_running_total
from hirehouse.session import write_through

# Number of hash bits that a double can represent exactly.
DRAW_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is the output-to-input size ratio; ``max_repeats`` caps each source's sampling rate."""

    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"

    def __post_init__(self):
        if self.budget < 0 or self.max_repeats <= 0:
            raise ValueError(
                "The budget must not be negative, and max_repeats must be positive"
            )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2), source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select(named(source_column).alias("source")).distinct()
    ranked_df = with_running_total(sources, [], ["source"], lit(1), "rank")
    weights = lit([float(weight) for weight in cycle])
    return ranked_df.select(
        "source",
        get(weights, ((col("rank") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's sampling plan: id, source, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. The budget is allocated by weight, and any shortfall
    from a capped source is redistributed to the others. Null is a valid source. A source with no positive
    weight or zero size gets target 0 and no copies; multiple weights for a source are summed. Null sizes
    count as 0. Rows with the same id get the same random draw, and rows with a null id are hashed by size.
    Other columns are ignored, and empty input gives empty output.
    """
    input_df = write_through(docs.select(*_input_columns(size, config)))
    return _with_copies(input_df, weights, config).select(
        col("id").alias(config.id_column),
        col("source").alias(config.source_column),
        *("size", "source_size", "target", "rate", "copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its ``copies`` count from :func:`plan_mix`, preserving all columns."""
    input_df = docs.select(
        *_input_columns(size, config), struct(*map(named, docs.columns)).alias("row")
    )
    exploded_df = _with_copies(input_df, weights, config).selectExpr(
        "row", "explode(array_repeat(true, int(copies)))"
    )
    return exploded_df.select("row.*")


def _input_columns(size: Column, config: MixConfig) -> list[Column]:
    doc_id = named(config.id_column)
    size = greatest(size.cast("long"), lit(0))
    row_hash = xxhash64(lit(config.seed), doc_id, when(doc_id.isNull(), size))
    draw = shiftrightunsigned(row_hash, 64 - DRAW_BITS) / 2**DRAW_BITS
    return [
        doc_id.alias("id"),
        named(config.source_column).alias("source"),
        size.alias("size"),
        draw.alias("draw"),
    ]


def _with_copies(df: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    rates = _compute_sampling_rates(df, weights, config)
    if fits_broadcast(rates):
        joined_df = lookup(df, broadcast(rates), ["source"], match_nulls=True)
    else:
        joined_df = salted_lookup_join(df, rates, ["source"], match_nulls=True)
    base_copies = floor("rate")
    return joined_df.withColumn(
        "copies", base_copies + (col("draw") < col("rate") - base_copies).cast("long")
    )


def _compute_sampling_rates(
    df: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    source_sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    valid_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = write_through(
        lookup(source_sizes, valid_weights, ["source"], match_nulls=True).fillna(
            {"weight": 0.0}
        )
    )

    size = col("source_size")
    allocation = col("weight") * _solve_size_per_weight(sources, config)
    rate = when(size > 0, least(allocation / size, lit(config.max_repeats))).otherwise(
        0.0
    )
    return sources.select(
        "source",
        size,
        least(allocation, size * config.max_repeats).alias("target"),
        rate.alias("rate"),
    )


def _solve_size_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Solve for the target size per unit weight at which the budget is met or every source is capped.

    Each iteration redistributes the remaining budget across uncapped sources. This is Newton's method on
    a concave function, so it converges in a few iterations.
    """
    capacity = col("source_size") * config.max_repeats
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= capacity
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
