"""Sorting, ranking, top-N selection and exact quantiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)

from hirehouse.operators.ordered import OrderedGroups
from hirehouse.session import checkpoint

GROUP_SIZE_COLUMN = "group_size"


def sort_across_partitions(
    df: DataFrame, order_by: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Sort ``df`` globally by ``order_by``, ascending with nulls last.

    Unlike ``orderBy``, this spreads tied rows across adjacent partitions using their input partition ID.
    """
    sort_cols = [asc_nulls_last(name) for name in order_by]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([partitions] if partitions else []), *sort_cols, "_origin"
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).drop("_origin")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task sends at most ``top_n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    running_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Checkpoint ``df`` and add the running sum of ``amount`` per group. With no keys, all rows form one group."""
    checkpointed_df = checkpoint(df if keys else df.withColumn("_everything", lit(0)))
    groups = OrderedGroups(checkpointed_df, keys or ["_everything"], order_by)
    return groups.with_running_total(amount, running_col, total_col).drop("_everything")


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> GroupedData:
    """Rank each group's distinct non-null values, adding their count (``_ties``) and max rank (``_last_rank``)."""
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_ties"))
    )
    ranked_df = with_running_total(
        value_counts, keys, [value_col], col("_ties"), "_last_rank", GROUP_SIZE_COLUMN
    )
    return ranked_df.groupBy(*keys, GROUP_SIZE_COLUMN)


def _value_at_rank(value_col: str, rank: Column) -> Column:
    last_rank = col("_last_rank")
    return F.max(
        when(rank.between(last_rank - col("_ties") + 1, last_rank), col(value_col))
    )


def get_values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's ``group_size`` and its non-null values at the given 1-based ranks.

    Each rank is an expression over the keys and ``group_size``. An out-of-range rank yields null.
    """
    return _rank_distinct_values(df, keys, value_col).agg(
        *(_value_at_rank(value_col, rank).alias(name) for name, rank in ranks.items())
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``group_size``, ``mean`` and exact quantiles, interpolated at ``p * (n - 1)``.

    Spark's ``percentile`` gives the same result but holds all values of a group in the memory of one task.
    """

    def interpolate_quantile(probability: float) -> Column:
        position = (col(GROUP_SIZE_COLUMN) - 1) * probability
        lower = _value_at_rank(value_col, floor(position) + 1)
        upper = _value_at_rank(value_col, ceil(position) + 1)
        return lower + (position - floor(position)) * (upper - lower)

    mean = F.sum(col(value_col) * col("_ties")) / col(GROUP_SIZE_COLUMN)
    quantiles = (
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    )
    return _rank_distinct_values(df, keys, value_col).agg(
        mean.alias("mean"), *quantiles
    )
