"""DataFrame helpers for unions, column validation and lookup joins."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
)

from hirehouse.errors import SchemaMismatchError
from hirehouse.functions.columns import all_of, named, all_not_null
from hirehouse.session import checkpoint

MAX_BROADCAST_BYTES = 256 * 2**20

# Per-field overhead in a row, in bytes.
FIELD_OVERHEAD = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(
    dfs: Mapping[str, DataFrame], column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames, prepending a ``column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(column), "*") for name, df in dfs.items()
    )


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    return df.select(*columns).filter(all_not_null(*columns)).distinct()


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> None:
    """Raise :class:`SchemaMismatchError` if any ``columns`` are missing from ``df``, naming them and ``table``."""
    existing = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in existing]
    if missing:
        raise SchemaMismatchError(
            f"Table {table} lacks the columns {', '.join(missing)}"
        )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df``, erring on the high side."""
    row_json = to_json(struct(*map(named, df.columns)))
    return coalesce(
        F.sum(octet_length(row_json) + FIELD_OVERHEAD * len(df.columns)), lit(0)
    )


def fits_broadcast(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Scan ``df`` and return whether its estimated size is within both the broadcast limit and ``max_bytes``."""
    return df.agg(total_bytes(df)).first()[0] <= min(max_bytes, MAX_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, estimate its size, and add a broadcast hint if it is small enough.

    Adaptive query execution would also detect this, but only after starting to shuffle the other side.
    """
    checkpointed = checkpoint(df)
    return broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A table that was just aggregated by the join key does not, so a plain join would
    leave the hot key in one task. Null-safe equality partitions by different expressions than
    grouping does, which forces a separate shuffle of the lookup table and enables the split.
    """
    if not match_nulls:
        table = table.filter(all_not_null(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a ``table`` that grows with the input, so that neither side is broadcast.

    Spark chooses a broadcast based on compressed size, but the rows take many times that in driver memory.
    """
    return table.hint("merge")


def shuffled_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Run :func:`lookup` with :func:`prevent_broadcast` applied to ``table``, regardless of its estimated size."""
    return lookup(rows, prevent_broadcast(table), keys, how, match_nulls)


def skewed_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left outer equi-join in which either side may have skewed keys.

    Spark can split skewed partitions on both sides of an inner join but only on the left of a left
    outer join, so matched and unmatched rows are computed separately.
    """
    matched = left.join(right, list(keys))
    unmatched = lookup(left, right.select(*keys).distinct(), keys, "left_anti")
    return union_all([matched, unmatched])
