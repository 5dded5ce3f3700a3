"""Detect hot keys from a small sample and salt them to reduce join skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    least,
    lit,
    spark_partition_id,
)

from hirehouse.operators.frames import fits_broadcast, lookup, shuffled_lookup
from hirehouse.session import checkpoint, get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.hirehouse.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

SAMPLE_ROWS_PER_SLICE = 16
SAMPLE_SEED = 1

# A key is hot if its rows would fill two slices.
HOT_KEY_SAMPLE_THRESHOLD = 2 * SAMPLE_ROWS_PER_SLICE

# Caps the hot key broadcast. Each key beyond the limit has under 0.1% of the rows and is joined unsalted.
MAX_SALTED_KEYS = 1_000

# A lookup table is rebroadcast on every use, and concurrent jobs hold their copies in memory at the same time.
MAX_REUSED_BROADCAST_BYTES = 8 * 2**20


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows for a key that justifies a separate task."""
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
        SAMPLE_ROWS_PER_SLICE,
    )


def sample_rows(df: DataFrame, slice_rows: int) -> DataFrame:
    """Sample about ``SAMPLE_ROWS_PER_SLICE`` of every ``slice_rows`` rows."""
    return df.sample(SAMPLE_ROWS_PER_SLICE / slice_rows, SAMPLE_SEED)


def count_sampled_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each key in a sample from :func:`sample_rows`. Only the key columns are read."""
    return (
        sample_rows(df.select(*keys), get_min_slice_rows(df.sparkSession))
        .groupBy(*keys)
        .count()
    )


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task."""
    return (
        not count_sampled_keys(df, keys)
        .filter(col("count") >= HOT_KEY_SAMPLE_THRESHOLD)
        .isEmpty()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    join: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    """Run the lookup ``join`` with hot keys salted, for a raw ``df`` that may contain heavily duplicated rows.

    Duplicates compress so well that adaptive query execution, which detects skew by byte size, can miss them.
    Rows with a hot key are salted by input partition ID, and its rows in ``lookup_df`` are replicated per salt.
    """
    num_salts = least(
        expr(f"count DIV {SAMPLE_ROWS_PER_SLICE}"),
        lit(get_shuffle_partitions(df.sparkSession)),
    )
    hot_key_counts = (
        count_sampled_keys(df, keys)
        .filter(col("count") >= HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(desc("count"))
    )
    hot_keys = checkpoint(
        hot_key_counts.limit(MAX_SALTED_KEYS).select(*keys, num_salts.alias("_ways"))
    )
    if hot_keys.isEmpty():
        return join(df, lookup_df, keys, how, match_nulls)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = lookup(
            input_df, broadcast(hot_keys), keys, match_nulls=True
        ).fillna({"_ways": 1})
        return with_salt_count.withColumn("_salt", salt).drop("_ways")

    partition_salt = spark_partition_id() % col("_ways")
    all_salts = expr("explode(sequence(0, _ways - 1))")
    return join(
        add_salt(df, partition_salt),
        add_salt(lookup_df, all_salts),
        [*keys, "_salt"],
        how,
        match_nulls,
    ).drop("_salt")


def build_reusable_lookup(
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins raw rows to ``lookup_df``.

    The table's size is checked once: a small table is broadcast, and a larger one uses a salted shuffle join.
    """
    if fits_broadcast(lookup_df, MAX_REUSED_BROADCAST_BYTES):
        return lambda df: lookup(df, broadcast(lookup_df), keys, how, match_nulls)
    return lambda df: salted_lookup_join(
        df, lookup_df, keys, how, match_nulls, shuffled_lookup
    )
