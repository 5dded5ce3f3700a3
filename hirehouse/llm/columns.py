"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    transform,
    when,
)

from hirehouse.functions.columns import count_leading, named

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(named(column).cast("string"), lit(""))


def word_count(column: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan of an array: running sums, or running maxima with ``F.greatest``.

    The stride doubles on every pass, so the scan takes O(n log n) steps. Appending to an
    accumulator would copy it n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(items))) - 1), items, scan_step
        )

    return let(values, scan)


def count_edges_up_to(value: Column, edges: Column, num_edges: int) -> Column:
    """Count the ascending bin ``edges`` that are at most ``value`` using binary search, returning 0 for null."""
    return count_leading(edges, num_edges, lambda edge: edge <= value)
