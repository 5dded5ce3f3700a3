"""Helpers for referencing columns and combining conditions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, get, isnotnull, lit, when


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or spaces."""
    return col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return all_of(map(isnotnull, columns))


def count_leading(
    items: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count matches among an array's ``size`` items by binary search. All matching items must come first."""
    strides = lit([2**power for power in reversed(range(size.bit_length()))]).cast(
        "array<int>"
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            predicate(get(items, acc + stride - 1)), acc + stride
        ).otherwise(acc),
    )
