"""String cleaning and decoding helpers."""

import string
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from hirehouse.conventions import NULL_SENTINELS


def has_value(text: Column, sentinels: Collection[str] = NULL_SENTINELS) -> Column:
    """Check that ``text`` is neither null nor a sentinel. Never returns null."""
    return text.isNotNull() & ~text.isin(*sentinels)


def null_if_sentinel(
    text: Column, sentinels: Collection[str] = NULL_SENTINELS
) -> Column:
    """Replace values that exactly match a sentinel with null."""
    return when(~text.isin(*sentinels), text)


def decode(code: Column, labels: Mapping[object, str]) -> Column:
    """Map a code to its label, or to null if the code is unknown.

    Accepts integers, strings and floats, since exporters without nullable integers write codes as floats.
    """
    label_map = create_map(
        *(lit(str(part)) for pair in labels.items() for part in pair)
    )
    return try_element_at(label_map, regexp_replace(code.cast("string"), r"\.0\z", ""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")
