"""Normalization of names, email addresses and phone numbers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

from hirehouse.functions.text import extract_digits, null_if_sentinel

# Placeholder names entered by users, in normalized form.
NAME_PLACEHOLDERS = ("", "n a", "nan", "none", "null", "unknown")

MIN_PHONE_DIGITS = 7

# Letters with a stroke, which Unicode does not decompose.
STROKED_LETTERS = {"đ": "d", "ł": "l", "ø": "o"}


def _build_accent_map() -> dict[str, str]:
    """Map lowercase accented Latin letters to their ASCII base letters."""
    letters = map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    bases = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    return {
        letter: base for letter, base in bases.items() if base.isascii()
    } | STROKED_LETTERS


def canonical_name(name: Column) -> Column:
    """Normalize a name to lowercase words without accents. Placeholders become null."""
    accent_map = _build_accent_map()
    unaccented = translate(
        regexp_replace(lower(name), r"\p{M}", ""),
        "".join(accent_map),
        "".join(accent_map.values()),
    )
    words = regexp_extract_all(unaccented, lit(r"([\p{L}\p{N}]+)"))
    return null_if_sentinel(array_join(words, " "), NAME_PLACEHOLDERS)


def canonical_email(email: Column) -> Column:
    """Lowercase an email address and remove whitespace and any ``+tag``. Values without ``@`` become null."""
    normalized = regexp_replace(lower(email), r"[\s\p{Z}]+|\+[^@]*+(?=@)", "")
    return when(normalized.contains("@"), normalized)


def normalize_phone(phone: Column, home_country: str | None = None) -> Column:
    """Normalize a phone number to digits without the ``00`` prefix. Numbers that are too short become null.

    If ``home_country`` is given, that country code replaces a single leading zero.
    """
    digits = regexp_replace(extract_digits(phone), "^00", "")
    if home_country:
        digits = regexp_replace(digits, "^0", home_country)
    return when(length(extract_digits(phone)) >= MIN_PHONE_DIGITS, digits)


def slip_keys(text: Column) -> Column:
    """Build fuzzy-match keys by hashing ``text`` and each of its single-character deletion variants."""
    positions = sequence(lit(1), length(text) + 1)
    return array_distinct(
        transform(positions, lambda pos: xxhash64(overlay(text, lit(""), pos, 1)))
    )
