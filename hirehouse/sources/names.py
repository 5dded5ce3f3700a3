"""Validate and sanitize names for use as folders, catalog tables and Avro records or fields."""

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

from hirehouse.errors import SchemaMismatchError

LABEL_PATTERN = r"[\w.-]+"


def is_plain(name: str) -> bool:
    """Return whether ``name`` is non-empty and contains only ASCII letters, digits and underscores."""
    return bool(re.fullmatch(r"\w+", name, re.ASCII))


def validate_name(name: str) -> str:
    """Validate that ``name`` is a plain identifier, which prevents path traversal, and return it."""
    if not is_plain(name):
        raise ValueError(
            f"{name!r} is not a plain name; use letters, digits and underscores"
        )
    return name


def validate_label(label: str) -> str:
    """Validate that ``label``, such as a batch ID or a date, is safe to use in a folder name, and return it."""
    if not re.fullmatch(LABEL_PATTERN, label, re.ASCII):
        raise ValueError(
            f"{label!r} is not a plain label; use letters, digits, dots, dashes and underscores"
        )
    return label


def sanitize_names(names: Iterable[str]) -> dict[str, str]:
    """Map source names to sanitized names, e.g. ``Job Offers`` to ``Job_Offers`` and ``2fa`` to ``n2fa``."""
    name_mapping = {name: _sanitize_name(name) for name in names}
    name_counts = Counter(sanitized.lower() for sanitized in name_mapping.values())
    collisions = [
        name
        for name, sanitized in name_mapping.items()
        if name_counts[sanitized.lower()] > 1
    ]
    if collisions:
        raise SchemaMismatchError(
            f"These names cannot be told apart once stored: {', '.join(collisions)}"
        )
    return name_mapping


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Sanitize the column names of ``df``, appending underscores to any that collide with an earlier column."""
    used_names: dict[str, str] = {}
    for name in map(_sanitize_name, df.columns):
        while name.lower() in used_names:
            name += "_"
        used_names[name.lower()] = name
    return df.toDF(*used_names.values())


def _sanitize_name(name: str) -> str:
    return re.sub(r"^(?=\d)", "n", re.sub(r"\W", "_", name, flags=re.ASCII))
