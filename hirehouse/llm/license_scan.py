"""Recognising licences by their sentences.

The method is that of German, Manabe and Inoue, "A sentence-matching method for automatic license
identification of source code files" (2010). Sentences are normalised and mapped to identifiers, and
ordered rules are matched against the sequence of identifiers. It is one projection of built-in functions.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hirehouse.llm.columns import let, unused_column_name, text_or_empty
from hirehouse.llm.license_rules import (
    CATEGORIES,
    COMMON_LICENSES,
    LicenseCatalogue,
    LicenseRule,
)

# Notices are wrapped over lines, so only full stops and blank lines close a sentence. "v. 2.0" does not.
SENTENCE_END = r"\.(?<!\bv\.)\s+|\n\s*\n"

# Applied in order to a lower-cased sentence.
NORMALISATION = (
    (r"[^\p{L}\p{N}]+", " "),
    ("licence", "license"),
    (r"gplv(?=\d)", "gpl "),
    (r"\b(?:version |v ?)(?=\d)", ""),
)

UNKNOWN = "?"

# A rule passes over this many unknown sentences in a row, such as list numbers and parts cut off at "Inc."
MAX_GAP = 3


def find_licenses(
    docs: DataFrame,
    catalogue: LicenseCatalogue = COMMON_LICENSES,
    text_column: str = "text",
) -> DataFrame:
    """Every row with ``license``, ``license_category``, ``licenses`` and ``license_sentences``.

    ``licenses`` lists all that the whole text states, in the order of the rules, and ``license_sentences``
    the identifiers of its known sentences in text order. ``license`` is the most restrictive one, and among
    equals the first. Without any, as for a null or empty text, it and its category are null. Rows are read
    one by one, so repeated rows agree and an empty table stays empty. Columns of these names are replaced.
    """
    identifiers = unused_column_name(docs, "_identifiers")
    found = unused_column_name(docs, "_found")
    strictest = array_min(found)
    results = {
        "license": strictest["license"],
        "license_category": get(lit(list(CATEGORIES)), strictest["category"]),
        "licenses": array_distinct(col(found)["license"]),
        "license_sentences": array_remove(identifiers, UNKNOWN),
    }
    return (
        docs.withColumn(
            identifiers, _identifiers(text_or_empty(text_column), catalogue)
        )
        .withColumn(found, _match_rules(col(identifiers), catalogue.rules))
        .withColumns(results)
        .drop(identifiers, found)
    )


def _identifiers(text: Column, catalogue: LicenseCatalogue) -> Column:
    """The text as a sequence of sentence identifiers, with :data:`UNKNOWN` for every other sentence."""
    unknown = array(lit(UNKNOWN))

    def has_cue(lowered: Column) -> Column:
        return reduce(operator.or_, map(lowered.contains, catalogue.cues), lit(False))

    def identify(sentence: Column) -> Column:
        normalised = reduce(
            lambda so_far, step: regexp_replace(so_far, *step), NORMALISATION, sentence
        )
        known = when(
            has_cue(sentence),
            let(
                normalised,
                lambda words: _find_known_sentences(words, catalogue.sentences),
            ),
        )
        return let(known, lambda found: when(size(found) > 0, found).otherwise(unknown))

    def identify_all(lowered: Column) -> Column:
        sentences = split(lowered, SENTENCE_END)
        return when(
            has_cue(lowered), flatten(transform(sentences, identify))
        ).otherwise(unknown)

    return let(lower(text), identify_all)


def _find_known_sentences(normalised: Column, sentences: Mapping[str, str]) -> Column:
    """Known sentences in order of position. There may be several, as headings and clauses lack full stops."""
    starts = (
        struct(
            regexp_instr(normalised, lit(rf"\b(?:{pattern})\b")).alias("start"),
            lit(name).alias("name"),
        )
        for name, pattern in sentences.items()
    )
    return sort_array(F.filter(array(*starts), lambda hit: hit["start"] > 0))["name"]


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """The ``category``, ``order`` and ``license`` of each rule that matches what earlier rules have left."""
    gap = rf"(?:<\Q{UNKNOWN}\E>){{0,{MAX_GAP}}}"
    table = array(
        *(
            struct(
                lit(CATEGORIES.index(rule.category)).alias("category"),
                lit(order).alias("order"),
                lit(rule.license).alias("license"),
                lit(rule.fallback).alias("fallback"),
                lit(f"<{rule.sentences[0]}>").alias("opening"),
                lit(gap.join(rf"<\Q{name}\E>" for name in rule.sentences)).alias(
                    "pattern"
                ),
            )
            for order, rule in enumerate(rules)
        )
    )

    def apply(state: Column, rule: Column) -> Column:
        left, found = state["left"], state["found"]
        is_due = ~rule["fallback"] | (size(found) == 0)
        matches = (
            is_due & left.contains(rule["opening"]) & regexp_like(left, rule["pattern"])
        )
        used_up = regexp_replace(left, rule["pattern"], lit("<>"))
        after = struct(used_up.alias("left"), array_append(found, rule).alias("found"))
        return when(matches, after).otherwise(state)

    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    return aggregate(
        table,
        struct(sequence.alias("left"), F.slice(table, 1, 0).alias("found")),
        apply,
    )["found"]
