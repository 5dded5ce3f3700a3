"""Finding and redacting credentials, with a trigram index to pick the texts that each rule must read.

Each rule's pattern gives a Boolean query on trigrams. The postings of those trigrams name its candidate
documents, and the pattern runs on these alone. A rule without mandatory trigrams reads every text. The
result is always that of running all rules over all texts. Only built-in functions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from hirehouse.functions.columns import named
from hirehouse.llm.columns import let, prefix_scan, unused_column_name, text_or_empty
from hirehouse.llm.trigram_index import bitmap_position, build_index, search
from hirehouse.llm.trigram_queries import MATCH_ALL, build_trigram_query
from hirehouse.operators.frames import broadcast_if_small

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Leftmost, non-overlapping matches of a Java ``pattern``, which must not match empty text.

    The secret itself is the capturing ``group``, which must end the match; 0 is the whole match.
    A match whose secret is shorter than ``min_length`` is dropped. A span covers the secret alone, or with
    ``whole_match`` also what leads up to it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"(?<!\w)gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?<!\w)Bearer ([A-Za-z0-9+/_.=~-]+)", 1, 24),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@\x5B\x5D]+)(?=@)", 1, 3),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row with its ``secrets``: the ``kind``, ``start`` and ``end`` of each span that a rule finds.

    Positions count code points from 0, ends are exclusive, and spans come by start and then in the order
    of the rules. Texts of any length are read whole, and a null or empty one has no secrets. Null and
    repeated ids and repeated rows are all scanned, a column called ``secrets`` is replaced, and an empty
    table stays empty. ``index`` is a stored ``build_index`` of the same rows; by default one is built.
    """
    marked, mark, spans = _scan(docs, rules, index, id_column, text_column, F.length)
    secrets = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return marked.withColumn("secrets", secrets).drop(mark)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Every row, with each secret of :func:`find_secrets` replaced by ``placeholder``.

    Secrets that overlap become one placeholder. The words around a secret, texts without one, null
    texts and all other columns stay as they are.
    """
    marked, mark, spans = _scan(
        docs, rules, index, id_column, text_column, octet_length
    )
    text = named(text_column)
    redacted = let(
        spans,
        lambda cuts: when(
            size(cuts) > 0, _replace_spans(text, cuts, placeholder)
        ).otherwise(text),
    )
    return marked.withColumn(text_column, redacted).drop(mark)


def _scan(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    id_column: str,
    text_column: str,
    length: Callable[[Column], Column],
) -> tuple[DataFrame, str, Column]:
    """The rows with a column of their segment's candidates, that column's name, and the verified spans in order."""
    if not rules:
        raise ValueError("A scan needs at least one rule")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        wanted = set().union(*(query.trigrams() for query in queries.values()))
        index = build_index(docs, wanted, id_column, text_column)
    mark = unused_column_name(docs, "_matches")
    key = unused_column_name(docs, "_segment")
    candidates = broadcast_if_small(
        search(index, list(queries.values())).toDF(key, mark)
    )
    segment, bit = bitmap_position(docs, id_column)
    marked = docs.join(candidates, segment == col(key), "left").drop(key)

    spans = []
    for order, rule in enumerate(rules):
        found = _find_spans(text_or_empty(text_column), rule, order, length)
        if rule in queries:
            is_candidate = col(mark)[list(queries).index(rule)].bitwiseAND(bit) != 0
            found = when(is_candidate, found)
        spans.append(found)
    return marked, mark, sort_array(flatten(array_compact(array(*spans))))


def _find_spans(
    text: Column, rule: SecretRule, order: int, length: Callable[[Column], Column]
) -> Column:
    """The rule's spans, or null without a match. Each ends after all gaps and matches up to it."""
    pattern = lit(rule.pattern)

    def locate(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        secrets = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        hits = arrays_zip(matches, secrets, ends).cast(
            "array<struct<whole: string, secret: string, end: int>>"
        )
        return transform(
            F.filter(hits, lambda hit: F.length(hit["secret"]) >= rule.min_length),
            lambda hit: struct(
                (
                    hit["end"] - length(hit["whole" if rule.whole_match else "secret"])
                ).alias("start"),
                lit(order).alias("order"),
                lit(rule.kind).alias("kind"),
                hit["end"].alias("end"),
            ),
        )

    return let(
        regexp_extract_all(text, pattern, 0),
        lambda matches: when(size(matches) > 0, locate(matches)),
    )


def _replace_spans(text: Column, cuts: Column, placeholder: str) -> Column:
    """The text with a placeholder for each run of overlapping ``cuts``, which are ranges of bytes by start."""

    def pieces(content: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return substring(content, start + 1, end - start).cast("string")

        def up_to(cut: Column, at: Column) -> Column:
            done = coalesce(get(reach, at - 1), lit(0))
            return when(
                cut["start"] >= done,
                concat(between(done, cut["start"]), lit(placeholder)),
            )

        return concat(
            array_join(transform(cuts, up_to), ""),
            between(array_max(reach), F.length(content)),
        )

    reach = prefix_scan(cuts["end"], greatest)
    return let(
        text.cast("binary"),
        lambda content: let(reach, lambda reach: pieces(content, reach)),
    )
