"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012), using the parse tree from
Python's regex parser. Trigrams are lower-case ASCII. Unsupported syntax adds no constraint, so a query
can give false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern is tracked as an exact set as long as it matches at most this many strings.
MAX_EXACT_STRINGS = 16

# Syntax that Java and Python interpret differently: nested and intersected character classes, vertical
# whitespace, octal escapes, and the flags for comments and Unicode case.
JAVA_ONLY_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-zA-Z-]*[xuU]", re.DOTALL
)


@dataclass(frozen=True)
class Query:
    """The AND of ``parts`` if ``needs_all`` is true, otherwise their OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that matches the Java ``pattern``, falling back to :data:`MATCH_ALL`."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


# The result of analysing a subpattern: the exact set of strings it matches, or a query that they all satisfy.
MatchInfo = frozenset[str] | Query


def _all_of(queries: Iterable[Query]) -> Query:
    parts = (
        part
        for query in queries
        for part in (query.parts if query.needs_all else [query])
    )
    return Query(True, tuple(dict.fromkeys(parts)))


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else Query(False, parts)


def _as_query(known: MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> MatchInfo:
    return _analyse_concatenation(
        _analyse_node(opcode, operand) for opcode, operand in nodes
    )


def _analyse_concatenation(parts: Iterable[MatchInfo]) -> MatchInfo:
    conjuncts, exact_strings = [], frozenset([""])
    for part in parts:
        if isinstance(part, Query):
            conjuncts += [exact_strings, part]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    return (
        _all_of(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_alternation(parts: list[MatchInfo]) -> MatchInfo:
    if (
        not any(isinstance(part, Query) for part in parts)
        and sum(map(len, parts)) <= MAX_EXACT_STRINGS
    ):
        return frozenset().union(*parts)
    return _any_of(map(_as_query, parts))


def _analyse_char_range(first: int, last: int) -> MatchInfo:
    if last > 0x7F or last - first >= MAX_EXACT_STRINGS:
        return MATCH_ALL
    return frozenset(chr(code).lower() for code in range(first, last + 1))


def _analyse_repetition(
    min_repeats: int, max_repeats: int, body: MatchInfo
) -> MatchInfo:
    if (min_repeats, max_repeats) == (0, 1):
        return _analyse_alternation([frozenset([""]), body])
    # Repetitions beyond the third add no new trigrams.
    required = [body] * min(min_repeats, 3)
    return _analyse_concatenation(
        required if max_repeats == len(required) else [*required, MATCH_ALL]
    )


def _analyse_node(opcode: object, operand) -> MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_range(operand, operand)
        case syntax.RANGE:
            return _analyse_char_range(*operand)
        case syntax.IN:
            return _analyse_alternation([_analyse_node(*member) for member in operand])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in operand[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(operand[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyse_repetition(
                operand[0], operand[1], _analyse_sequence(operand[2])
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset([""])
        case _:
            return MATCH_ALL
