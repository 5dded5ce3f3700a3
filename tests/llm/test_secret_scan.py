"""All credentials in this file are fake test data."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirehouse.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from hirehouse.llm.trigram_index import build_index, search
from hirehouse.llm.trigram_queries import MATCH_ALL, build_trigram_query
from hirehouse.operators import frames
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, create_df

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "Secret",
        "api_key",
        "APIKEY",
        "toKen",
        " ",
        "=",
        ": ",
        '"',
        "'",
        "\n",
    ),
    *(
        "short",
        "not-a-real-value",
        "😀",
        "İ",
        "é",
        "AKIA",
        "X" * 11,
        "7",
        "ab" * 15,
        "0f",
        "Bearer ",
        "@",
    ),
    *(
        "ghp" + "_",
        "xox" + "b-",
        "sk_" + "live_",
        "AI" + "za",
        "db://user:",
        "ey" + "Jaaaaaaaa.",
        "Z" * 36,
    ),
]
FAKE_PRIVATE_KEY = (
    "-----BEGIN TEST " + "PRIVATE KEY-----\nAAAA\n-----END TEST " + "PRIVATE KEY-----"
)


def brute_force(text):
    spans = (
        (match.start(rule.group), rule_index, rule.kind, match.end(rule.group))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def assert_spans(scanned):
    rows = scanned.collect()
    assert [list(map(tuple, row.secrets)) for row in rows] == [
        brute_force(row.text) for row in rows
    ]
    return rows


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS,
        FAKE_PRIVATE_KEY,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1_500)),
    ]


def test_spans_match_full_scan(spark, jumbles):
    rows = assert_spans(find_secrets(make_documents(spark, jumbles)))
    assert len(rows) == len(jumbles)
    assert {span.kind for row in rows for span in row.secrets} == {
        rule.kind for rule in RULES
    }


def test_prebuilt_index_with_shuffle_join_matches_full_scan(
    harsh, jumbles, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    ids = [None, -1, -64, 63, 2**62, 5, 5]
    docs = create_df(
        harsh,
        "doc_id long, text string",
        [(ids[i % 7], text) for i, text in enumerate(jumbles[:150] * 2)],
    )
    docs = with_extra_columns(docs, "secrets", "_matches", "_segment", "trigram")
    assert len(assert_spans(find_secrets(docs, index=build_index(docs)))) == 300


def test_handles_long_text_with_many_secrets(spark):
    text = prose(1, 50_000) + f"\né {'ab' * 16}" * 30_000 + " token=not-a-real-value"
    assert (
        len(assert_spans(find_secrets(make_documents(spark, [text])))[0].secrets)
        == 30_001
    )


def test_discarded_match_still_consumes_input(spark):
    assert (
        find_secrets(make_documents(spark, ["secret: token : not-a-real-value"]))
        .first()
        .secrets
        == []
    )


def test_only_documents_with_all_trigrams_are_candidates(spark):
    docs = make_documents(spark, ["nothing", "a TOKEN", "tok oke", "ken oke tok"])
    queries = [build_trigram_query("token"), build_trigram_query("thing|oke")]
    assert_rows(search(build_index(docs), queries), [(0, [0b1010, 0b1111])])


def test_redaction_replaces_only_secrets(spark):
    cases = {
        None: None,
        "": "",
        prose(1): prose(1),
        f'😀 é token = "{"ab" * 20}" ß': '😀 é token = "[REDACTED]" ß',
        f"password: x{'ab' * 16}y{'cd' * 16}z, AKIA{'X' * 16}": "password: [REDACTED], [REDACTED]",
        f"{FAKE_PRIVATE_KEY} db://user:made-up@host": "[REDACTED] db://user:[REDACTED]@host",
    }
    docs = with_extra_columns(make_documents(spark, list(cases)), "_matches", "secrets")
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(redacted)] == list(cases.values())
    assert not any(map(brute_force, cases.values()))


def test_handles_full_scan_only_rules_string_ids_and_empty_table(spark):
    docs = create_df(spark, "doc_id string, text string", [("a", "pin 1234")])
    assert list(
        map(tuple, find_secrets(docs, [SecretRule("pin", r"\d{4}")]).first().secrets)
    ) == [("pin", 4, 8)]
    assert_rows(find_secrets(make_documents(spark, [])), [])


def test_only_hex_rule_has_no_required_trigrams():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    [r"abc|d", r"(abc)*", r"\p{L}abc", r"[a[bcde]]fg", r"[a-z&&[^b]]cd", r"(?iu)key"],
)
def test_unconstrained_or_unsupported_patterns_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


QUANTIFIERS = st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"])
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cAb", "é", "[ab]", "[a-c]", "[^a]", ".", r"\d"]),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.tuples(children, children).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(children, QUANTIFIERS).map(lambda pair: "({}){}".format(*pair)),
    ),
    max_leaves=6,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABé1 ")),
    )
