"""Tests for fuzzy matching of candidates. All names, contact details and typos are synthetic."""

import itertools
import random
import string

import pytest

from hirehouse.operators.edit_distance import find_similar_texts
from hirehouse.reports.duplicates import match_imports, find_likely_duplicates
from hirehouse.session import session_settings
from tests.support import (
    BROADCAST_FAILURE_SETTINGS,
    assert_rows,
    create_df,
    collect_rows,
)

CANDIDATE_SCHEMA = (
    "candidate_id long, candidate_name string, email string, phone string"
)


def find_duplicate_pairs(spark, candidates, **options):
    return {
        row[:2]: row[2]
        for row in collect_rows(
            find_likely_duplicates(
                create_df(spark, CANDIDATE_SCHEMA, candidates), **options
            )
        )
    }


def test_duplicate_matching_rules(spark):
    long_email = "x" * 300 + "@post.test"
    candidates = [
        (1, "Rệwyn Shutov", "rewyn@post.test", None),
        (2, "SHUTOV, Rewyn", " Rewyn+jobs@Post.test", "n/a"),
        (3, "Talmor Quenby", None, "+999 123 456 789"),
        (4, "Talmor Quennby", "", "0123-456-789"),
        (5, "Zentov Berix", "zentov.berix@post.test", "+999 555 000 111"),
        (6, "Zentov Berrix", "zentov.berrix@post.test", "+999 555 000 112"),
        (7, "Gaivek Sendro", "gaivek1@post.test", "0"),
        (8, "Gaivek Sendro", "gaivek2@post.test", "0"),
        (9, "Laizor Brulun", "family@post.test", None),
        (10, "Quimith Pasko", "family@post.test", None),
        (11, "nan", "lone@post.test", None),
        (12, "Horwyn Gilbex", "lone@post.test", None),
        (None, "Horwyn Gilbex", "lone@post.test", None),
        (13, "Narix Dravek", None, "+84 912 345 678"),
        (14, "Narix Dravec", None, "+44 7912 345 678"),
        (15, "Ulmar Fenwick", long_email, None),
        (16, "Ulmar Fenwik", long_email, None),
    ]
    pairs = find_likely_duplicates(
        create_df(spark, CANDIDATE_SCHEMA, candidates * 2), home_country="999"
    )
    expected = [
        (1, 2, "same", None),
        (3, 4, None, "same"),
        (5, 6, "typo", "typo"),
        (11, 12, "same", None),
    ]
    assert_rows(
        pairs.drop("score", "name_similarity"), [*expected, (15, 16, "same", None)]
    )


def test_misspelt_record_score_is_independent_of_duplicate_count(harsh):
    candidates = []
    group_sizes = {"Dusar Vodro": 20, "Melik Tarun": 21, "Oskel Brint": 2_000}
    for name, size in group_sizes.items():
        email = f"{name.split()[0]}@post.test"
        candidates += [
            (size * 10_000 + i, name + "s" * (i == size - 1), email, None)
            for i in range(size)
        ]
    pairs = find_duplicate_pairs(harsh, candidates)
    assert len(pairs) == sum(group_sizes.values()) - len(group_sizes)
    assert (
        len({pairs[size * 10_000, size * 10_001 - 1] for size in group_sizes.values()})
        == 1
    )


def test_shared_agency_email_avoids_pair_explosion_and_has_low_weight(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(1_000)]
    candidates = [
        (i, name, "desk@agency.test", str(rng.randrange(10**11, 10**12)))
        for i, name in enumerate(names)
    ]
    candidates += [
        (1_000, names[500] + "x", *candidates[500][2:]),
        (1_001, names[600], "desk@agency.test", "999123456789"),
    ]
    pairs = find_duplicate_pairs(spark, candidates, min_score=0)
    assert len(pairs) < 2 * len(candidates)
    assert [pair for pair, score in pairs.items() if score >= 0.5] == [(500, 1_000)]


@pytest.mark.parametrize(
    "contacts", [("family@post.test", None), (None, "+999 123 456 789")]
)
def test_import_matches_later_candidate_with_shared_contact(spark, contacts):
    existing = create_df(
        spark,
        CANDIDATE_SCHEMA,
        [(1, "Quimith Pasko", *contacts), (2, "Laizor Brulan", *contacts)],
    )
    imports = create_df(spark, CANDIDATE_SCHEMA, [(7, "Leizor Brulun", *contacts)])
    assert_rows(match_imports(imports, existing), [(7, 2, 7)])


def test_scoring_avoids_broadcast_regardless_of_estimated_size(spark):
    candidates = [
        (1, "Zentov Berix", "berix@post.test", "9990001"),
        (2, "Zentov Berrix", "berrix@post.test", "9990001"),
    ]
    with session_settings(spark, BROADCAST_FAILURE_SETTINGS):
        assert find_duplicate_pairs(spark, candidates).keys() == {(1, 2)}


def test_imports_match_transitively_without_broadcast(spark):
    name = "Talmor Quenby"
    email = "talmor@post.test"
    phone = "999000111"
    existing = create_df(spark, CANDIDATE_SCHEMA, [(1, name, email, None)])
    imports = create_df(
        spark,
        CANDIDATE_SCHEMA,
        [
            (7, name, email, phone),
            (8, name, None, phone),
            (9, "Oskel Brint", None, None),
        ],
    )
    with session_settings(spark, BROADCAST_FAILURE_SETTINGS):
        assert_rows(
            match_imports(imports, existing), [(7, 1, 7), (8, 1, 7), (9, None, 9)]
        )


def test_first_candidate_with_shared_contact_does_not_mask_other_pairs(spark):
    rng = random.Random(3)
    agency_contacts = "desk@agency.test", "999000111222"
    candidates = [
        (i, "".join(rng.choices(string.ascii_lowercase, k=12)), *agency_contacts)
        for i in range(100)
    ]
    candidates += [
        (100, "Laizor Brulan", *agency_contacts),
        (101, "Leizor Brulun", *agency_contacts),
    ]
    candidates += [(102, "Laizer Brulan", agency_contacts[0], "999000111223")]
    candidates += [
        (i, name, "home@post.test", None)
        for i, name in enumerate(["Oskel Brint", "Melik Tarun", None], 200)
    ]
    candidates += [
        (300, "Quimith Pasko", "family@post.test", None),
        (301, "Talmor Quenby", "family@post.test", "999111111111"),
        (302, "Talmor Quenby", "family@post.test", None),
        (303, "Tolmar Quenbi", "family@post.test", "999777777777"),
    ]
    assert find_duplicate_pairs(spark, candidates).keys() == {
        (100, 101),
        (100, 102),
        (200, 202),
        (201, 202),
        (301, 302),
        (302, 303),
    }


def test_segment_join_matches_brute_force_comparison(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("ab𝔘", k=rng.randint(1, 12))) for _ in range(200)]
    rows = [
        (threshold, i, word, threshold)
        for threshold in (0.5, 0.75, 0.8, 0.9, 1.0, 1.1)
        for i, word in enumerate(words)
    ]
    texts = create_df(spark, "block double, id int, text string, least double", rows)
    expected = texts.join(
        texts.selectExpr("block", "id AS other_id", "text AS other"), "block"
    ).filter(
        "length(other) <= length(text) AND round(1 - levenshtein(text, other) / length(text), 9) >= least"
    )
    assert_rows(
        find_similar_texts(texts).distinct(), expected.select("block", "id", "other_id")
    )


def test_blocking_finds_all_pairs_with_two_fields_within_one_typo(spark):
    rng = random.Random(6)

    def sample_words(alphabet):
        all_words = (
            word
            for length in (3, 4, 5)
            for word in itertools.product(alphabet, repeat=length)
        )
        return rng.sample(list(map("".join, all_words)), 150)

    def share_deletion_variant(*texts):
        return bool(
            set.intersection(
                *(
                    {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}
                    for text in texts
                )
            )
        )

    field_values = zip(
        sample_words("pqr"), sample_words("abc"), sample_words("123"), strict=True
    )
    candidates = [
        (i, name, f"{email}@x.test", f"99900{phone}")
        for i, (name, email, phone) in enumerate(field_values)
    ]
    all_pairs = itertools.combinations(candidates, 2)
    expected = {
        (left[0], right[0])
        for left, right in all_pairs
        if sum(map(share_deletion_variant, left[1:], right[1:])) >= 2
    }
    assert find_duplicate_pairs(spark, candidates, min_score=0).keys() == expected


def test_mistyped_phone_matches_for_rare_and_common_names(spark):
    rng = random.Random(7)
    names = ["Dusar Vodro"] * 100 + ["Melik Tarun"] * 3
    candidates = [
        (i, name, None, str(rng.randrange(10**11, 10**12)))
        for i, name in enumerate(names)
    ]
    candidates += [
        (200 + i, names[i] + "s" * (i > 0), None, candidates[i][3][:-1])
        for i in (0, 50, 101)
    ]
    assert find_duplicate_pairs(spark, candidates, min_score=0).keys() == {
        (0, 200),
        (50, 250),
        (101, 301),
    }


def test_synthetic_imports_match_with_high_precision_and_recall(spark):
    rng = random.Random(2)
    name_parts = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(80)]

    def generate_candidate(surname=None):
        name = f"{rng.choice(name_parts[:40])} {surname or rng.choice(name_parts[40:])}"
        return (
            name,
            f"{name.replace(' ', '.')}{rng.randrange(10**5)}@post.test",
            f"+999{rng.randrange(10**5):09}",
        )

    def maybe_add_typo(text):
        pos = rng.randrange(1, len(text) - 1)
        replacement = rng.choice(text[1:].replace("@", ""))
        edits = [
            replacement + text[pos + 1],
            text[pos + 1],
            text[pos] + text[pos : pos + 2],
            text[pos + 1] + text[pos],
        ]
        return (
            text[:pos] + rng.choice(edits) + text[pos + 2 :]
            if rng.random() < 0.45
            else text
        )

    existing = [generate_candidate() for _ in range(2_000)]
    expected_ids = [rng.randrange(len(existing)) for _ in range(500)]
    imports = [tuple(map(maybe_add_typo, existing[i])) for i in expected_ids] + [
        generate_candidate() for _ in range(400)
    ]
    imports += [
        (*generate_candidate(name.split()[1])[:2], phone)
        for name, _, phone in rng.sample(existing, 100)
    ]
    input_dfs = (
        create_df(spark, CANDIDATE_SCHEMA, [(i, *row) for i, row in enumerate(rows)])
        for rows in (imports, existing)
    )
    matches = {
        row[:2]
        for row in collect_rows(
            match_imports(*input_dfs).filter("candidate_id IS NOT NULL")
        )
    }
    true_positives = len(matches & set(enumerate(expected_ids)))
    assert true_positives >= 0.98 * len(matches) and true_positives >= 0.95 * len(
        expected_ids
    )
