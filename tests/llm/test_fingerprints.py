import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from hirehouse.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint,
    fingerprint_similarity,
    extract_phrases,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, create_df, collect_rows


def parse_texts(spark, texts, **options):
    phrases_by_doc = defaultdict(list)
    for row in extract_phrases(
        with_extra_columns(make_documents(spark, texts), "id", "name"), **options
    ).collect():
        phrases_by_doc[row.doc_id].append(row)
    return [phrases_by_doc[doc_id] for doc_id in range(len(texts))]


def test_fingerprint_is_deterministic_and_unique_per_text(spark):
    rng = random.Random(1)
    long_text = prose(1, 100_000)
    short_texts = ["".join(rng.choices("ab", k=rng.randint(0, 14))) for _ in range(600)]
    texts = [
        *EDGE_CASE_TEXTS,
        *short_texts,
        *map(prose, range(20)),
        long_text,
        long_text + ".",
        "a" * 10**6,
        "ab" * 10**5,
    ] * 3
    rng.shuffle(texts)
    fingerprints = make_documents(spark, texts).select(
        "doc_id", fingerprint("text").alias("found")
    )
    text_digests = {
        (texts[doc_id] or "", digest)
        for doc_id, digest in collect_rows(
            fingerprints.select("doc_id", fingerprint_to_hex(col("found")))
        )
    }
    assert (
        len(text_digests)
        == len({text or "" for text in texts})
        == len({digest[:16] for _, digest in text_digests})
    )


def test_phrases_nest_and_equal_names_imply_equal_bytes(spark):
    texts = [prose(1, 60), prose(2, 60), "abcabcabc" * 9 + "zzzzzzzz" + "ab" * 30]
    contents_by_name = defaultdict(set)
    for text, phrases in zip(
        texts, parse_texts(spark, texts, min_bytes=2), strict=True
    ):
        assert (0, len(text.encode())) in {
            (phrase.start, phrase.end) for phrase in phrases
        }
        assert not any(
            left.start < right.start < left.end < right.end
            for left in phrases
            for right in phrases
        )
        for phrase in phrases:
            contents_by_name[phrase.name].add(text.encode()[phrase.start : phrase.end])
    assert all(len(contents) == 1 for contents in contents_by_name.values())


def test_interior_phrases_are_independent_of_passage_offset(spark):
    passage = prose(1, 3_000)
    prefixes = [prose(2, 500)[:length] for length in (0, 1, 2, 3, 50, 1_777)]
    size, interior_phrases = len(passage.encode()), []
    texts = [prefix + passage + prose(len(prefix), 20) for prefix in prefixes]
    for prefix, phrases in zip(prefixes, parse_texts(spark, texts), strict=True):
        shifted = (
            (row.name, row.start - len(prefix.encode()))
            for row in phrases
            if row.end - row.start < 60
        )
        interior_phrases.append(
            {(name, start) for name, start in shifted if 1_000 < start < size - 1_000}
        )
    assert len(interior_phrases[0]) > 500 and all(
        phrase_set == interior_phrases[0] for phrase_set in interior_phrases
    )


def test_fingerprint_similarity_approximates_phrase_jaccard_similarity(spark):
    text, other = prose(1, 2_000), prose(2, 2_000)
    half = len(text) // 2
    texts = [
        text,
        "x" + text,
        text[half:] + text[:half],
        text[:half] + other[:half],
        other,
        None,
    ]
    phrase_sets = [
        {phrase.name for phrase in phrases} for phrases in parse_texts(spark, texts)
    ]
    exact = [
        len(phrase_sets[0] & phrase_set) / len(phrase_sets[0] | phrase_set)
        for phrase_set in phrase_sets
    ]
    assert exact == pytest.approx([1, 1, 1, 1 / 3, 0, 0], abs=0.06)

    pairs = make_documents(spark, texts).withColumn("first", lit(text))
    fingerprints = pairs.select(
        "doc_id", fingerprint("first").alias("one"), fingerprint("text").alias("other")
    )
    estimates = [
        row[1]
        for row in collect_sorted_by_id(
            fingerprints.select(
                "doc_id", fingerprint_similarity(col("one"), col("other"))
            )
        )
    ]
    assert estimates[0] == 1 and estimates == pytest.approx(exact, abs=0.1)


def test_null_is_treated_as_empty_text_and_empty_input_has_no_phrases(spark):
    pair = create_df(spark, "one string, other string", [(None, "")])
    fingerprints = pair.select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    assert_rows(
        fingerprints.select(
            "one.root", fingerprint_similarity(col("one"), col("other"))
        ),
        [(0, 1.0)],
    )
    assert_rows(extract_phrases(make_documents(spark, [])), [])
    assert_rows(
        extract_phrases(make_documents(spark, [None, "", "x"]), min_bytes=1), []
    )
