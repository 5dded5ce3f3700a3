import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from hirehouse.llm.label_model import fit_label_model
from hirehouse.llm.quality import drop_low_quality, score_quality
from hirehouse.sources.files import read_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows, create_df, get_sample_data_dir


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def junk(seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = prose(seed).split()
    return ["### ".join(words), " | ".join(words), "!! ".join(words).upper()][seed % 3]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    vocab = [f"w{i}" for i in range(50)]
    noise = [
        "".join(rng.choices("ab#é😀 \n\t", k=rng.randint(0, 300))) for _ in range(200)
    ]
    borderline = [
        " ".join(words)
        for words in (
            vocab,
            vocab[1:],
            vocab[:45] + vocab[:15],
            vocab[:44] + vocab[:15],
        )
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *noise,
        *borderline,
        *map(junk, range(3)),
        prose(1, 150_000) + prose(1),
        "x" * 1_000_000,
    ]
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    scored = score_quality(make_documents(spark, texts))
    assert_rows(
        scored.select("doc_id", *count_columns),
        [(i, *brute_force(text)) for i, text in enumerate(texts)],
    )
    assert scored.filter("kept AND base_failed").isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    labels = rng.choice([1, -1], (20_000, 1), p=[0.6, 0.4])
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels) * (
        rng.random((20_000, 5)) < 0.9
    )
    model = fit_label_model(
        create_df(spark, "votes array<int>", [(row,) for row in votes.tolist()]),
        col("votes"),
        5,
    )
    assert model.share_good == pytest.approx(0.6, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.05)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.12)
    assert list(model.accuracy_on_bad) == sorted(model.accuracy_on_bad, reverse=True)


@pytest.mark.parametrize("n_junk", [0, 12, 150])
def test_drops_low_quality_text_but_keeps_prose_that_fails_one_rule(spark, n_junk):
    texts = [
        prose(0).replace(".", ""),
        *map(prose, range(1, 100)),
        *map(junk, range(n_junk)),
    ]
    rows = collect_sorted_by_id(score_quality(make_documents(spark, texts)))
    assert rows[0].objections == "sentences"
    assert [row.kept for row in rows] == [True] * 100 + [False] * n_junk


def test_predictions_match_held_out_labels(spark):
    docs, labels = read_tables(
        spark, get_sample_data_dir("sf0.1"), "documents", "labels"
    )
    scored = (
        score_quality(docs)
        .filter("NOT base_failed")
        .drop("quality")
        .join(labels, "doc_id")
    )
    accuracies = (
        scored.groupBy("quality").agg(avg(expr("int(kept = (quality = 1))"))).collect()
    )
    assert len(accuracies) == 2 and all(accuracy > 0.99 for _, accuracy in accuracies)


def test_filter_preserves_duplicate_rows_null_ids_and_all_columns(spark):
    valid_rows = [(1, prose(1)), (1, prose(1)), (None, prose(2))]
    docs = create_df(
        spark,
        "doc_id long, text string",
        [*valid_rows, (2, junk(0)), (3, None), (None, "")],
    )
    docs = with_extra_columns(docs, "_signals", "_votes", "signals", "kept", "id")
    assert drop_low_quality(docs).columns == docs.columns
    assert_rows(drop_low_quality(docs).select("doc_id", "text"), valid_rows)
    assert_rows(
        score_quality(docs).filter("kept").select("doc_id"), [(1,), (1,), (None,)]
    )


def test_empty_table(spark):
    assert_rows(score_quality(make_documents(spark, [])), [])
