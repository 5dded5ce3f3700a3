import random

import numpy as np
import pytest
from pyspark.sql.functions import pmod, xxhash64

from hirehouse.llm.ordinal import SparseExamples, fit_ordinal
from hirehouse.llm.toxicity import ABUSE_THRESHOLDS, SeverityModel, fit_severity
from hirehouse.sources.files import read_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, create_df, get_sample_data_dir

# Nonsense placeholders for insults, in order of increasing severity.
INSULTS = ["", "grumblet", "Snarfle", "vexwort"]


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [2.0, 0.0, 1.0, 0.5]
    thresholds = [0.5, 1.5, 3.0]
    features = (rng.random((20_000, 4)) < 0.3) * rng.uniform(0.5, 2, (20_000, 4))
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = fit_ordinal(
        SparseExamples(*features.nonzero(), features[features > 0], grades), 4, 3
    )
    assert fitted[0] == pytest.approx(weights, abs=0.08) and fitted[1] == pytest.approx(
        thresholds, abs=0.08
    )


def test_scores_match_cumulative_link_model(spark):
    score = 2 * (1 + np.log(2)) + 1
    exceedance_probs = [
        float(1 / (1 + np.exp(threshold - score))) for threshold in (1.0, 2.0, 5.0)
    ]
    model = SeverityModel({"grumblet": 2.0, "snärfle": 1.0}, [1.0, 2.0, 5.0])
    scored = model.score(
        make_documents(spark, ["GRUMBLET, a “grumblet”—SNÄRFLE! grumblets"])
    )
    assert_rows(
        scored.drop("doc_id", "text"),
        [(True, exceedance_probs[0], sum(exceedance_probs), 2)],
    )


@pytest.fixture(scope="module")
def graded_model(spark):
    grades = random.Random(1).choices(range(4), [5, 1, 1, 1], k=400)
    docs = make_documents(
        spark,
        [f"{prose(i, 40)} {INSULTS[grade]}" for i, grade in enumerate(grades)] + [None],
    )
    edge_case_labels = [
        (None, 3),
        (0, None),
        (1, 0),
        (2, -1),
        (3, 10**6),
        (400, 0),
        (999, 2),
    ]
    labels = create_df(
        spark, "doc_id long, severity int", [*enumerate(grades), *edge_case_labels]
    )
    docs = with_extra_columns(docs.union(docs), "grade", "id", "key")
    labels = with_extra_columns(labels, "text")
    return fit_severity(docs, labels, "severity", max_examples=350)


def test_predicts_grades_for_unseen_texts(spark, graded_model):
    rows = collect_sorted_by_id(
        graded_model.score(
            make_documents(spark, [f"{insult} {prose(1_000)}" for insult in INSULTS])
        )
    )
    assert [row.severity_grade for row in rows] == [0, 1, 2, 3]
    assert [row.expected_severity for row in rows] == pytest.approx(
        [0, 1, 2, 3], abs=0.2
    )


def test_edge_case_texts_are_non_toxic_and_padding_does_not_mask_toxicity(
    spark, graded_model
):
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "harmless " * 200_000, "harmless " * 200_000 + INSULTS[3]],
    )
    rows = collect_sorted_by_id(
        graded_model.score(with_extra_columns(docs, "_beyond", "toxic"))
    )
    assert [row.toxic for row in rows] == [False] * (len(EDGE_CASE_TEXTS) + 1) + [True]
    assert rows[0]["_beyond"] == "extra"


def test_learns_grades_from_binary_labels_with_high_held_out_precision_and_recall(
    spark,
):
    docs, labels = read_tables(
        spark, get_sample_data_dir("sf0.1"), "documents", "labels"
    )
    is_held_out = pmod(xxhash64("text"), 4) == 0
    model = fit_severity(docs.filter(~is_held_out), labels, "toxic", ABUSE_THRESHOLDS)
    # Low-quality sample documents keep their toxic label even if all their abusive words were overwritten.
    ground_truth = labels.filter("quality = 1").selectExpr(
        "doc_id", "toxic = 1 AS flag"
    )
    scored = model.score(docs.filter(is_held_out)).join(ground_truth, "doc_id")
    true_pos, predicted_pos, actual_pos = scored.selectExpr(
        "count_if(toxic AND flag)", "count_if(toxic)", "count_if(flag)"
    ).first()
    assert (
        len(model.thresholds) == 3
        and true_pos / predicted_pos > 0.97
        and true_pos / actual_pos > 0.95
    )


def fit_toxicity_model(spark, toxic, clean):
    labels = create_df(
        spark, "doc_id long, toxic int", enumerate([1] * len(toxic) + [0] * len(clean))
    )
    return fit_severity(
        make_documents(spark, toxic + clean), labels, "toxic", ABUSE_THRESHOLDS
    )


def predict_toxicity(spark, model, texts):
    return [
        row.toxic
        for row in collect_sorted_by_id(model.score(make_documents(spark, texts)))
    ]


def test_detects_every_abusive_word_in_large_vocabulary(spark):
    # Arbitrary single characters serve as placeholder insults.
    insults = [chr(0x4E00 + i) for i in range(1_200)]
    toxic = [f"{insult} {filler}" for insult in insults for filler in "abcd"]
    model = fit_toxicity_model(
        spark, toxic, [f"{i} {filler}" for i in range(4_000) for filler in "abcd"]
    )
    assert predict_toxicity(spark, model, [*insults, "a b c d"]) == [True] * len(
        insults
    ) + [False]


def test_near_duplicates_count_as_one_training_example(spark):
    # Near-duplicates of a long synthetic text with one insult, differing only in the last word.
    benign_text = " ".join(f"w{i}" for i in range(1_500))
    near_duplicates = [f"{INSULTS[1]} {benign_text} c{i}" for i in range(50)]
    distinct_toxic = [f"{prose(i, 40)} {INSULTS[1 + i % 3]}" for i in range(45)]
    model = fit_toxicity_model(
        spark, near_duplicates + distinct_toxic, [prose(i, 40) for i in range(100, 400)]
    )
    assert predict_toxicity(spark, model, [*INSULTS[1:], benign_text]) == [
        True,
        True,
        True,
        False,
    ]


def test_detects_rare_insults_and_unseen_inflections(spark):
    # Placeholder insults: one occurs twice, and the other has a different suffix each time.
    insults = [
        "zyx",
        "zyx",
        *(f"vexwort{suffix}" for suffix in ("a", "en", "ig", "os")),
    ]
    clean = [prose(i, 10) for i in range(40)]
    toxic = [
        f"{text} {insult}"
        for text, insult in zip(clean, insults + [INSULTS[1]] * 10, strict=False)
    ]
    model = fit_toxicity_model(spark, toxic, clean)
    assert predict_toxicity(spark, model, ["zyx", "vexwortung", prose(1_000)]) == [
        True,
        True,
        False,
    ]


def test_model_fit_without_labels_predicts_non_toxic(spark):
    empty_docs = make_documents(spark, [])
    model = fit_severity(
        empty_docs,
        create_df(spark, "doc_id long, toxic int", []),
        "toxic",
        ABUSE_THRESHOLDS,
    )
    assert_rows(model.score(empty_docs), [])
    assert_rows(
        model.score(make_documents(spark, INSULTS)).select("toxic").distinct(),
        [(False,)],
    )
