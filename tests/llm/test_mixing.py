from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from hirehouse.llm.columns import word_count
from hirehouse.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from hirehouse.operators import frames
from tests.llm.support import with_extra_columns
from tests.support import assert_rows, create_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def make_sources_with_sizes(spark, sizes):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "word " * size, source) for i, (source, size) in enumerate(sizes.items())],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(harsh):
    names = ["", "Z", *(f"s{i:03}" for i in range(100)), "￿", "😀", None]
    docs = make_sources_with_sizes(harsh, dict.fromkeys(reversed(names), 1))
    assert_rows(
        assign_cyclic_weights(docs.union(docs)),
        [(name, (3.0, 1.0, 2.0)[i % 3]) for i, name in enumerate(names)],
    )


def test_redistributes_unused_budget_from_small_sources(spark):
    docs = make_sources_with_sizes(
        spark, {"a": 10, "b": 100, "c": 500, "d": 0, None: 390}
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs), word_count("text"))
    remaining = 1_500 - 20 - 200
    expected = [
        ("a", 20.0),
        ("b", 200.0),
        ("c", remaining * 2 / 3),
        ("d", 0.0),
        (None, remaining / 3),
    ]
    assert_rows(plan.select("source", "target"), expected)


def test_excludes_unweighted_sources_even_when_under_budget(spark):
    docs = make_sources_with_sizes(spark, {"a": 10, "b": 300_000, "c": 5, "d": 5})
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("a", 1.0), ("c", None), ("d", float("nan")), ("absent", 9.0)],
    )
    plan = plan_mix(docs, weights, word_count("text")).select(
        "source", "target", "copies"
    )
    assert_rows(plan, [("a", 20.0, 2), ("b", 0.0, 0), ("c", 0.0, 0), ("d", 0.0, 0)])


def test_plan_meets_targets_regardless_of_partitioning_and_join_strategy(
    harsh, monkeypatch
):
    docs = harsh.range(30_000).selectExpr(
        "id AS doc_id", "string(greatest(id % 6, 1)) AS source", "1 + id % 7 AS n"
    )
    weights = assign_cyclic_weights(docs)
    plan = plan_mix(docs, weights, col("n"))
    assert plan.filter(
        "copies NOT IN (floor(rate), ceil(rate)) OR copies > 2"
    ).isEmpty()
    for _, target, sampled_size in collect_rows(
        plan.groupBy("source", "target").agg(expr("sum(size * copies)"))
    ):
        assert sampled_size == pytest.approx(target, rel=0.025)

    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert_rows(plan_mix(docs.repartition(5), weights, col("n")), plan)
    assert (
        not plan_mix(docs, weights, col("n"), MixConfig(seed=1))
        .exceptAll(plan)
        .isEmpty()
    )


def test_mix_follows_plan_and_preserves_columns(spark):
    rows = [(i, "some words", "ab"[i % 2]) for i in range(40)]
    rows += [(None, "no id", None), (50, None, "a"), (51, "", "b")]
    docs = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:3]),
        "size",
        "rate",
        "copies",
        "row",
        "id",
        "col",
    )
    args = docs, assign_cyclic_weights(docs), word_count("text")
    planned_copies = Counter()
    for row in plan_mix(*args).collect():
        planned_copies[row.doc_id] += row.copies
    mixed = mix_sources(*args)
    assert mixed.columns == docs.columns and set(collect_rows(mixed)) <= set(
        collect_rows(docs)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies


def test_empty_table(spark):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert_rows(mix_sources(docs, assign_cyclic_weights(docs), word_count("text")), [])
