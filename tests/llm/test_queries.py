"""End-to-end tests for the corpus queries and pipeline, run against data directories."""

import hashlib
import re

import pytest

import corpus_pipeline
from hirehouse.catalogue import collect_queries, load_query_sql
from hirehouse.llm import queries
from hirehouse.session import write_through
from hirehouse.sources.files import read_table
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_extra_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    create_df,
    collect_rows,
    run_selected_checks,
    get_sample_data_dir,
)

QUERIES = collect_queries(queries)
PYTHON_UDF_QUERIES = {
    "quality_verdicts",
    "near_duplicate_components",
    "document_tokens",
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Fake credential for testing.
SECRET = f'token = "{"ab" * 20}"'


def write_documents(docs, path):
    docs.write.parquet(str(path / "documents.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def on_samples(request, spark):
    def check_query(name):
        data_dir = get_sample_data_dir("sf0.01")
        result = QUERIES[name](spark, data_dir)
        assert_rows(
            result.select("doc_id"),
            read_table(spark, data_dir, "documents").select("doc_id"),
        )
        if sql := load_query_sql(QUERIES[name]):
            assert_matches_sql(result, data_dir, sql)
        plan = executed_plan(result)
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert plan.count("ArrowEvalPython") <= (name in PYTHON_UDF_QUERIES)

    return run_selected_checks(request, check_query)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_one_row_per_document(on_samples, name):
    on_samples[name].result()


def test_secret_spans_are_listed_and_hashed(spark, tmp_path):
    data_dir = write_documents(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(1, f"é {SECRET} db://me:made-up@host", "en", "a", 0)],
        ),
        tmp_path,
    )
    basic_spans = "assign:2:51,hex:11:51"
    digest = hashlib.sha256(basic_spans.encode()).hexdigest()
    assert_rows(
        queries.secret_spans(spark, data_dir),
        [(1, 1, 0, 1, digest, f"{basic_spans},url_password:61:68")],
    )


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # Fake credentials for testing.
    text = f"😀 password = 1234567 API_KEY:AKIA{'X' * 12}"
    data_dir = write_documents(
        create_df(spark, DOCUMENT_SCHEMA, [(1, text, "en", "a", 0)]), tmp_path
    )
    spans = "assign:21:45,access:29:45"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert_rows(queries.secret_spans(spark, data_dir), [(1, 1, 1, 0, digest, spans)])


def test_each_stage_consumes_previous_stage_output(spark):
    texts = [
        prose(0),
        f"{prose(1)} {SECRET}",
        prose(2, 30_000),
        prose(3),
        prose(0),
        prose(3) + " End.",
    ]
    texts += ["### ".join(prose(4).split()), *EDGE_CASE_TEXTS]
    rows = [
        (i, text, None, [None, "a"][i == 2], len(text or ""))
        for i, text in enumerate(texts)
    ]
    results = [
        with_extra_columns(
            create_df(spark, DOCUMENT_SCHEMA, rows + rows[:2]),
            "_original",
            "size",
            "kept",
            "n_tokens",
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(write_through(stage(spark, results[-1], "")))
    docs, filtered, deduplicated, redacted, mixed, encoded = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert sorted(row.doc_id for row in filtered.collect()) == [0, 0, 1, 1, 2, 3, 4, 5]
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 1, 2, 3]
    expected_texts = [text.replace("ab" * 20, "[REDACTED]") for text in texts[:4]]
    assert_rows(
        redacted.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts],
    )
    assert (
        set(collect_rows(mixed)) == set(collect_rows(redacted))
        and mixed.filter("source IS NULL").count() == 6
    )
    assert_rows(
        encoded.filter("round_trip AND n_tokens > 0").select("doc_id"),
        mixed.select("doc_id"),
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(
            spark, write_documents(create_df(spark, DOCUMENT_SCHEMA, []), tmp_path)
        ),
        [],
    )
