"""Queries that run the corpus operators with standard settings on a directory of ``documents`` and ``labels``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from hirehouse.llm.columns import word_count
from hirehouse.llm.jaccard_join import find_near_duplicate_groups
from hirehouse.llm.license_scan import find_licenses
from hirehouse.llm.mixing import assign_cyclic_weights, plan_mix
from hirehouse.llm.piece_model import load_model
from hirehouse.llm.quality import score_quality
from hirehouse.llm.secret_scan import BASE_RULES, RULES, find_secrets
from hirehouse.llm.sharding import ShardLayout, assign_shards
from hirehouse.llm.shingles import Similarity
from hirehouse.llm.tokenizing import encode
from hirehouse.llm.toxicity import ABUSE_THRESHOLDS, fit_severity
from hirehouse.sources.files import read_table


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 (clean) to 3, training on the toxic flags in ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_severity(
        docs, read_table(spark, data_dir, "labels"), "toxic", ABUSE_THRESHOLDS
    )
    return model.score(docs).select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "severity_grade"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, quality probability and filter result."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "objections"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and edge count, at 85% Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(words=4, percent=85)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a SHA-256 digest of the three base rules' spans.

    Base rule spans cover the full match, so the span for an assignment starts at its keyword.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [replace(rule, whole_match=rule in BASE_RULES) for rule in RULES]
    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards, balanced by byte size and clustered by source, language and length.

    ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    shards = assign_shards(
        read_table(spark, data_dir, "documents"),
        ShardLayout(("source", "lang", "n_chars"), shards=8),
    )
    return shards.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, the most restrictive one, and the matched sentence ids."""
    list_columns = (
        array_join(name, ",").alias(name) for name in ("licenses", "license_sentences")
    )
    licenses_df = find_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select("doc_id", "license", "license_category", *list_columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs), word_count("text"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded_df = encode(
        read_table(spark, data_dir, "documents"), load_model(model_path)
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")
