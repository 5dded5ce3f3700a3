"""Prepare raw documents for training: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, including extra columns of any name.

Every stage processes untruncated text and returns empty output for empty input. Null or empty text fails the
quality rules; later stages treat it as having no near-duplicates, no secrets, size 0 and no tokens.
Duplicate rows get the same quality result and are then deduplicated. Null is a valid id and a valid source.

Run it with ``spark-submit corpus_pipeline.py INPUT_FOLDER NEW_OUTPUT_FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hirehouse.llm.columns import unused_column_name, word_count
from hirehouse.llm.jaccard_join import drop_near_duplicates
from hirehouse.llm.mixing import assign_cyclic_weights, mix_sources
from hirehouse.llm.piece_model import load_model
from hirehouse.llm.quality import drop_low_quality
from hirehouse.llm.secret_scan import redact_secrets
from hirehouse.llm.tokenizing import encode
from hirehouse.session import build_session, write_through
from hirehouse.sources.files import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules weighted by their learned accuracies."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the changed rows."""
    original_col = unused_column_name(docs, "_original")
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return (
        redact_secrets(docs.withColumn(original_col, col("text")))
        .withColumn("n_chars", n_chars)
        .drop(original_col)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Repeated documents keep their id."""
    return mix_sources(docs, assign_cyclic_weights(docs), word_count("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check that its token ids decode to the original text."""
    return encode(docs, load_model()).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scans", redact),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_through(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    run(build_session(), input_folder).write.parquet(output_folder)
