"""Synthetic text generators and edge-case inputs shared by the corpus operator tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = ["ka", "to", "mi", "ren", "sol", "u", "bé", "da", "lo", "ni", "ße", "vor"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "one two",
    "no break here\x1c\x85 nul\x00 \x00",
    "😀 𝔘nicode ÄÖ İstanbul 日本語のテキスト",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a a a a a a a a",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    tokens = generate_words(random.Random(seed), words)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal "extra"."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
