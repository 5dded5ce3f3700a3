"""An inverted index from trigrams to documents, with postings as bitmaps.

Ids are grouped into *segments* of 64. A posting holds a trigram, a segment and a bitmap of the segment's
documents that contain the trigram. This spreads a frequent trigram across segments, avoiding a hot key,
and lets a Boolean query intersect or union the postings of 64 documents in one operation.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    is_valid_utf8,
    length,
    lit,
    lower,
    map_from_entries,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hirehouse.functions.columns import named
from hirehouse.llm.columns import text_or_empty
from hirehouse.llm.trigram_queries import Query


def bitmap_position(docs: DataFrame, id_column: str) -> tuple[Column, Column]:
    """Return a row's segment and its bit mask within that segment. Null and non-integer ids are hashed.

    Rows that collide on a position share their trigrams, which can only cause false positives.
    """
    numeric_id = xxhash64(named(id_column))
    if isinstance(docs.select(named(id_column)).schema[0].dataType, IntegralType):
        numeric_id = coalesce(named(id_column), numeric_id)
    bit_offset = numeric_id.bitwiseAND(63).cast("int")
    return shiftright(numeric_id, 6), call_function(
        "shiftleft", lit(1).cast("long"), bit_offset
    )


def build_index(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build the postings (``trigram``, ``segment``, ``bits``) for the ASCII trigrams of the lower-cased texts.

    Store the full index to support future rules, or pass ``trigrams`` to index only those that will be
    queried. Null texts and texts shorter than three characters have no postings.
    """
    segment, bit = bitmap_position(docs, id_column)
    trigram = col("trigram")
    is_ascii = is_valid_utf8(trigram) & (length(trigram) == 3)
    # Binary values can be sliced in constant time, whereas strings are scanned from the start for each slice.
    content = lower(text_or_empty(text_column)).cast("binary")
    return (
        docs.select(
            segment.alias("segment"), bit.alias("bit"), content.alias("content")
        )
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(content) - 2, 1))) AS position"
        )
        .selectExpr(
            "segment", "bit", "string(substring(content, position, 3)) AS trigram"
        )
        .filter(is_ascii if trigrams is None else trigram.isin(sorted(trigrams)))
        .groupBy("trigram", "segment")
        .agg(bit_or("bit").alias("bits"))
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``segment`` that has a candidate, with one bitmap of matching documents per query in ``matches``.

    Every query must require at least one trigram.
    """
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))

    def to_bitmap(node: Query | str) -> Column:
        if isinstance(node, str):
            return coalesce(col("postings")[node], lit(0))
        if node.needs_all:
            return reduce(
                lambda left, right: left.bitwiseAND(right), map(to_bitmap, node.parts)
            )
        return reduce(
            lambda left, right: left.bitwiseOR(right), map(to_bitmap, node.parts)
        )

    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bits"))).alias("postings")
        )
        .select(
            "segment",
            array(*map(to_bitmap, queries)).cast("array<long>").alias("matches"),
        )
        .filter(exists("matches", lambda bitmap: bitmap != 0))
    )
