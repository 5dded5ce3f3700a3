"""An exact self-join of texts on their edit distance.

A text that allows ``d`` edits is split into ``d + 1`` segments. At least one is unchanged by the edits, so it
is only compared with texts that contain one of its segments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    lit,
    sequence,
    transform,
)

from hirehouse.operators.frames import prevent_broadcast

# Prevents floating-point rounding from dropping pairs that are exactly on the similarity threshold.
TOLERANCE = 1e-9


def find_similar_texts(texts: DataFrame) -> DataFrame:
    """Pair each ``id`` with every ``other_id`` in its ``block`` that has a similar ``text`` of equal or shorter length.

    Similarity is ``1 - edit_distance / max_length``. It must be at least the ``least`` column, which is positive
    and constant within a block. Texts must be non-empty. The result includes self-matches and may repeat pairs.
    """
    text = col("text")
    length = F.length("text")
    threshold = col("least") - TOLERANCE

    def max_edits(size: Column) -> Column:
        return floor(size * (1 - threshold)).cast("int")

    def segment_width(size: Column) -> Column:
        return floor(size / (max_edits(size) + 1)).cast("int")

    def ngrams(size: Column) -> Column:
        return transform(
            sequence(lit(1), length - size + 1), lambda i: text.substr(i, size)
        )

    def to_rows(segments: Column) -> Column:
        return explode(array_distinct(segments)).alias("segment")

    width = segment_width(length)
    text_segments = transform(
        sequence(lit(0), max_edits(length)), lambda i: text.substr(i * width + 1, width)
    )
    widths = array_distinct(
        transform(
            sequence(length, floor(length / threshold).cast("int")), segment_width
        )
    )
    eligible = texts.filter(threshold <= 1)
    longer = eligible.select(
        "block", "id", "text", max_edits(length).alias("edits"), to_rows(text_segments)
    )
    shorter = eligible.select(
        "block",
        col("id").alias("other_id"),
        text.alias("other"),
        to_rows(flatten(transform(widths, ngrams))),
    )
    return (
        longer.join(prevent_broadcast(shorter), ["block", "segment"])
        .filter("length(text) - length(other) BETWEEN 0 AND edits")
        .filter("text = other OR levenshtein(text, other) <= edits")
        .select("block", "id", "other_id")
    )
