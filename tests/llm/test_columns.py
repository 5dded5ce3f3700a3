from bisect import bisect_right
from itertools import accumulate

from pyspark.sql.functions import col, greatest, lit

from hirehouse.llm.columns import (
    count_edges_up_to,
    prefix_scan,
    unused_column_name,
    word_count,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, split_words
from tests.support import assert_rows, create_df


def test_prefix_scan_computes_running_sum_and_max_for_any_length(spark):
    arrays = [[(7 * i) % 11 for i in range(length)] for length in range(35)]
    df = create_df(spark, "items array<long>", [(items,) for items in arrays])
    assert_rows(
        df.select(prefix_scan(col("items")), prefix_scan(col("items"), greatest)),
        [(list(accumulate(items)), list(accumulate(items, max))) for items in arrays],
    )


def test_binary_search_matches_bisect_right(spark):
    edge_lists = [list(range(0, 2 * count, 2)) for count in (0, 1, 2, 7, 8)]
    count_cols = (
        count_edges_up_to(col("id"), lit(edges).cast("array<int>"), len(edges))
        for edges in edge_lists
    )
    expected = [
        tuple(bisect_right(edges, value) for edges in edge_lists)
        for value in range(-1, 17)
    ]
    assert_rows(spark.range(-1, 17).select(*count_cols), expected)


def test_word_count_splits_only_on_ascii_whitespace(spark):
    assert_rows(
        make_documents(spark, EDGE_CASE_TEXTS).select(word_count("text")),
        [(len(split_words(text)),) for text in EDGE_CASE_TEXTS],
    )


def test_unused_column_name_avoids_case_insensitive_collisions(spark):
    assert (
        unused_column_name(create_df(spark, "_Work int, _work_ int", []), "_work")
        == "_work__"
    )
