import random
import zlib
from collections import Counter
from datetime import date
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from hirehouse.llm.hilbert import Curve, fit_curve
from hirehouse.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, with_extra_columns
from tests.support import assert_rows, create_df, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string, score double"
LAYOUT = ShardLayout(("source", "score"), shards=8)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    names = "abcd"[:dimensions]
    cells = list(product(range(2**bits), repeat=dimensions))
    grid = create_df(spark, ", ".join(f"{name} int" for name in names), cells)
    traversal = collect_rows(
        Curve([col(name) for name in names], bits)
        .with_index(grid, "index")
        .orderBy("index")
    )
    assert [cell[-1] for cell in traversal] == list(range(len(cells)))
    assert all(
        sum(abs(prev[axis] - curr[axis]) for axis in range(dimensions)) == 1
        for prev, curr in pairwise(traversal)
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", [None, "", 'a"\\', "b", "é😀"]),
        ("double", [None, float("-inf"), 0.1, 1e300, float("nan")]),
        ("date", [None, *(date(2024, 1, day) for day in (1, 2, 3, 30))]),
    ],
)
def test_coordinates_follow_rank_order(spark, kind, values):
    df = create_df(spark, f"place int, value {kind}", enumerate(values))
    assert_rows(
        df.select("place", *fit_curve(df, ["value"], 3).coordinates),
        enumerate([0, 1, 3, 5, 7]),
    )


def test_shards_are_balanced_curve_ranges_with_contiguous_slots(harsh):
    rng = random.Random(1)
    sources = ["hot", "hot", "a", "b", None]
    scores = [None, 0.5, 1.5, 1e9]
    rows = [
        (i, "é" * rng.randint(0, 60), rng.choice(sources), rng.choice(scores))
        for i in range(400)
    ]
    rows += [(7, "the same row again and again", "hot", 0.5)] * 200 + [
        (None, text, None, None) for text in EDGE_CASE_TEXTS
    ]
    docs = with_extra_columns(
        create_df(harsh, DOCUMENT_SCHEMA, rows),
        "size",
        "shard",
        "_axis0",
        "_curve_index",
        "value",
        "id",
    )
    assignments = assign_shards(docs, LAYOUT).orderBy("shard", "slot").collect()

    contents = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert Counter(row[:3] for row in assignments) == expected
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(assignments)
    )
    sizes = [row.size for row in assignments]
    for shard in range(8):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 8) <= max(sizes)


def test_written_shards_can_be_pruned_by_either_dimension(spark, tmp_path):
    rows = [(i, "text", f"s{i % 32:02}", float(i // 32)) for i in range(1_024)]
    docs = with_extra_columns(create_df(spark, DOCUMENT_SCHEMA, rows), "shard", "row")
    layout = ShardLayout(("source", "score"), 16)
    manifest = write_shards(docs, layout, str(tmp_path / "shards")).collect()
    assert [row.n_rows for row in manifest] == [64] * 16
    assert sum(row.min_source <= "s11" <= row.max_source for row in manifest) == 4
    assert sum(row.min_score <= 20 <= row.max_score for row in manifest) == 4

    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written.drop("shard_"), docs)
    assert_rows(
        written.select("doc_id", "shard_"),
        assign_shards(docs, layout).select("doc_id", "shard"),
    )


def test_handles_single_large_row_and_empty_table(spark, tmp_path):
    large_doc = create_df(spark, DOCUMENT_SCHEMA, [(1, "x" * 3_000_000, None, None)])
    assert_rows(
        assign_shards(large_doc, LAYOUT).select("size", "shard", "slot"),
        [(3_000_001, 4, 0)],
    )
    assert_rows(assign_shards(create_df(spark, DOCUMENT_SCHEMA, []), LAYOUT), [])
    assert_rows(
        write_shards(
            create_df(spark, DOCUMENT_SCHEMA, []), LAYOUT, str(tmp_path / "shards")
        ),
        [],
    )
