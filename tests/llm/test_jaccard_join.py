import random
import string

import pytest

from hirehouse.llm import crowds, tiles
from hirehouse.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from hirehouse.llm.shingles import Similarity
from hirehouse.llm.size_aware import choose_size_boundary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    prose,
    with_extra_columns,
    split_words,
)
from tests.support import assert_rows, create_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, similarity):
    def extract_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - similarity.words + 1, min(len(words), 1)))
        return {tuple(words[i : i + similarity.words]) for i in starts}

    def is_similar(left, right):
        return left and 100 * len(left & right) >= similarity.percent * len(
            left | right
        )

    shingle_sets = list(map(extract_shingles, texts))
    neighbors = [
        [i for i, right in enumerate(shingle_sets) if is_similar(left, right)]
        for left in shingle_sets
    ]
    component = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (i := stack.pop()) not in component:
                component[i] = root
                stack += neighbors[i]
    return [
        (i, len(shingle_sets[i]), component[i], max(len(neighbors[i]) - 1, 0))
        for i in range(len(shingle_sets))
    ]


def make_near_duplicate_corpus(seed):
    """Generate near-duplicate chains and clusters of varying text length, templated pages and shared boilerplate."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE  Two", "É", "é"]
    for length in (1, 2, 3, 5, 8, 12, 20, 30, 45, 70, 110, 200):
        versions = [generate_words(rng, length)]
        for _ in range(18):
            words = list(rng.choice(versions))
            i = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[i : i + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 2))
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{prose(1, length)} page{page}" for length in (10, 60) for page in range(8)
    ]
    texts += [
        f"{prose(2, 30)}\n{prose(100 + length, length)}" for length in range(1, 25)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "boundary"),
    [
        (Similarity(4, 85), 0),
        (Similarity(4, 85), 10**6),
        (Similarity(), None),
        (Similarity(1, 50), 6),
    ],
)
def test_groups_and_link_counts_match_brute_force_at_any_boundary(
    spark, similarity, boundary
):
    texts = make_near_duplicate_corpus(similarity.percent)
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), similarity, boundary=boundary
    )
    assert_rows(groups, brute_force(texts, similarity))


def test_near_duplicate_cluster_is_verified_in_small_tiles(harsh, monkeypatch):
    rng = random.Random(5)
    template = generate_words(rng, 80)
    texts = [prose(7)] * 150 + [prose(seed) for seed in range(50)]
    for _ in range(250):
        words = list(template)
        for i in rng.sample(range(0, 80, 4), rng.randint(1, 2)):
            words[i] = rng.choice(["the", "of"])
        texts.append(" ".join(words))

    def verify_with_size_limit(tile, similarity, verify=tiles._links_in_tile):
        if len(tile) > 120:
            raise ValueError("The crowd was not split")
        return verify(tile, similarity)

    monkeypatch.setattr(tiles, "BLOCK_LOAD", 5_000)
    monkeypatch.setattr(tiles, "VISITOR_LOAD", 10_000)
    monkeypatch.setattr(tiles, "_links_in_tile", verify_with_size_limit)
    assert_rows(
        find_near_duplicate_groups(make_documents(harsh, texts)),
        brute_force(texts, Similarity()),
    )


def make_near_duplicate_cluster(count, length, edits):
    """Generate a base text and ``count`` variants, each with ``edits`` words replaced by stop words."""
    rng = random.Random(edits)
    versions = [generate_words(rng, length)]
    for _ in range(count):
        replacements = {
            i: rng.choice(["the", "of"]) for i in rng.sample(range(length), edits)
        }
        versions.append(
            [replacements.get(i, word) for i, word in enumerate(versions[0])]
        )
    return list(map(" ".join, versions))


@pytest.fixture
def without_tiles(monkeypatch):
    def fail_if_called(tile, similarity):
        raise ValueError("Members of the crowd were compared with each other")

    monkeypatch.setattr(tiles, "_links_in_tile", fail_if_called)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(
    harsh, without_tiles
):
    texts = make_near_duplicate_cluster(400, length=200, edits=2)
    assert_rows(
        find_near_duplicate_groups(make_documents(harsh, texts)),
        brute_force(texts, Similarity()),
    )


def test_deduplicates_sparse_cluster_without_pairwise_comparison(spark, without_tiles):
    texts = make_near_duplicate_cluster(400, length=200, edits=4)
    assert min(n_links for *_, n_links in brute_force(texts, Similarity())) < 10
    assert_rows(
        drop_near_duplicates(make_documents(spark, texts)).select("doc_id"), [(0,)]
    )


@pytest.mark.parametrize(
    ("similarity", "boundary"), [(Similarity(4, 85), 0), (Similarity(2, 60), 10**6)]
)
def test_lowering_min_cluster_size_does_not_change_results(
    spark, monkeypatch, similarity, boundary
):
    monkeypatch.setattr(crowds, "MIN_CROWD", 2)
    texts = (
        make_near_duplicate_corpus(11)
        + make_near_duplicate_cluster(60, length=70, edits=1)
        + make_near_duplicate_cluster(60, length=40, edits=3)
    )
    docs = make_documents(spark, texts)
    expected = brute_force(texts, similarity)
    assert_rows(
        find_near_duplicate_groups(docs, similarity, boundary=boundary), expected
    )
    representatives = {(component,) for _, _, component, _ in expected}
    assert_rows(
        drop_near_duplicates(docs, similarity).select("doc_id"), list(representatives)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = prose(3, 60_000)
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        long_text,
        long_text + " end",
        long_text + prose(4, 30_000),
    ]
    expected = brute_force(texts, Similarity(4, 85))
    assert [row[2] for row in expected] == [0, 0, 2, 3, 3, 5]
    assert_rows(
        find_near_duplicate_groups(make_documents(spark, texts), Similarity(4, 85)),
        expected,
    )


@pytest.fixture
def untidy(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (9, prose(1) + " more"),
        (None, prose(1)),
        (None, prose(2)),
        (9, prose(3)),
    ]
    docs = create_df(spark, "doc_id long, text string", [*rows, (7, None), (8, None)])
    return with_extra_columns(
        docs, "id", "size", "row", "stays", "_document", "component_id"
    )


def test_null_and_duplicate_ids_do_not_merge_groups(untidy):
    assert_rows(
        find_near_duplicate_groups(untidy).drop("n_shingles"),
        [
            (5, 5, 3),
            (5, 5, 3),
            (9, 5, 3),
            (None, 5, 3),
            (None, None, 0),
            (9, 9, 0),
            (7, 7, 0),
            (8, 8, 0),
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(untidy):
    deduplicated_df = drop_near_duplicates(untidy)
    assert deduplicated_df.columns == untidy.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, prose(1)), (None, prose(2)), (9, prose(3)), (7, None), (8, None)],
    )


def test_empty_table(spark):
    assert_rows(find_near_duplicate_groups(make_documents(spark, [])), [])


@pytest.mark.parametrize(("blocks", "boundary"), [(1, 0), (20, 4), (200, 40)])
def test_size_boundary_increases_with_longer_posting_lists(spark, blocks, boundary):
    rows = [
        (node, node % blocks, length, list(range(length)))
        for node in range(200)
        for length in (4, 40)
    ]
    sets = create_df(
        spark, "node long, block long, length int, elements array<long>", rows
    )
    assert choose_size_boundary(sets, sets) == boundary
