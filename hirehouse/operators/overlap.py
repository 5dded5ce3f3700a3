"""Find the exact nearest neighbours of sets by intersection size.

Counting shared members requires a self-join on member, which is only affordable for members of few sets.
High-degree members (*hubs*) are excluded from that join. Instead, each set stores its hubs as a bitmask,
and sets with the same mask form an equivalence class. Each class is compared with a block of sets at a
time, in tiles distributed across all tasks, and only its top matches from each block are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from hirehouse.operators.frames import distinct_values, lookup, union_all
from hirehouse.operators.hot_keys import salted_lookup_join
from hirehouse.operators.ranking import with_running_total, get_top_n_per_group
from hirehouse.session import checkpoint, get_shuffle_partitions

HUB_DEGREE_THRESHOLD = 200

BLOCK_SETS = 512

# Caps the bitmask size. Lower-degree members beyond the limit use the regular self-join, so results stay exact.
MAX_HUBS = 10_000


def find_top_overlaps(
    memberships: DataFrame,
    top_n: int,
    min_shared: int,
    hub_threshold: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """For each set, return the ``top_n`` other sets that share the most members with it (at least ``min_shared``).

    ``memberships`` has two columns, the set and its member. The result has ``item``, ``place``,
    ``other``, ``shared`` and the Jaccard index ``overlap``. Ties are broken by ascending ``other``.
    """
    edges = checkpoint(
        distinct_values(memberships, *memberships.columns).toDF("item", "member")
    )
    hub_candidates = (
        edges.groupBy("member").count().filter(col("count") > hub_threshold)
    )
    hubs = (
        hub_candidates.orderBy(desc("count"), "member")
        .limit(MAX_HUBS)
        .agg(collect_list("member").alias("all"))
    )
    hubs = checkpoint(hubs.select(posexplode("all").alias("hub", "member")))
    if not (hub_count := hubs.count()):
        pairs = _count_shared_members(edges)
    else:
        hubs = broadcast(hubs)
        non_hub_pairs = _count_shared_members(edges.join(hubs, "member", "left_anti"))
        pairs = _add_hub_overlaps(
            non_hub_pairs, edges.join(hubs, "member"), hub_count, top_n, min_shared
        )

    top_pairs = get_top_n_per_group(
        pairs.filter(col("shared") >= min_shared),
        ["item"],
        _overlap_sort_order(),
        top_n,
    )
    sizes = edges.groupBy("item").count()
    with_sizes = lookup(
        lookup(top_pairs, sizes.toDF("item", "size"), ["item"]),
        sizes.toDF("other", "other_size"),
        ["other"],
    )
    return with_sizes.selectExpr(
        "item",
        "place",
        "other",
        "shared",
        "shared / (size + other_size - shared) AS overlap",
    )


def _overlap_sort_order() -> list[Column]:
    return [desc("shared"), asc("other")]


def _count_shared_members(edges: DataFrame) -> DataFrame:
    """Count shared members once per pair of sets, then emit the pair in both directions."""
    pairs = edges.join(edges.withColumnRenamed("item", "other"), "member").filter(
        "item < other"
    )
    pair_counts = pairs.groupBy("item", "other").agg(F.count("*").alias("shared"))
    return pair_counts.selectExpr(
        "inline(array(struct(item, other), struct(other AS item, item AS other)))",
        "shared",
    )


def _add_hub_overlaps(
    non_hub_pairs: DataFrame,
    hub_edges: DataFrame,
    hub_count: int,
    top_n: int,
    min_shared: int,
) -> DataFrame:
    """Add shared hub counts to ``non_hub_pairs``, plus the pairs that could rank in the top N on hubs alone."""
    word_exprs = (
        f"bit_or(IF(hub DIV 64 = {word}, shiftleft(1L, hub % 64), 0L))"
        for word in range(hub_count // 64 + 1)
    )
    hub_masks = checkpoint(
        hub_edges.groupBy("item").agg(array(*map(expr, word_exprs)).alias("hubs"))
    )
    eligible_masks = hub_masks.filter(_count_common_bits("hubs", "hubs") >= min_shared)
    hub_pairs = _find_top_hub_overlaps(eligible_masks, hub_edges, top_n + 1, min_shared)
    pairs = (
        union_all(
            [
                non_hub_pairs,
                hub_pairs.filter("item <> other").withColumn("shared", lit(0)),
            ]
        )
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )
    pairs = lookup(
        lookup(pairs, hub_masks, ["item"]),
        hub_masks.toDF("other", "other_hubs"),
        ["other"],
    )
    shared_hub_count = coalesce(_count_common_bits("hubs", "other_hubs"), lit(0))
    return pairs.select(
        "item", "other", (col("shared") + shared_hub_count).alias("shared")
    )


def _count_common_bits(one: str, other: str) -> Column:
    counts = zip_with(one, other, lambda left, right: bit_count(left.bitwiseAND(right)))
    return aggregate(counts, lit(0), lambda acc, count: acc + count)


def _find_top_hub_overlaps(
    hub_masks: DataFrame, hub_edges: DataFrame, top_n: int, min_shared: int
) -> DataFrame:
    """Return each set's ``top_n`` matches by shared hubs only, including self-matches.

    Sets in the same class tie against any set, so only the ``top_n`` smallest items per class are candidates.
    """
    candidates = get_top_n_per_group(hub_masks, ["hubs"], [asc("item")], top_n)
    candidates = with_running_total(candidates, [], ["hubs", "item"], lit(1), "number")
    candidates = checkpoint(
        candidates.withColumn("block", expr(f"number DIV {BLOCK_SETS}"))
    )
    classes = candidates.filter("place = 1").selectExpr(
        "item AS class", "hubs", "block AS tile"
    )
    blocks = (
        candidates.groupBy("block")
        .agg(sort_array(collect_list(struct("item", "hubs"))).alias("sets"))
        .selectExpr(
            "block",
            "sets.item AS items",
            "transform(sets[0].hubs, (_, word) -> transform(sets, each -> each.hubs[word])) AS words",
        )
    )
    block_hubs = hub_edges.join(candidates, "item").select("hub", "block").distinct()
    class_block_pairs = (
        salted_lookup_join(
            hub_edges.join(classes.selectExpr("class AS item"), "item"),
            block_hubs,
            ["hub"],
            "inner",
        )
        .groupBy(col("item").alias("class"), "block")
        .count()
        .filter(col("count") >= min_shared)
        .join(classes, "class")
    )
    class_block_pairs = checkpoint(class_block_pairs)
    tiles = blocks.join(class_block_pairs.select("block", "tile").distinct(), "block")

    # A set's score is its index in the block minus the block size for each shared hub, so lower is better.
    scores_expr = f"""aggregate(
        filter(sequence(0, size(hubs) - 1), word -> hubs[word] <> 0),
        sequence(0, size(items) - 1),
        (so_far, word) -> zip_with(
            so_far, words[word], (score, bits) -> score - {BLOCK_SETS} * bit_count(bits & hubs[word])
        )
    )"""
    matches = (
        class_block_pairs.repartition(
            get_shuffle_partitions(class_block_pairs.sparkSession), "block", "tile"
        )
        .join(tiles, ["block", "tile"])
        .selectExpr(
            "class",
            "items",
            f"explode(slice(sort_array({scores_expr}), 1, {top_n})) AS score",
        )
        .selectExpr(
            "class",
            f"items[pmod(score, {BLOCK_SETS})] AS other",
            f"-floor(score / {BLOCK_SETS}) AS shared",
        )
    )
    top_matches = get_top_n_per_group(
        matches, ["class"], _overlap_sort_order(), top_n
    ).select("class", "other")
    return lookup(
        lookup(hub_masks, classes, ["hubs"], "inner"), top_matches, ["class"], "inner"
    ).select("item", "other")
