"""Group near duplicates with an exact Jaccard self-join on word shingles.

1. Rows with identical shingle sets are deduplicated into one set.
2. A set whose smallest shingle hashes are mostly unique to it cannot match another set and is pruned.
   This prefix filter shuffles about a quarter of the shingles and leaves few sets for the later steps.
3. Each remaining set is reduced to its *core*: the shingles it shares with any other set, rarest first. Sets
   with the same size and core, such as pages from one template, are grouped into a *family*.
4. Matching sets share two shingles within short prefixes of their cores. The size-aware heavy-light join in
   :mod:`size_aware` finds these candidates, and :mod:`tiles` verifies them on the full cores. Pairs within
   a dense cluster of near duplicates already resolved by :mod:`crowds` are skipped.
5. The resulting links are merged into connected components.

No step introduces false negatives. Shingles are compared by 64-bit hash. Every step is materialised to shared storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from hirehouse.functions.columns import named
from hirehouse.llm import tiles
from hirehouse.llm.crowds import resolve_dense_clusters
from hirehouse.llm.shingles import Similarity, shingle_set
from hirehouse.llm.size_aware import SUBSET_SIZE, find_candidate_blocks
from hirehouse.operators.frames import broadcast_if_small, lookup
from hirehouse.operators.graphs import connected_components
from hirehouse.operators.hot_keys import salted_lookup_join
from hirehouse.session import session_settings, write_through

# The prefix filter probes one extra shingle per this many, so an incidental shared line is not enough to pass.
SHINGLES_PER_PROBE = 20

SET_KEY = ["digest", "check"]

# Without this, Spark keeps the shuffle files of a materialised step until a later garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    boundary: int | None = None,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of every row. Other columns are ignored.

    ``component_id`` is the minimum id in the row's connected component, including its own, and ``n_links``
    counts the other rows it matches directly. Null, empty and blank texts have no shingles and no links.
    Duplicate rows match each other. Matching uses only the text, so null or duplicate ids create no links;
    a component with only null ids has a null ``component_id``. Empty input returns no rows.
    ``boundary`` overrides the cost-based size threshold between small and large sets.
    """
    rows = _assign_components(
        docs, similarity, id_column, text_column, count_links=True, boundary=boundary
    )
    return rows.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each component, preserving all columns.

    Rows with the same id and text count as one document and are deduplicated to a single row.
    Texts with no words are otherwise all retained.
    """
    key = "document"
    is_canonical = col("row_key") == col("first.row_key")
    duplicates = write_through(
        _assign_components(docs, similarity, id_column, text_column, count_links=False)
        .groupBy(struct("id", "row_key").alias(key), is_canonical.alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    document_key = struct(
        named(id_column).alias("id"), _row_key(id_column, text_column)
    )
    keyed = docs.select(
        document_key.alias(key), struct(*map(named, docs.columns)).alias("row")
    )
    deduplicated = keyed.join(
        broadcast_if_small(duplicates.select(key)), key, "left_anti"
    )
    repeated_keys = duplicates.filter("stays").select(key)
    if not repeated_keys.isEmpty():
        canonical_row = min_by("row", to_json("row")).alias("row")
        deduplicated = deduplicated.union(
            keyed.join(repeated_keys, key, "left_semi").groupBy(key).agg(canonical_row)
        )
    return deduplicated.select("row.*")


def _row_key(id_column: str, text_column: str) -> Column:
    return xxhash64(named(id_column), named(text_column)).alias("row_key")


def _assign_components(
    docs: DataFrame,
    similarity: Similarity,
    id_column: str,
    text_column: str,
    count_links: bool,
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's ``id``, ``row_key``, ``size``, ``n_links`` and its component's canonical row (``first``).

    If ``count_links`` is false, ``n_links`` may include rows that are only linked transitively.
    """
    texts = docs.select(
        named(id_column).alias("id"),
        _row_key(id_column, text_column),
        named(text_column).alias("text"),
    )
    rows = write_through(
        _with_shingle_sets(texts, similarity).select("id", "row_key", "size", *SET_KEY)
    )
    sort_key = struct(isnull("id").alias("has_no_id"), "id", "row_key")
    sets = write_through(
        rows.filter("size > 0")
        .groupBy(*SET_KEY, "size")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )
    with session_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        cores = write_through(
            _build_cores(
                texts,
                write_through(_find_candidate_sets(texts, sets, similarity)),
                similarity,
            )
        )
    near_duplicates = _find_near_duplicates(cores, similarity, count_links, boundary)
    linked = (
        sets.join(near_duplicates, "node", "left")
        .select(
            *SET_KEY,
            coalesce("component_first", "first").alias("first"),
            expr("copies - 1 + coalesce(partners, 0)").alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return (
        salted_lookup_join(rows, linked, SET_KEY)
        .withColumn("first", coalesce("first", sort_key))
        .fillna({"n_links": 0})
    )


def _with_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    other_columns = [name for name in texts.columns if name != "text"]
    return texts.select(
        *other_columns, shingle_set("text", similarity.words).alias("set")
    ).select(*other_columns, "set.*")


def _find_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Apply a prefix filter to find the sets that may match a different set.

    A matching set lacks at most ``size - least_overlap`` of a set's shingles. So if each prefix holds that many
    of the smallest hashes plus some extra probes, both prefixes contain the pair's first few shared hashes.
    """

    def num_probes(num_shingles: Column) -> Column:
        return 1 + floor(num_shingles / SHINGLES_PER_PROBE)

    size = col("size")
    min_overlap = similarity.least_overlap(size)
    prefix_size = least(size, size - min_overlap + num_probes(size))
    unshared_counts = (
        _with_shingle_sets(texts.select("text"), similarity)
        .select(
            "digest",
            explode(F.slice("shingles", 1, prefix_size.cast("int"))).alias("shingle"),
        )
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
        .filter("digest = last")
        .groupBy("digest")
        .count()
    )
    shared_count = prefix_size - coalesce("count", lit(0))
    return (
        sets.join(unshared_counts, "digest", "left")
        .filter(shared_count >= num_probes(min_overlap))
        .drop("count")
    )


def _build_cores(
    texts: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate sets whose ``core`` is large enough to match, with their ``family`` key."""
    candidate_keys = broadcast_if_small(
        candidates.selectExpr("first.row_key", "node", "copies", "digest AS expected")
    )
    shingled = _with_shingle_sets(
        texts.join(candidate_keys, "row_key"), similarity
    ).filter("digest = expected")
    shingled = write_through(shingled.select("node", "copies", "shingles"))
    shingled = shingled.filter("copies = 1").union(
        shingled.filter("copies > 1").dropDuplicates(["node"])
    )
    postings = shingled.select("node", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    family_key = struct(
        xxhash64("size", "core").alias("digest"),
        xxhash64("core", "size").alias("check"),
    )
    return (
        salted_lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .groupBy("node")
        .agg(rarest_first.alias("core"))
        .join(candidates, "node")
        .select(
            "node",
            "size",
            "copies",
            "first",
            "core",
            F.size("core").alias("core_size"),
            family_key.alias("family"),
        )
        .filter(col("core_size") >= similarity.least_overlap(col("size")))
    )


def _find_near_duplicates(
    cores: DataFrame, similarity: Similarity, count_links: bool, boundary: int | None
) -> DataFrame:
    """Return each ``node`` that matches rows of other sets, with their count (``partners``) and its ``component_first``."""
    # The sentinel provides a second common element for sets small enough to match on a single shared shingle.
    padded_core = array_append("core", lit(0).cast("long"))
    families = write_through(
        cores.withColumn(
            "prefix",
            F.slice(
                padded_core, 1, _prefix_length(similarity.least_overlap(col("size")))
            ),
        )
        .groupBy(
            "family", "size", "core_size", "prefix", array_min("core").alias("anchor")
        )
        .agg(
            F.min("node").alias("node"),
            F.sum("copies").alias("weight"),
            F.min("first").alias("first"),
        )
    )
    sets = cores.select("node", "size", "core").join(
        families.select("node", "weight"), "node"
    )
    resolved = write_through(resolve_dense_clusters(sets, similarity, count_links))
    with_clusters = families.join(resolved.select("node", "crowd"), "node", "left")
    links = write_through(
        _link_families(with_clusters, sets, similarity, boundary).unionByName(
            resolved.drop("crowd")
        )
    )
    components = write_through(
        families.join(
            links.groupBy("node").agg(F.sum("partners").alias("outside")),
            "node",
            "left",
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .selectExpr(
            "family",
            "weight",
            "first",
            "coalesce(outside, 0) AS outside",
            "coalesce(root, node) AS root",
        )
    )
    canonical_rows = components.groupBy("root").agg(
        F.min("first").alias("component_first")
    )
    components = lookup(components.drop("first"), canonical_rows, ["root"], "inner")
    matches_own_family = similarity.links(
        col("core_size").cast("long"), col("size"), col("size")
    )
    internal_links = when(matches_own_family, col("weight") - col("copies")).otherwise(
        0
    )
    members = salted_lookup_join(cores, components, ["family"], "inner").withColumn(
        "partners", internal_links + col("outside")
    )
    return members.filter("partners > 0").select("node", "component_first", "partners")


def _prefix_length(min_overlap: Column) -> Column:
    return (col("core_size") - min_overlap + SUBSET_SIZE).cast("int")


def _link_families(
    families: DataFrame, sets: DataFrame, similarity: Similarity, boundary: int | None
) -> DataFrame:
    """Return the verified links between families that are not in the same dense cluster (``crowd``).

    The smaller set of each pair is indexed, which allows a shorter prefix. Each cluster gets its own blocks.
    """
    min_overlap = similarity.least_overlap_upwards(col("size"))
    length = F.size("prefix").alias("length")
    indexed = families.filter(col("core_size") >= min_overlap).withColumn(
        "anchor", coalesce("crowd", "anchor")
    )
    block_index = write_through(
        tiles.with_blocks(indexed).select(
            "node",
            "crowd",
            "block",
            length,
            F.slice("prefix", 1, _prefix_length(min_overlap)).alias("elements"),
        )
    )
    probes = families.select("node", "crowd", length, col("prefix").alias("elements"))
    candidates = find_candidate_blocks(probes, block_index, boundary).join(
        families.select("node", "core_size"), "node"
    )
    return tiles.verify_candidates(
        write_through(candidates.distinct()), block_index, sets, similarity
    )
