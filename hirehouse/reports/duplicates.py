"""Fuzzy matching and scoring of likely duplicate candidate records.

Records are matched on three fields: name, email and phone, each normalized and compared as a whole. Two
values are *one typo* apart if deleting at most one character from each makes them equal, which covers a
substituted, deleted, repeated or transposed character. Two records are compared if

* two of their three fields are each within one typo,
* they share a contact, and their names are similar enough to reach the score threshold or one is missing, or
* they share a contact, and one of them is the first record with that contact.

The same rule applies to blocks of every size. Records that are equal in two fields are compared with the
first of them, their representative, and a contact's weight decreases as more distinct names use it. This
avoids an all-pairs comparison for a heavily duplicated person or an agency's shared mailbox.
"""

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    exp,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    log10,
    log2,
    posexplode,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hirehouse.functions.columns import all_not_null
from hirehouse.functions.contacts import (
    canonical_email,
    canonical_name,
    normalize_phone,
    slip_keys,
)
from hirehouse.functions.text import extract_digits
from hirehouse.operators.edit_distance import find_similar_texts
from hirehouse.operators.frames import (
    distinct_values,
    prevent_broadcast,
    shuffled_lookup,
    union_all,
)
from hirehouse.operators.graphs import connected_components
from hirehouse.operators.hot_keys import salted_lookup_join
from hirehouse.session import run_concurrently, write_through

# Match weights, as log-odds that two records are the same person: the prior, and what each comparison adds.
PRIOR_WEIGHT = -4.0
CONTACT_MATCH_WEIGHT = 5.5
EMAIL_TYPO_WEIGHT = 4.0
NUMBER_TYPO_WEIGHT = 1.5
CONTACT_MISMATCH_WEIGHT = -1.0
NAME_MATCH_WEIGHT = 3.0

# Penalty on the name weight for each tenfold increase in ids that share the name but have different contacts.
COMMON_NAME_WEIGHT = 2.0

# Names below this similarity count as a full mismatch, however far below it they are.
NAME_SIMILARITY_FLOOR = 0.5

CONTACT_FIELDS = ("email", "phone")
MATCH_FIELDS = (*CONTACT_FIELDS, "name")

# Fields used to generate pairs. Phone is never first in a two-field rule, as numbers have the most near matches.
BLOCKING_RULES = (
    ("email", "name"),
    ("email", "phone"),
    ("name", "phone"),
    ("email",),
    ("phone",),
)

# Blocks of up to this many records are compared pairwise. Larger ones are joined on typo keys, with the same result.
SMALL_BLOCK_SIZE = 32


def find_likely_duplicates(
    candidates: DataFrame, min_score: float = 0.5, home_country: str | None = None
) -> DataFrame:
    """Return pairs of ids, smaller first, with a match ``score`` from 0 to 1 and the underlying field comparisons.

    Records that share a contact and reach ``min_score`` are paired directly, or linked through the first records
    with their names. Records with different names and only one shared contact score under 0.19 and are not likely
    duplicates; an even lower ``min_score`` pairs them only with the first record that has the contact.

    ``home_country`` is the calling code assumed for phone numbers that start with a single zero instead of a code.
    """
    records = _prepare_records(candidates, home_country)
    spark = records.sparkSession
    primary_fields = dict.fromkeys(field for field, *rest in BLOCKING_RULES if rest)
    similar_values = run_concurrently(
        spark,
        lambda field: write_through(_find_similar_values(records, field)),
        primary_fields,
    )
    pairs_by_rule = run_concurrently(
        spark,
        lambda rule: write_through(
            _generate_candidate_pairs(records, similar_values, *rule)
        ),
        BLOCKING_RULES,
    )
    exact_matches = write_through(
        _with_first_duplicate(records.filter(coalesce(*CONTACT_FIELDS).isNotNull()))
    )
    name_pairs = write_through(
        _generate_pairs_by_name(
            _build_contact_blocks(
                exact_matches.filter("record = partner"), pairs_by_rule[CONTACT_FIELDS]
            ),
            min_score,
        )
    )
    return (
        _join_pair_records(
            union_all(
                [
                    *pairs_by_rule.values(),
                    exact_matches.select("record", "partner"),
                    name_pairs,
                ]
            ),
            records,
        )
        .filter("one.candidate_id < other.candidate_id")
        .groupBy(
            "one.candidate_id", col("other.candidate_id").alias("other_candidate_id")
        )
        .agg(F.max(_score_pair(col("one"), col("other"))).alias("best"))
        .select("candidate_id", "other_candidate_id", "best.*")
        .filter(col("score") >= min_score)
    )


def match_imports(
    imports: DataFrame, candidates: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Map each imported id to the smallest existing ``candidate_id`` and the ``first_import_id`` of the same person.

    Records linked transitively by likely duplicates are the same person. ``candidate_id`` is null for new people.
    """

    def tag_with_source(df: DataFrame, is_import: bool) -> DataFrame:
        tagged_id = struct(
            lit(is_import).alias("is_import"), col("candidate_id").alias("id")
        )
        return df.filter("candidate_id IS NOT NULL").select(
            tagged_id.alias("candidate_id"), "candidate_name", *CONTACT_FIELDS
        )

    tagged_imports = tag_with_source(imports, True)
    pairs = find_likely_duplicates(
        tagged_imports.union(tag_with_source(candidates, False)), min_score
    )
    components = connected_components(
        pairs.select("candidate_id", "other_candidate_id")
    )
    resolved_imports = (
        tagged_imports.selectExpr("candidate_id AS node")
        .distinct()
        .join(prevent_broadcast(components), "node", "left")
    )
    resolved_imports = resolved_imports.selectExpr(
        "node.id AS import_id", "coalesce(root, node) AS person"
    )
    first_import_ids = resolved_imports.groupBy("person").agg(
        F.min("import_id").alias("first_import_id")
    )
    return shuffled_lookup(resolved_imports, first_import_ids, ["person"]).selectExpr(
        "import_id",
        "IF(person.is_import, NULL, person.id) AS candidate_id",
        "first_import_id",
    )


def _prepare_records(candidates: DataFrame, home_country: str | None) -> DataFrame:
    """Normalize and deduplicate records, adding value frequencies per field and a ``record`` key that sorts by id."""
    normalized = candidates.filter("candidate_id IS NOT NULL").select(
        "candidate_id",
        canonical_name(col("candidate_name")).alias("name"),
        canonical_email(col("email")).alias("email"),
        normalize_phone(col("phone"), home_country).alias("phone"),
    )
    records = deduplicated = write_through(normalized.distinct())
    user_keys = {
        "email": col("name"),
        "phone": col("name"),
        "name": struct(*CONTACT_FIELDS),
    }
    for field, user_key in user_keys.items():
        frequencies = deduplicated.groupBy(field).agg(
            count_distinct(user_key).alias(f"{field}_users")
        )
        records = shuffled_lookup(records, frequencies, [field])
    return write_through(
        records.withColumn(
            "record", struct("candidate_id", xxhash64(*MATCH_FIELDS).alias("details"))
        )
    )


def _generate_candidate_pairs(
    records: DataFrame,
    similar_values: Mapping[str, DataFrame],
    primary_field: str,
    secondary_field: str | None = None,
) -> DataFrame:
    """Pair each ``record`` with its representative, the first record that equals it on the blocking fields.

    Two-field rules also pair representatives that are within one typo on both fields.
    """
    blocking_keys = (
        [primary_field, secondary_field] if secondary_field else [primary_field]
    )
    keyed_records = records.filter(all_not_null(*blocking_keys)).select(
        "record", *blocking_keys
    )
    representatives = keyed_records.groupBy(*blocking_keys).agg(
        F.min("record").alias("partner")
    )
    exact_pairs = salted_lookup_join(
        keyed_records, representatives, blocking_keys, "inner", join=shuffled_lookup
    )
    exact_pairs = exact_pairs.filter("record <> partner").select("record", "partner")
    if not secondary_field:
        return exact_pairs

    repeated_values = (
        representatives.groupBy(primary_field)
        .count()
        .filter("count > 1")
        .select(primary_field, primary_field, "count")
    )
    value_pairs = write_through(similar_values[primary_field].union(repeated_values))
    small_blocks = value_pairs.filter(col("near_holders") <= SMALL_BLOCK_SIZE)
    large_blocks = value_pairs.filter(col("near_holders") > SMALL_BLOCK_SIZE)
    left = representatives.toDF(primary_field, secondary_field, "record")
    right = representatives.toDF("near", secondary_field, "partner")

    small_block_pairs = (
        shuffled_lookup(left, small_blocks, [primary_field], "inner")
        .join(
            prevent_broadcast(right.withColumnRenamed(secondary_field, "theirs")),
            "near",
        )
        .filter(
            _is_within_one_typo(secondary_field, col(secondary_field), col("theirs"))
        )
    )
    large_block_records = shuffled_lookup(
        right, distinct_values(large_blocks, "near"), ["near"], "left_semi"
    )
    large_block_pairs = (
        shuffled_lookup(left, large_blocks, [primary_field], "inner")
        .select("record", "near", _explode_typo_keys(secondary_field))
        .join(
            prevent_broadcast(
                large_block_records.select(
                    "partner", "near", _explode_typo_keys(secondary_field)
                )
            ),
            ["near", "slip"],
        )
    )
    return union_all(
        pairs.select("record", "partner")
        for pairs in (exact_pairs, small_block_pairs, large_block_pairs)
    )


def _join_pair_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Deduplicate pairs, drop self-pairs and join the full records as ``one`` (the smaller key) and ``other``."""
    ordered_keys = (
        "least(record, partner) AS one_key",
        "greatest(record, partner) AS other_key",
    )
    pairs = pairs.filter("record <> partner").selectExpr(*ordered_keys).distinct()
    for side in ("one", "other"):
        side_records = records.selectExpr(
            f"record AS {side}_key", f"struct(*) AS {side}"
        )
        pairs = shuffled_lookup(pairs, side_records, [f"{side}_key"], "inner")
    return pairs


def _with_first_duplicate(records: DataFrame) -> DataFrame:
    """Add ``partner``, the key of the first record that is equal on all match fields."""
    representatives = records.groupBy(*MATCH_FIELDS).agg(
        F.min("record").alias("partner")
    )
    return salted_lookup_join(
        records,
        representatives,
        MATCH_FIELDS,
        "inner",
        match_nulls=True,
        join=shuffled_lookup,
    )


def _build_contact_blocks(
    records: DataFrame, email_phone_pairs: DataFrame
) -> DataFrame:
    """Group records into blocks (``circle``) by a shared contact, or by emails and phones both within one typo.

    ``points`` is the weight of the block's contacts. Its records with the same name and ``side`` are interchangeable.
    """

    def build_exact_blocks(field: str, other_field: str) -> DataFrame:
        weight = _frequency_adjusted_weight(
            lit(CONTACT_MATCH_WEIGHT), col(f"{field}_users")
        )
        columns = {"circle": col(field), "side": isnull(other_field), "points": weight}
        return records.filter(all_not_null(field)).withColumns(columns)

    left, right = col("one"), col("other")
    left_contacts, right_contacts = (
        [record[field].alias(field) for field in CONTACT_FIELDS]
        for record in (left, right)
    )
    contacts_differ = struct(*left_contacts) != struct(*right_contacts)
    sides = array(
        struct(*left_contacts, lit(False).alias("side")),
        struct(*right_contacts, contacts_differ.alias("side")),
    )
    fuzzy_blocks = _join_pair_records(email_phone_pairs, records).select(
        concat_ws(" ", *left_contacts, *right_contacts).alias("circle"),
        sum(_compare_contact(left, right, field)[0] for field in CONTACT_FIELDS).alias(
            "points"
        ),
        inline(sides),
    )
    block_dfs = [
        shuffled_lookup(records, fuzzy_blocks.distinct(), CONTACT_FIELDS, "inner")
    ]
    block_dfs += [
        build_exact_blocks(*fields) for fields in permutations(CONTACT_FIELDS)
    ]
    return union_all(
        df.select("circle", "points", "side", "name", "record") for df in block_dfs
    )


def _generate_pairs_by_name(blocks: DataFrame, min_score: float) -> DataFrame:
    """Pair each ``record`` with the representatives of every name in its blocks with which it can reach ``min_score``."""
    multi_record_blocks = (
        blocks.groupBy("circle").count().filter("count > 1").select("circle")
    )
    members = write_through(
        shuffled_lookup(blocks, multi_record_blocks, ["circle"], "left_semi")
    )
    min_log_odds = (
        math.log(min_score / (1 - min_score))
        if 0 < min_score < 1
        else math.copysign(math.inf, min_score - 0.5)
    )
    min_agreement = (min_log_odds - PRIOR_WEIGHT - col("points")) / NAME_MATCH_WEIGHT
    names = members.select("circle", "name", min_agreement.alias("needed")).distinct()

    variants = names.filter(all_not_null("name")).select(
        "*", posexplode(_name_variants(col("name"))).alias("way", "text")
    )
    texts = variants.select(
        struct("circle", "way").alias("block"),
        col("name").alias("id"),
        "text",
        greatest((col("needed") + 3) / 4, lit(NAME_SIMILARITY_FLOOR)).alias("least"),
    )
    similar_names = find_similar_texts(texts).selectExpr(
        "block.circle", "id AS name", "other_id AS near"
    )
    # A null name has zero weight, so pair it with every name in blocks whose contacts alone reach the threshold.
    contact_matches = names.filter("round(needed, 9) <= 0")
    null_names = contact_matches.filter("name IS NULL").selectExpr(
        "circle", "name AS near"
    )
    name_pairs = similar_names.union(
        shuffled_lookup(contact_matches, null_names, ["circle"], "inner").select(
            *similar_names.columns
        )
    )
    name_pairs = name_pairs.selectExpr(
        "circle", "stack(2, name, near, near, name) AS (name, near)"
    ).distinct()

    representatives = members.groupBy("circle", col("name").alias("near"), "side").agg(
        F.min("record").alias("partner")
    )
    partners = shuffled_lookup(
        name_pairs,
        representatives.drop("side"),
        ["circle", "near"],
        "inner",
        match_nulls=True,
    )
    return shuffled_lookup(
        members, partners, ["circle", "name"], "inner", match_nulls=True
    ).select("record", "partner")


def _find_similar_values(records: DataFrame, field: str) -> DataFrame:
    """Pair each value of ``field`` with the more frequent values one typo away, and their record counts.

    Matches per value are bounded by the alphabet size and its length. On a frequency tie, the greater value is ``near``.
    """
    value_counts = records.filter(all_not_null(field)).groupBy(field).count()
    typo_keys = value_counts.select(field, "count", _explode_typo_keys(field))
    value_pairs = typo_keys.join(
        prevent_broadcast(typo_keys.toDF("near", "near_holders", "slip")), "slip"
    )
    ordered_pairs = value_pairs.filter(
        f"count < near_holders OR count = near_holders AND {field} < near"
    )
    return ordered_pairs.select(field, "near", "near_holders").distinct()


def _explode_typo_keys(field: str) -> Column:
    return explode(_all_typo_keys(field, col(field))).alias("slip")


def _all_typo_keys(field: str, value: Column) -> Column:
    variants = _name_variants(value) if field == "name" else array(value)
    return array_distinct(flatten(transform(variants, slip_keys)))


def _is_within_one_typo(field: str, left: Column, right: Column) -> Column:
    """Check whether two values are within one typo.

    A typo is at most two edits, so edit distance is a cheaper prefilter. Names skip it as their words may be reordered.
    """
    shares_typo_key = arrays_overlap(
        _all_typo_keys(field, left), _all_typo_keys(field, right)
    )
    return (
        shares_typo_key
        if field == "name"
        else (levenshtein(left, right) <= 2) & shares_typo_key
    )


def _name_variants(name: Column) -> Column:
    """Return the name as written and with its words sorted, to allow for differences in word order."""
    return array(name, array_join(sort_array(split(name, " ")), " "))


def _score_pair(left: Column, right: Column) -> Column:
    """Return a struct with the match ``score`` of two records and their field comparisons.

    Name agreement ranges from 1 for equal names to -1 for a similarity of 0.5 or less.
    """
    max_length = greatest(length(left["name"]), length(right["name"]))
    distances = zip_with(
        _name_variants(left["name"]),
        _name_variants(right["name"]),
        lambda a, b: levenshtein(a, b),
    )
    similarity = 1 - array_min(distances) / max_length
    name_frequency = greatest(left["name_users"], right["name_users"], lit(1))
    rarity = greatest(
        1 - COMMON_NAME_WEIGHT * log10(name_frequency) / NAME_MATCH_WEIGHT, lit(0.5)
    )
    agreement = when(similarity < NAME_SIMILARITY_FLOOR, -1.0).otherwise(
        4 * similarity - 3
    )
    log_odds = lit(PRIOR_WEIGHT) + coalesce(
        NAME_MATCH_WEIGHT * least(agreement, agreement * rarity), lit(0.0)
    )

    match_types = []
    for field in CONTACT_FIELDS:
        weight, match_type = _compare_contact(left, right, field)
        log_odds += weight
        match_types.append(match_type.alias(f"{field}_match"))
    return struct(
        (1 / (1 + exp(-log_odds))).alias("score"),
        similarity.alias("name_similarity"),
        *match_types,
    )


def _compare_contact(left: Column, right: Column, field: str) -> tuple[Column, Column]:
    """Compare two records on a contact field and return the weight and match type."""
    left_value = left[field]
    right_value = right[field]
    is_exact_match = left_value == right_value
    shares_typo_key = arrays_overlap(slip_keys(left_value), slip_keys(right_value))
    frequency = greatest(left[f"{field}_users"], right[f"{field}_users"])
    # Different people's phone numbers and email addresses often differ by a single digit.
    typo_weight = when(
        extract_digits(left_value) == extract_digits(right_value), EMAIL_TYPO_WEIGHT
    ).otherwise(NUMBER_TYPO_WEIGHT)
    match_weight = _frequency_adjusted_weight(
        when(is_exact_match, CONTACT_MATCH_WEIGHT).otherwise(typo_weight), frequency
    )
    weight = (
        when(shares_typo_key, match_weight)
        .when(~is_exact_match, CONTACT_MISMATCH_WEIGHT)
        .otherwise(0.0)
    )
    return weight, when(is_exact_match, "same").when(shares_typo_key, "typo")


def _frequency_adjusted_weight(weight: Column, frequency: Column) -> Column:
    return weight / sqrt(log2(greatest(frequency, lit(2))))
