"""Recommend openings with item-to-item collaborative filtering on consecutive applications.

Two openings are linked each time a candidate applies to one right after the other, so the cost is linear
in the number of applications rather than quadratic. An opening's score for a candidate is its maximum
share of the links of any opening they applied to, times the probability that it was still accepting
applications when they were last seen. Ties, such as among unlinked openings, are broken by popularity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    stddev_pop,
    unix_date,
)

from hirehouse.conventions import APPLICATION_KEY
from hirehouse.operators.frames import lookup, union_all
from hirehouse.operators.ranking import with_running_total, get_top_n_per_group
from hirehouse.plans.applications import (
    filter_complete_entries,
    aggregate_by_application,
)
from hirehouse.session import checkpoint, get_shuffle_partitions

# Candidates are bucketed by last-seen day into periods of this length. Rankings are computed once per period.
PERIOD_DAYS = 14

# In days: the minimum spread of an opening's application dates, and the decay constant for openings
# that received their first application after the candidate was last seen.
MIN_SPREAD = 5.0
PATIENCE = 60.0

# Scale factor that makes the logistic function approximate the normal CDF.
NORMAL_SLOPE = 1.7

SALTS_PER_TASK = 4


def number_applications(applyfor: DataFrame) -> DataFrame:
    """Return each application with its start ``day``, per-candidate sequence ``number`` and candidate ``total``."""
    applications = aggregate_by_application(
        filter_complete_entries(applyfor), {"began": F.min("stage_in_time")}
    )
    numbered = with_running_total(
        applications,
        ["candidate_id"],
        ["began", "opening_id"],
        lit(1),
        "number",
        "total",
    )
    return numbered.withColumn("day", unix_date(col("began").cast("date"))).drop(
        "began"
    )


def recommend_with_holdout(
    applyfor: DataFrame, top_n: int = 5, min_applications: int = 3
) -> DataFrame:
    """Recommend openings to candidates with at least ``min_applications``, holding out their latest one.

    The hit rate on the held-out openings can be used to evaluate the model.
    """
    is_eligible = col("total") >= min_applications
    training_set = number_applications(applyfor).filter(
        ~is_eligible | (col("number") < col("total"))
    )
    return recommend_openings(
        training_set.withColumn("wanted", is_eligible).drop("total"), top_n
    )


def recommend_openings(applications: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` openings each candidate has not applied to, ranked by ``place``.

    ``applications`` is the output of :func:`number_applications`, with ``wanted`` set on all rows of the target
    candidates. For a candidate with n applications, the best openings are within the first n + ``top_n``
    entries of each ranking, so reading only those is equivalent to scoring every opening.
    """
    applications = checkpoint(applications)
    openings = checkpoint(_compute_opening_stats(applications))
    history = applications.filter("wanted")
    candidates = history.groupBy("candidate_id").agg(
        ((floor(F.max("day") / PERIOD_DAYS) + 0.5) * PERIOD_DAYS).alias("seen"),
        (count("*") + top_n).alias("needed"),
    )
    history = lookup(history.select(*APPLICATION_KEY), candidates, ["candidate_id"])
    linked = _rank_links(
        _compute_link_shares(applications),
        openings,
        history.select("opening_id", "seen").distinct(),
    )
    popular = openings.selectExpr(
        "other", "popularity", "popularity AS rank", "0F AS score"
    )

    applied = history.selectExpr("candidate_id", "opening_id AS other", "true AS taken")
    eligible_openings = (
        union_all(
            [
                join_top_ranks(history, linked, ["opening_id", "seen"]),
                join_top_ranks(candidates, popular, []),
                applied,
            ]
        )
        .groupBy("candidate_id", "other")
        .agg(*(F.max(name).alias(name) for name in ("score", "popularity", "taken")))
        .filter(isnull("taken"))
    )
    top_openings = get_top_n_per_group(
        eligible_openings, ["candidate_id"], [desc("score"), asc("popularity")], top_n
    )
    return top_openings.selectExpr("candidate_id", "place", "other AS opening_id")


def _compute_opening_stats(applications: DataFrame) -> DataFrame:
    """Compute application date statistics and a ``popularity`` rank by volume for each opening (``other``)."""
    openings = applications.groupBy(col("opening_id").alias("other")).agg(
        (-count("*")).alias("most_first"),
        F.min("day").alias("first_day"),
        avg("day").alias("mean_day"),
        (stddev_pop("day") + MIN_SPREAD).alias("spread"),
    )
    return with_running_total(
        openings, [], ["most_first", "other"], lit(1), "popularity"
    )


def _compute_link_shares(applications: DataFrame) -> DataFrame:
    """Compute the ``share`` of each opening's links that point to each ``other`` opening."""
    next_applications = applications.selectExpr(
        "candidate_id", "number - 1 AS number", "opening_id AS other"
    )
    links = (
        applications.join(
            next_applications.filter("number > 0"), ["candidate_id", "number"]
        )
        .selectExpr(
            "inline(array(struct(opening_id, other), struct(other AS opening_id, opening_id AS other)))"
        )
        .groupBy("opening_id", "other")
        .count()
    )
    totals = links.groupBy("opening_id").agg(F.sum("count").alias("links"))
    return lookup(links, totals, ["opening_id"]).selectExpr(
        "opening_id", "other", "count / links AS share"
    )


def _rank_links(
    shares: DataFrame, openings: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute the ``score`` and ``rank`` of each opening's links for every requested period."""
    open_probability = 1 / (
        1 + exp(NORMAL_SLOPE * (col("seen") - col("mean_day")) / col("spread"))
    )
    late_start_decay = exp(-greatest(col("first_day") - col("seen"), lit(0)) / PATIENCE)
    # Cast to single precision so that rounding differences from summation order cannot break ties.
    score = (col("share") * open_probability * late_start_decay).cast("float")
    scored = lookup(
        lookup(shares, openings, ["other"]), periods, ["opening_id"], "inner"
    ).select(
        "opening_id",
        "seen",
        "other",
        "popularity",
        score.alias("score"),
        (-score).alias("best_first"),
    )
    return with_running_total(
        scored, ["opening_id", "seen"], ["best_first", "popularity"], lit(1), "rank"
    )


def join_top_ranks(
    candidates: DataFrame, ranking: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each candidate row to the top ``needed`` entries of its ranking.

    Ranks are joined in pages of 8, 16, 32..., so a small request never scans a long ranking. A page can be
    a hot key, so requests are salted and each page is replicated for every salt that requests it.
    """
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(candidates.sparkSession)

    def rank_to_page(rank: Column) -> Column:
        return length(F.bin(rank + 7))

    requests = candidates.withColumn(
        "page", explode(sequence(rank_to_page(lit(1)), rank_to_page(col("needed"))))
    )
    requests = requests.withColumn("salt", pmod(F.hash("candidate_id"), num_salts))
    requested_pages = requests.select(*keys, "page", "salt").distinct()
    replicated = lookup(
        ranking.withColumn("page", rank_to_page(col("rank"))),
        requested_pages,
        [*keys, "page"],
        "inner",
    )
    return requests.join(replicated, [*keys, "page", "salt"]).filter("rank <= needed")
