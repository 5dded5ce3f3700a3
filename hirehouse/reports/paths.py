"""Path analysis of application stage sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    posexplode,
    sort_array,
    struct,
    when,
)

from hirehouse.conventions import APPLICATION_KEY
from hirehouse.functions.times import DAY, units_between
from hirehouse.operators.frames import lookup, union_all
from hirehouse.operators.ordered import IS_BOUNDARY_COLUMN, SLICE_COLUMN
from hirehouse.plans.applications import ENTRY_ORDER, group_entries_by_application
from hirehouse.plans.facts import STAGE_OUT_COLUMN_MAP
from hirehouse.session import checkpoint

PATH_SEPARATOR = " > "


def find_top_paths(applyfor: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` most common stage sequences, collapsing consecutive duplicate stages."""
    groups = group_entries_by_application(applyfor)
    is_stage_change = ~col("stage_in_name").eqNullSafe(col("stage_out_name"))
    segments = (
        groups.distinct_with_next(STAGE_OUT_COLUMN_MAP)
        .groupBy(*groups.slice_keys)
        .agg(
            _concat_in_order(
                when(is_stage_change, struct(*ENTRY_ORDER)), "stage_in_name"
            ).alias("path"),
            count_if(is_stage_change).alias("steps"),
            F.min("stage_in_time").alias("first"),
            F.max("stage_in_time").alias("last"),
        )
    )
    applications = (
        _merge_path_segments(checkpoint(segments), top_n)
        if groups.is_sliced
        else segments
    )
    paths = checkpoint(
        applications.groupBy("path").agg(
            count("*").alias("applications"),
            avg(units_between(col("first"), col("last"), DAY)).alias("avg_days"),
        )
    )
    total_applications = paths.agg(F.sum("applications")).scalar()
    top_paths = (
        paths.dropna()
        .withColumn("rarity", -col("applications"))
        .orderBy("rarity", "path")
        .limit(top_n)
    )
    ranked = top_paths.agg(
        sort_array(collect_list(struct("rarity", *paths.columns))).alias("rows")
    )
    return ranked.select(posexplode("rows").alias("index", "row")).select(
        (col("index") + 1).alias("place"),
        "row.path",
        "row.applications",
        (col("row.applications") / total_applications).alias("share"),
        "row.avg_days",
    )


def _concat_in_order(struct_col: Column, text_field: str) -> Column:
    return array_join(sort_array(collect_list(struct_col))[text_field], PATH_SEPARATOR)


def _merge_path_segments(segments: DataFrame, top_n: int) -> DataFrame:
    """Merge paths that span multiple slices into one row per application.

    A split path is only concatenated if it could rank in the top ``top_n``. A path's frequency is bounded
    by the number of applications with the same step count, so very long paths are pruned unless that bound
    reaches the cutoff. Pruned applications get a null path, so they still count towards the total.
    """
    complete_paths = segments.filter(~col(IS_BOUNDARY_COLUMN))
    partial_paths = segments.filter(IS_BOUNDARY_COLUMN)
    split_applications = partial_paths.groupBy(*APPLICATION_KEY).agg(
        F.sum("steps").alias("steps"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    top_counts = (
        complete_paths.groupBy("path")
        .count()
        .orderBy(desc("count"))
        .select("count")
        .take(top_n)
    )
    min_count = top_counts[-1]["count"] if len(top_counts) == top_n else 0
    eligible_lengths = (
        union_all([complete_paths, split_applications])
        .groupBy("steps")
        .count()
        .filter(col("count") >= min_count)
    )
    eligible_keys = lookup(
        split_applications, eligible_lengths, ["steps"], "left_semi"
    ).select(*APPLICATION_KEY)
    merged_paths = (
        lookup(
            partial_paths.filter("steps > 0"),
            eligible_keys,
            APPLICATION_KEY,
            "left_semi",
        )
        .groupBy(*APPLICATION_KEY)
        .agg(_concat_in_order(struct(SLICE_COLUMN, "path"), "path").alias("path"))
    )
    return union_all(
        [complete_paths, lookup(split_applications, merged_paths, APPLICATION_KEY)]
    )
