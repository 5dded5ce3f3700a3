"""Job opening reports: funnels, hiring metrics, overdue applications and candidate overlap."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    get,
    grouping,
    inline,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from hirehouse.conventions import (
    APPLICATION_KEY,
    CLOSING_STAGES,
    HIRED,
    MAIN_STAGES,
    OFFERED,
)
from hirehouse.functions.columns import all_not_null
from hirehouse.functions.text import has_value, null_if_sentinel
from hirehouse.functions.times import (
    DAY,
    month_start,
    time_literal,
    units_between,
    within_sla,
)
from hirehouse.operators.frames import distinct_values, lookup, union_all
from hirehouse.operators.funnels import count_steps_reached
from hirehouse.operators.overlap import find_top_overlaps
from hirehouse.operators.ranking import (
    GROUP_SIZE_COLUMN,
    compute_exact_quantiles,
    with_running_total,
    get_top_n_per_group,
    get_values_at_ranks,
)
from hirehouse.plans.applications import (
    filter_complete_entries,
    first_entry_time,
    application_outcome,
    aggregate_by_application,
    progress_aggregates,
    with_department,
)
from hirehouse.plans.dimensions import is_open, status_label
from hirehouse.plans.facts import with_opening_counts

# Output column names for the application count at each main stage.
FUNNEL_COUNTS = ("applied", "screened", "interviewed", "offered", "hired")

# Maps each output column to the SQL expression summed across openings.
OPENING_TOTALS = {
    "openings": "1",
    "seats": "num_positions",
    "applicants": "total_uv",
    "hires": "total_hired",
}

# A frequent-items sketch of this size has a count error below 0.03% of its input rows.
MAX_TRACKED_OPENINGS = 10_000


def get_open_opening_ids(jobs: DataFrame) -> DataFrame:
    """Return the distinct IDs of openings with at least one row marked as open."""
    return distinct_values(jobs.filter(is_open()), "opening_id")


def compute_ordered_funnel(applyfor: DataFrame) -> DataFrame:
    """Count the applications per opening that reached each main stage after all preceding stages."""
    progress = count_steps_reached(
        filter_complete_entries(applyfor),
        APPLICATION_KEY,
        "stage_in_time",
        "stage_in_name",
        MAIN_STAGES,
    )
    return progress.groupBy("opening_id").agg(
        count("*").alias("applications"),
        *(
            count_if(col("reached") > index).alias(name)
            for index, name in enumerate(FUNNEL_COUNTS)
        ),
    )


def compute_time_to_hire(applyfor: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize the days from first stage entry to hire, by department and hire month."""
    time_aggregates = {
        "started_at": F.min("stage_in_time"),
        "hired_at": first_entry_time(HIRED),
    }
    hired_at = col("hired_at")
    hires = (
        aggregate_by_application(filter_complete_entries(applyfor), time_aggregates)
        .filter(hired_at.isNotNull())
        .withColumns(
            {
                "month": month_start(hired_at),
                "days": units_between(col("started_at"), hired_at, DAY),
            }
        )
    )
    quantiles = {"median_days": 0.5, "max_days": 1.0}
    stats = compute_exact_quantiles(
        with_department(hires, jobs), ["department_id", "month"], "days", quantiles
    )
    return stats.withColumnsRenamed({GROUP_SIZE_COLUMN: "hires", "mean": "avg_days"})


def compute_offer_outcomes(applyfor: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute current offer outcomes and the acceptance rate, by department and month of first offer."""
    offers = aggregate_by_application(
        filter_complete_entries(applyfor),
        {"outcome": application_outcome(), "offered_at": first_entry_time(OFFERED)},
    )
    outcome = col("outcome")
    return (
        with_department(offers.filter(isnotnull("offered_at")), jobs)
        .groupBy("department_id", month_start(col("offered_at")).alias("month"))
        .agg(
            count("*").alias("offers"),
            *(count_if(outcome == name).alias(name.lower()) for name in CLOSING_STAGES),
            count_if(~outcome.isin(*CLOSING_STAGES)).alias("pending"),
        )
        .withColumn(
            "acceptance_rate", try_divide("hired", col("offers") - col("pending"))
        )
    )


def compute_time_to_fill(applyfor: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute each opening's hire count, time to fill all positions and remaining positions."""
    openings = (
        jobs.filter(isnotnull("opening_id"))
        .groupBy("opening_id")
        .agg(
            F.max("num_positions").alias("num_positions"),
            F.min("start_date").alias("start_date"),
        )
    )
    hire_entries = filter_complete_entries(applyfor).filter(
        col("stage_in_name") == HIRED
    )
    hires = lookup(
        aggregate_by_application(hire_entries, {"hired_at": F.min("stage_in_time")}),
        openings,
        ["opening_id"],
        "inner",
    )
    num_positions = col("num_positions")
    fill_times = get_values_at_ranks(
        hires, ["opening_id", "num_positions"], "hired_at", {"filled_at": num_positions}
    )
    num_hires = coalesce(GROUP_SIZE_COLUMN, lit(0))
    return openings.join(fill_times.drop("num_positions"), "opening_id", "left").select(
        "opening_id",
        "num_positions",
        num_hires.alias("hires"),
        "filled_at",
        datediff(col("filled_at").cast("date"), "start_date").alias("days_to_fill"),
        when(num_positions > num_hires, num_positions - num_hires)
        .when(num_positions.isNotNull(), 0)
        .alias("seats_left"),
    )


def find_overdue_applications(
    applyfor: DataFrame, jobs: DataFrame, run_time: datetime
) -> DataFrame:
    """Find pending applications to open positions that breach the SLA, ranked per opening by longest wait."""
    now = time_literal(run_time)
    entered_at = col("stage_in_time")
    is_closed = bool_or(col("stage_in_name").isin(*CLOSING_STAGES))
    overdue = (
        aggregate_by_application(
            filter_complete_entries(applyfor).filter(entered_at < now),
            {**progress_aggregates(), "closed": is_closed},
        )
        .filter(~col("closed") & ~within_sla(col("current_since"), now))
        .selectExpr(
            *APPLICATION_KEY,
            "current_stage AS stage_in_name",
            "current_since AS stage_in_time",
        )
        .withColumn("days_waiting", units_between(entered_at, now, DAY))
    )
    open_overdue = lookup(
        overdue, get_open_opening_ids(jobs), ["opening_id"], "left_semi"
    )
    return with_running_total(
        open_overdue,
        ["opening_id"],
        ["stage_in_time", "candidate_id"],
        lit(1),
        "queue_place",
    )


def _opening_total_aggregates() -> list[Column]:
    return [
        F.sum(expr(expression)).alias(name)
        for name, expression in OPENING_TOTALS.items()
    ]


def compute_department_totals(
    jobs: DataFrame, applyfor: DataFrame, departments: DataFrame
) -> DataFrame:
    """Roll up openings, positions, applicants and hires by department and status, by department, and overall."""
    openings = (
        jobs.filter(isnotnull("opening_id"))
        .groupBy("opening_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("department_id", "status", "num_positions")
            )
        )
        .withColumn("status", status_label())
    )
    rollup_level = get(
        lit(["status", "department", "total"]),
        grouping("department_id") + grouping("status"),
    )
    rollup = (
        with_opening_counts(openings, applyfor)
        .rollup("department_id", "status")
        .agg(rollup_level.alias("level"), *_opening_total_aggregates())
    )
    # A rollup of empty input has no grand total row, so always add a placeholder.
    empty_total = jobs.sparkSession.range(1, numPartitions=1).select(
        lit("total").alias("level")
    )
    totals = (
        union_all([rollup, empty_total])
        .groupBy("level", "department_id", "status")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in OPENING_TOTALS))
    )
    department_name = F.max(null_if_sentinel(col("department_name"))).alias(
        "department_name"
    )
    totals_with_names = lookup(
        totals,
        departments.groupBy("department_id").agg(department_name),
        ["department_id"],
    )
    return totals_with_names.select(
        "level", "department_id", "status", "department_name", *OPENING_TOTALS
    )


def compute_skill_totals(jobs: DataFrame, applyfor: DataFrame) -> DataFrame:
    """Aggregate openings, positions, applicants and hires by required skill."""
    opening_skills = (
        jobs.select("opening_id", "num_positions", explode("skills").alias("skill"))
        .filter(isnotnull("opening_id") & has_value(col("skill")))
        .groupBy("opening_id", "skill")
        .agg(F.max("num_positions").alias("num_positions"))
    )
    totals = (
        with_opening_counts(opening_skills, applyfor)
        .groupBy("skill")
        .agg(*_opening_total_aggregates())
        .fillna(0)
    )
    return totals.withColumn("applicants_per_seat", try_divide("applicants", "seats"))


def find_competing_openings(
    applyfor: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each opening, find the ``top_n`` other openings with the most shared candidates."""
    overlaps = find_top_overlaps(
        applyfor.select("opening_id", "candidate_id"), top_n, min_shared
    )
    return overlaps.withColumnsRenamed(
        {"item": "opening_id", "other": "other_opening_id"}
    )


def estimate_busiest_openings(
    applyfor: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find openings with at least ``min_share`` of a month's stage rows, excluding any below half that share.

    Each task keeps one fixed-size sketch per month, so shuffle size does not grow with the number of openings.
    """
    threshold = 0.75 * min_share
    frequent_items = expr(
        f"approx_top_k(opening_id, {int(1 / threshold) + 1}, {MAX_TRACKED_OPENINGS})"
    )
    return (
        applyfor.filter(all_not_null("opening_id", "stage_in_time"))
        .groupBy(month_start(col("stage_in_time")).alias("month"))
        .agg(frequent_items.alias("frequent"), count("*").alias("month_rows"))
        .select(
            "month",
            inline("frequent").alias("opening_id", "row_estimate"),
            "month_rows",
        )
        .filter(col("row_estimate") >= threshold * col("month_rows"))
    )


def sample_applications(
    applyfor: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample each opening's applications uniformly, with weights that sum to its application count.

    Selects the applications with the lowest hashes, so the sample depends on ``seed`` but not on row order.
    """
    applications = distinct_values(applyfor, "opening_id", "candidate_id")
    hash_order = [
        xxhash64(lit(seed), "opening_id", "candidate_id"),
        col("candidate_id"),
    ]
    sampled = get_top_n_per_group(
        applications, ["opening_id"], hash_order, sample_size
    ).drop("place")
    application_counts = applications.groupBy("opening_id").agg(
        count("*").alias("applications")
    )
    weight = col("applications") / least("applications", lit(sample_size))
    return sampled.join(application_counts, "opening_id").withColumn("weight", weight)
