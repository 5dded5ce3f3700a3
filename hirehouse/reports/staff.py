"""Staff reports: headcount, department rollups and the management hierarchy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from hirehouse.functions.text import has_value
from hirehouse.functions.times import date_array, month_start
from hirehouse.operators.frames import (
    distinct_values,
    union_with_labels,
    lookup,
    union_all,
)
from hirehouse.operators.graphs import find_ancestors
from hirehouse.operators.hierarchy import summarize_hierarchy
from hirehouse.periods import add_months
from hirehouse.plans.dimensions import is_open


def is_employed_on(as_of_date: date) -> Column:
    """Return a predicate for employee rows active on ``as_of_date``. The quit date is exclusive."""
    return (col("onboard_date") <= as_of_date) & (
        isnull("quit_date") | (col("quit_date") > as_of_date)
    )


def _drop_missing_employee_codes(employees: DataFrame) -> DataFrame:
    return employees.filter(has_value(col("employee_code")))


def compute_monthly_headcount(
    employees: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute month-end headcount, joiners, leavers and turnover by department and month.

    Employment intervals are truncated to months and clamped to one month either side of the period, leaving
    few distinct intervals per employee. They are shuffled once per employee before being exploded by month.
    """
    lower_bound = lit(add_months(min(months), -1))
    upper_bound = lit(add_months(max(months), 1))

    def clamp_month(col_name: str) -> Column:
        return greatest(least(month_start(col(col_name)), upper_bound), lower_bound)

    employment_interval = struct(
        clamp_month("onboard_date").alias("joined"),
        clamp_month("quit_date").alias("left"),
    )
    month = col("month")
    predicates = {
        "headcount": lambda interval: (interval["joined"] <= month)
        & (interval["left"] > month),
        "joiners": lambda interval: interval["joined"] == month,
        "leavers": lambda interval: interval["left"] == month,
    }
    return (
        _drop_missing_employee_codes(employees)
        .filter("onboard_date <= coalesce(quit_date, onboard_date)")
        .groupBy("department_id", "employee_code")
        .agg(collect_set(employment_interval).alias("spells"))
        .withColumn("month", explode(date_array(months)))
        .groupBy("department_id", "month")
        .agg(
            *(
                count_if(exists("spells", predicate)).alias(name)
                for name, predicate in predicates.items()
            )
        )
        .withColumn("turnover", try_divide("leavers", "headcount"))
    )


def compute_subtree_totals(
    departments: DataFrame, employees: DataFrame, jobs: DataFrame, as_of_date: date
) -> DataFrame:
    """Count the departments, staff and open positions in each department's subtree, including itself.

    Employees and openings are pre-aggregated by their set of departments, so only those few sets are
    propagated up the hierarchy, and an entity in several departments of a subtree is still counted once.
    """
    nodes = distinct_values(departments, "department_id").toDF("node")
    edges = departments.selectExpr(
        "department_id AS node", "parent_department_id AS parent", "1 AS distance"
    )
    ancestors = find_ancestors(edges).join(
        nodes.toDF("ancestor"), "ancestor", "left_semi"
    )
    closure = union_all(
        [
            ancestors.select("node", "ancestor"),
            nodes.withColumn("ancestor", col("node")),
        ]
    )

    entities = {
        "units": (departments, "department_id"),
        "staff": (
            _drop_missing_employee_codes(employees).filter(is_employed_on(as_of_date)),
            "employee_code",
        ),
        "open_openings": (jobs.filter(is_open()), "opening_id"),
    }
    memberships = union_with_labels(
        {
            kind: df.selectExpr(
                f"string({key}) AS id", "department_id AS node"
            ).dropna()
            for kind, (df, key) in entities.items()
        },
        "kind",
    )
    node_set_counts = (
        lookup(memberships, nodes, ["node"], "left_semi")
        .groupBy("kind", "id")
        .agg(sort_array(collect_set("node")).alias("nodes"))
        .groupBy("kind", "nodes")
        .count()
    )
    ancestor_counts = (
        node_set_counts.withColumn("node", explode("nodes"))
        .join(closure, "node")
        .drop("node")
        .distinct()
    )
    return ancestor_counts.groupBy(col("ancestor").alias("department_id")).agg(
        *(
            F.sum(when(col("kind") == kind, col("count")).otherwise(0)).alias(kind)
            for kind in entities
        )
    )


def summarize_management_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's nearest hierarchy root, depth below it, and direct and total report counts."""
    edges = _drop_missing_employee_codes(employees).selectExpr(
        "employee_code AS node", "manager_code AS parent"
    )
    return summarize_hierarchy(edges).toDF(
        "employee_code", "depth", "top_code", "direct_reports", "all_reports"
    )
