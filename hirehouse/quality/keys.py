"""Data quality checks for primary and foreign key constraints that the source does not enforce."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    when,
)

from hirehouse.functions.columns import named
from hirehouse.functions.text import has_value
from hirehouse.operators.frames import union_all


class ForeignKey(NamedTuple):
    """A constraint that each value of ``table.column`` exists in ``target.target_column``."""

    table: str
    column: str
    target: str
    target_column: str


FOREIGN_KEYS = (
    ForeignKey("applyfor", "candidate_id", "candidates", "candidate_id"),
    ForeignKey("applyfor", "opening_id", "job_description", "opening_id"),
    ForeignKey("person_in_charge", "opening_id", "job_description", "opening_id"),
    ForeignKey("person_in_charge", "employee_code", "employee", "employee_code"),
    ForeignKey("employee", "department_id", "department", "department_id"),
    ForeignKey("job_description", "department_id", "department", "department_id"),
    ForeignKey("candidates", "assign_username", "employee", "username"),
)

# The intended primary key column of each table.
PRIMARY_KEYS = {
    "applyfor": "apply_id",
    "candidates": "candidate_id",
    "job_description": "opening_id",
    "employee": "employee_code",
    "department": "department_id",
    "query_log": "query_id",
}


def _sum_or_zero(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count rows with a missing value, orphan rows and distinct orphan values for each foreign key.

    The child and parent columns of all foreign keys are counted by value in one aggregation, which avoids join skew.
    """

    def select_key_values(
        index: int, table: str, column: str, is_child: bool
    ) -> DataFrame:
        value = named(column).cast("string").alias("value")
        return tables[table].select(
            lit(index).alias("reference"), value, lit(is_child).alias("refers")
        )

    key_dfs = [
        select_key_values(index, fk.table, fk.column, True)
        for index, fk in enumerate(foreign_keys)
    ]
    key_dfs += [
        select_key_values(index, fk.target, fk.target_column, False)
        for index, fk in enumerate(foreign_keys)
    ]
    all_fk_indexes = (
        key_dfs[0]
        .sparkSession.range(len(foreign_keys), numPartitions=1)
        .toDF("reference")
    )
    value_counts = (
        union_all([*key_dfs, all_fk_indexes])
        .groupBy("reference", "value")
        .agg(count_if("refers").alias("rows"), bool_and("refers").alias("unmatched"))
    )
    is_populated = has_value(col("value"))
    is_orphan = is_populated & col("unmatched")
    fk_index = col("reference").cast("int")
    return value_counts.groupBy(
        get(lit([fk.table for fk in foreign_keys]), fk_index).alias("table_name"),
        get(lit([fk.column for fk in foreign_keys]), fk_index).alias("column_name"),
    ).agg(
        _sum_or_zero(col("rows")).alias("row_count"),
        _sum_or_zero(when(~is_populated, col("rows"))).alias("missing_rows"),
        _sum_or_zero(when(is_orphan, col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null values of ``key``. ``versions`` is 1 if their rows are exact duplicates."""
    distinct_rows = (
        df.filter(named(key).isNotNull())
        .groupBy(*map(named, df.columns))
        .agg(count("*").alias("_copies"))
    )
    return (
        distinct_rows.groupBy(named(key))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
        .select(named(key).cast("string").alias("key_value"), "row_count", "versions")
    )


def count_multiset_differences(
    left: DataFrame, right: DataFrame, key: str, output_columns: tuple[str, str]
) -> DataFrame:
    """Count each side's unmatched rows per ``key``, matching equal rows one-to-one as in ``EXCEPT ALL``."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    net_counts = signed.groupBy(*map(named, left.columns)).agg(
        F.sum("_sign").alias("_balance")
    )
    net_count = col("_balance")
    return (
        net_counts.filter(net_count != 0)
        .groupBy(named(key))
        .agg(
            F.sum(greatest(net_count, lit(0))).alias(output_columns[0]),
            F.sum(greatest(-net_count, lit(0))).alias(output_columns[1]),
        )
    )
