"""Window operations that stay parallel when group sizes are skewed.

A window sorts each group in a single task. :class:`OrderedGroups` first samples the keys. If no group
is large, it uses a regular window. Otherwise it picks evenly spaced rows of each large group as
*boundaries* (or *cuts*), which split the group into *slices* of roughly equal size, and the window runs
per slice. Each boundary is an actual row and the first of its slice, so the row that follows a slice is
known without reading another slice. Sampling only affects partitioning; results are exact.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from hirehouse.functions.columns import all_of
from hirehouse.operators.frames import lookup, total_bytes
from hirehouse.operators.hot_keys import (
    HOT_KEY_SAMPLE_THRESHOLD,
    SAMPLE_ROWS_PER_SLICE,
    get_min_slice_rows,
    count_sampled_keys,
    sample_rows,
)
from hirehouse.session import checkpoint, get_shuffle_partitions

# Boundaries are broadcast, so the slice size is increased until they fit within both limits.
MAX_SLICE_BOUNDARIES = 2**18
MAX_CUT_BYTES = 64 * 2**20

# Columns added when any group is split: the row's slice index, and whether its group has multiple slices.
SLICE_COLUMN = "_slice"
IS_BOUNDARY_COLUMN = "_is_cut"


@dataclass(frozen=True)
class _SliceBoundaries:
    """The rows that start a slice. ``_crowded`` flags a row with enough duplicates to fill a slice."""

    rows: DataFrame
    count: int
    any_crowded: bool
    slice_rows: int


class OrderedGroups:
    """The rows of ``df``, grouped by ``keys`` and sorted ascending by ``order_by`` within each group.

    Null is a valid key. Nulls sort last, except in the columns listed in ``nulls_first``.
    The remaining columns break ties, so results are deterministic. ``df`` is read more than once and
    must return the same rows each time; checkpoint it first if it is expensive to compute. Select only
    the required columns, because all of them are part of the sort order.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        nulls_first: Collection[str] = (),
    ):
        self._df = df
        self._keys = list(keys)
        self._order = [
            *order_by,
            *(name for name in df.columns if name not in (*keys, *order_by)),
        ]
        self._nulls_first = nulls_first
        self._cuts = self._choose_cuts()

    @property
    def is_sliced(self) -> bool:
        """Whether any group is split into multiple slices."""
        return self._cuts is not None

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice. Grouping by them requires no additional shuffle."""
        return (
            [*self._keys, SLICE_COLUMN, IS_BOUNDARY_COLUMN]
            if self.is_sliced
            else self._keys
        )

    def slices(self) -> DataFrame:
        """Return the rows with their :attr:`slice_keys`, for operations that are insensitive to duplicates.

        Every distinct row is included, but heavily duplicated rows appear only once.
        """
        if self._cuts is None:
            return self._df
        df = self._df
        if self._cuts.any_crowded:
            df = self._match_crowded("left_anti").unionByName(self._crowded_rows())
        return self._with_slice(df)

    def with_next(self, names: Mapping[str, str]) -> DataFrame:
        """Add lead columns from the next row in each group. ``names`` maps source columns to new column names.

        The new columns are null on the last row of a group.
        """
        result = self.slices().select(*self._df.columns, *self._next_values(names))
        if self._cuts is None or not self._cuts.any_crowded:
            return result
        duplicates = self._further_copies().withColumns(
            {target: col(source) for source, target in names.items()}
        )
        return result.unionByName(duplicates)

    def distinct_with_next(self, names: Mapping[str, str]) -> DataFrame:
        """Deduplicate and add lead columns as in :meth:`with_next` in one shuffle, keeping the :attr:`slice_keys`."""
        window = self._window()
        equals_next = all_of(
            lead(name).over(window).eqNullSafe(col(name)) for name in self._order
        )
        df = self.slices().select(
            *self.slice_keys,
            *self._order,
            *self._next_values(names),
            (self._ends_slice() | ~equals_next).alias("_last_copy"),
        )
        return df.filter("_last_copy").drop("_last_copy")

    def with_running_total(
        self, amount: Column, running_col: str, total_col: str | None = None
    ) -> DataFrame:
        """Add the running sum of ``amount``, including the current row, and optionally the group total.

        Duplicate rows land in the same slice, so pre-aggregate them into one row with the summed amount.
        """
        window = self._window()
        running_total = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        group_total = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        df = self._df
        if self.is_sliced:
            sliced_df = self._with_slice(df)
            offsets = broadcast(self._slice_offsets(sliced_df, amount))
            df = lookup(sliced_df, offsets, self._keys, match_nulls=True)
            df = df.withColumn("_offset", get("_offsets", col(SLICE_COLUMN) - 1))
            running_total = running_total + coalesce("_offset", lit(0))
            group_total = coalesce("_total", group_total)
        return df.select(
            *self._df.columns,
            running_total.alias(running_col),
            *([group_total.alias(total_col)] if total_col else []),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self._sort_order())

    def _sort_order(self) -> list[Column]:
        return [
            asc(name) if name in self._nulls_first else asc_nulls_last(name)
            for name in self._order
        ]

    def _sort_value(self) -> Column:
        """Build a struct sort key matching the row order. Structs sort nulls first, so a flag moves them last."""
        fields = []
        for name in self._order:
            if name not in self._nulls_first:
                fields.append(isnull(name).alias(f"_no_{name}"))
            fields.append(col(name))
        return struct(*fields)

    def _ends_slice(self) -> Column:
        return lead(lit(False), default=True).over(self._window())

    def _next_values(self, names: Mapping[str, str]) -> list[Column]:
        window = self._window()
        values = []
        for source, target in names.items():
            value = lead(source).over(window)
            if self.is_sliced:
                value = when(self._ends_slice(), col("_next_cut")[source]).otherwise(
                    value
                )
            values.append(value.alias(target))
        return values

    def _choose_cuts(self) -> _SliceBoundaries | None:
        max_key_count, sample_size = (
            count_sampled_keys(self._df, self._keys)
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        if (max_key_count or 0) < HOT_KEY_SAMPLE_THRESHOLD:
            return None
        slice_rows = get_min_slice_rows(self._df.sparkSession) * (
            1 + sample_size // (SAMPLE_ROWS_PER_SLICE * MAX_SLICE_BOUNDARIES)
        )
        while True:
            boundaries = checkpoint(self._sample_cuts(slice_rows))
            count, size_bytes, has_heavy_duplicates = boundaries.agg(
                F.count("*"), total_bytes(boundaries), bool_or("_crowded")
            ).first()
            if count == 0:
                return None
            if count <= MAX_SLICE_BOUNDARIES and size_bytes <= MAX_CUT_BYTES:
                return _SliceBoundaries(
                    boundaries, count, has_heavy_duplicates, slice_rows
                )
            slice_rows *= 2

    def _sample_cuts(self, slice_rows: int) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(*self._sort_order())
        )
        return (
            sample_rows(self._df, slice_rows)
            .withColumn("_place", row_number)
            .filter(col("_place") % SAMPLE_ROWS_PER_SLICE == 0)
            .groupBy(*self._df.columns)
            .agg((F.count("*") > 1).alias("_crowded"))
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search of its group's boundaries, unrolled to stay in codegen."""
        boundaries = self._cuts.rows.groupBy(*self._keys).agg(
            sort_array(collect_list(self._sort_value())).alias("_cuts")
        )
        df = lookup(df, broadcast(boundaries), self._keys, match_nulls=True)
        df = df.withColumns(
            {
                SLICE_COLUMN: lit(0),
                IS_BOUNDARY_COLUMN: isnotnull("_cuts"),
                "_value": self._sort_value(),
            }
        )
        for power in reversed(range(self._cuts.count.bit_length())):
            step_expr = f"IF(get(_cuts, {SLICE_COLUMN} + {2**power - 1}) <= _value, {2**power}, 0)"
            df = df.withColumn(SLICE_COLUMN, expr(f"{SLICE_COLUMN} + {step_expr}"))
        return df.withColumn("_next_cut", get("_cuts", SLICE_COLUMN)).drop(
            "_cuts", "_value"
        )

    def _slice_offsets(self, sliced_df: DataFrame, amount: Column) -> DataFrame:
        """Return each split group's total and, for each boundary, the sum of ``amount`` over all preceding rows."""
        preceding_window = (
            Window.partitionBy(*self._keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = collect_list(
            when(col(SLICE_COLUMN) > 0, struct(SLICE_COLUMN, "_offset"))
        )
        return (
            sliced_df.filter(IS_BOUNDARY_COLUMN)
            .groupBy(*self.slice_keys)
            .agg(F.sum(amount).alias("_amount"))
            .withColumn("_offset", F.sum("_amount").over(preceding_window))
            .groupBy(*self._keys)
            .agg(
                sort_array(offsets)["_offset"].alias("_offsets"),
                F.sum("_amount").alias("_total"),
            )
        )

    def _crowded_rows(self) -> DataFrame:
        return self._cuts.rows.filter("_crowded").drop("_crowded")

    def _match_crowded(self, how: str) -> DataFrame:
        return lookup(
            self._df,
            broadcast(self._crowded_rows()),
            self._df.columns,
            how,
            match_nulls=True,
        )

    def _further_copies(self) -> DataFrame:
        """Count the duplicates that :meth:`slices` drops and regenerate them in slice-sized batches."""
        columns = self._df.columns
        batch_size = self._cuts.slice_rows
        num_partitions = get_shuffle_partitions(self._df.sparkSession)
        return (
            self._match_crowded("left_semi")
            .groupBy(*columns)
            .agg(F.count("*").alias("_copies"))
            .selectExpr("*", f"explode(sequence(2, _copies, {batch_size})) AS _first")
            .repartition(num_partitions, *columns, "_first")
            .selectExpr(
                "*",
                f"explode(sequence(_first, least(_first + {batch_size - 1}, _copies))) AS _copy",
            )
            .select(*columns)
        )
