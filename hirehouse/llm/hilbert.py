"""Compute a Hilbert curve index over multiple columns using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
)

from hirehouse.functions.columns import named
from hirehouse.llm.columns import count_edges_up_to, unused_column_name
from hirehouse.operators.encoding import JSON_OPTIONS
from hirehouse.operators.ranking import with_running_total
from hirehouse.session import run_concurrently


def to_sorted_array_literal(df: DataFrame) -> tuple[Column, int]:
    """Collect a small DataFrame into an ascending array literal of structs, and return it with the row count."""
    rows = sort_array(collect_list(struct(*df.columns)))
    rows_json, row_count = df.agg(to_json(rows, JSON_OPTIONS), count("*")).first()
    return (
        from_json(lit(rows_json), f"array<{df.schema.simpleString()}>", JSON_OPTIONS),
        row_count,
    )


@dataclass(frozen=True)
class Curve:
    """A Hilbert curve with one coordinate expression per dimension, each ranging from 0 to ``2**bits - 1``."""

    coordinates: Sequence[Column]
    bits: int

    def __post_init__(self):
        if self.bits < 1 or not 0 < len(self.coordinates) * self.bits < 64:
            raise ValueError(
                "A curve needs a dimension, and its index must fit 63 bits"
            )

    def with_index(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's Hilbert index, following Skilling, "Programming the Hilbert curve" (2004).

        The loops are unrolled into projections, which Spark compiles into one function of bitwise operations.
        """
        axes = [
            unused_column_name(df, f"_axis{i}") for i in range(len(self.coordinates))
        ]
        df = df.withColumns(
            {
                axis: value.cast("long")
                for axis, value in zip(axes, self.coordinates, strict=True)
            }
        )
        axis0 = axes[0]
        for level in range(self.bits - 1, 0, -1):
            bit, low_mask = 2**level, 2**level - 1
            df = df.withColumn(
                axis0, expr(f"IF({axis0} & {bit} = 0, {axis0}, {axis0} ^ {low_mask})")
            )
            for axis in axes[1:]:
                is_unset = f"{axis} & {bit} = 0"
                swap = f"({axis0} ^ {axis}) & {low_mask}"
                rotated = {
                    axis0: f"{axis0} ^ IF({is_unset}, {swap}, {low_mask})",
                    axis: f"{axis} ^ IF({is_unset}, {swap}, 0)",
                }
                df = df.withColumns(
                    {name: expr(value) for name, value in rotated.items()}
                )

        interleaved = (
            f"shiftleft(shiftright({axis}, {level}) & 1, {level * len(axes) + offset})"
            for level in range(self.bits)
            for offset, axis in enumerate(reversed(axes))
        )
        df = df.withColumn(axis0, expr(" | ".join(interleaved)))
        # The interleaved bits are the Gray code of the index.
        for shift in (1, 2, 4, 8, 16, 32):
            df = df.withColumn(axis0, expr(f"{axis0} ^ shiftright({axis0}, {shift})"))
        return df.withColumn(output_column, col(axis0)).drop(*axes)


def fit_curve(df: DataFrame, dimensions: Sequence[str], bits: int) -> Curve:
    """Fit a curve by quantising each dimension on its exact ranks across ``df``.

    Coordinates preserve value order, so contiguous curve segments have tight min/max ranges. Binning is
    equal-frequency, so outliers waste no cells. Any orderable type is supported, and null maps to 0.
    """
    coordinates = run_concurrently(
        df.sparkSession, lambda name: _quantise_dimension(df, name, 2**bits), dimensions
    )
    return Curve(list(coordinates.values()), bits)


def _quantise_dimension(df: DataFrame, dimension: str, num_cells: int) -> Column:
    counts = (
        df.groupBy(named(dimension).alias("value")).count().filter("value IS NOT NULL")
    )
    ranked = with_running_total(counts, [], ["value"], col("count"), "through", "total")
    midrank_cell = expr(f"floor({num_cells} * ((through - count / 2) / total))")
    bins, num_bins = to_sorted_array_literal(
        ranked.groupBy(midrank_cell.alias("cell")).agg(F.min("value").alias("least"))
    )
    return coalesce(
        get(
            bins["cell"],
            count_edges_up_to(named(dimension), bins["least"], num_bins) - 1,
        ),
        lit(0),
    )
