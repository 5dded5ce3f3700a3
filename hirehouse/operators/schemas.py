"""Align DataFrame columns with a target table schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from hirehouse.errors import SchemaMismatchError
from hirehouse.functions.columns import named
from hirehouse.operators.encoding import convert_type, is_whole, without_nan
from hirehouse.operators.frames import union_all


def _align_column(target: StructField, source: StructField | None) -> Column:
    if source is None:
        return lit(None).cast(target.dataType).alias(target.name)
    return convert_type(named(source.name), source.dataType, target.dataType).alias(
        target.name
    )


def match_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` with ``schema`` by column name. Missing columns become null; extra columns raise an error."""
    if df.schema.toNullable() == schema.toNullable():
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    extra_cols = source_fields.keys() - {name.lower() for name in schema.names}
    if extra_cols:
        raise SchemaMismatchError(
            f"The target has no columns {', '.join(sorted(extra_cols))}"
        )
    return df.select(
        *(
            _align_column(field, source_fields.get(field.name.lower()))
            for field in schema
        )
    )


def match_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` with ``schema`` by column position. The column counts must match."""
    if len(df.columns) != len(schema):
        raise SchemaMismatchError(
            f"The target has {len(schema)} columns, the input {len(df.columns)}"
        )
    return match_by_name(df.toDF(*schema.names), schema)


def _get_wider_type(left: DataType, right: DataType) -> DataType:
    if left == right:
        return left
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if isinstance(left, base_type) and isinstance(right, base_type):
            return widest_type
    return StringType()


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas in first-seen column order. Mixed numeric types are widened; other conflicts become strings."""
    merged: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing = merged.get(field.name.lower(), field)
            merged[field.name.lower()] = StructField(
                existing.name, _get_wider_type(existing.dataType, field.dataType)
            )
    return StructType(list(merged.values()))


def union_with_merged_schema(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames after aligning them with the schema from :func:`merge_schemas`."""
    merged_schema = merge_schemas(df.schema for df in dfs)
    return union_all(match_by_name(df, merged_schema) for df in dfs)


def union_with_schema_drift(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union copies of a table by column name, reconciling schema drift.

    Some exporters write integer columns with missing values as doubles, with NaN for null. NaN is therefore
    converted to null, and a column that mixes integers and doubles becomes ``bigint`` if all its values are whole.
    Other types follow :func:`merge_schemas`. The resulting types do not depend on the input order.
    """
    dfs = [
        df.withColumns(
            {
                name: without_nan(named(name))
                for name in _get_columns_of_type(df, DoubleType)
            }
        )
        for df in dfs
    ]
    integer_cols = {
        name.lower() for df in dfs for name in _get_columns_of_type(df, IntegralType)
    }
    merged_df = union_with_merged_schema(dfs)
    mixed_cols = {
        name.lower() for name in _get_columns_of_type(merged_df, DoubleType)
    } & integer_cols
    if not mixed_cols:
        return merged_df
    for df in dfs:
        if double_cols := [
            name
            for name in _get_columns_of_type(df, DoubleType)
            if name.lower() in mixed_cols
        ]:
            non_integer_flags = df.agg(
                *(bool_or(~is_whole(named(name))) for name in double_cols)
            ).first()
            mixed_cols -= {
                name.lower()
                for name, has_non_integer in zip(
                    double_cols, non_integer_flags, strict=True
                )
                if has_non_integer
            }
    resolved_fields = [
        (
            StructField(field.name, LongType())
            if field.name.lower() in mixed_cols
            else field
        )
        for field in merged_df.schema
    ]
    return union_all(match_by_name(df, StructType(resolved_fields)) for df in dfs)


def _get_columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]
