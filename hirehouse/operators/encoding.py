"""Schema-driven conversion of tables to and from the primitive types stored in snapshot files."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    base64,
    from_json,
    isnan,
    rint,
    timestamp_micros,
    to_json,
    unbase64,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from hirehouse.conventions import NULL_SENTINELS
from hirehouse.functions.columns import named
from hirehouse.functions.text import null_if_sentinel
from hirehouse.functions.times import (
    epoch_micros,
    from_epoch_micros,
    iso_seconds,
    parse_time,
    to_utc_ntz,
)

NESTED_TYPES = (ArrayType, MapType, StructType)
TIME_TYPES = (TimestampType, TimestampNTZType)

# Maximum decimal precision that round-trips through a double without loss.
DOUBLE_DIGITS = 15

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def clean_text(df: DataFrame, sentinels: Collection[str] = NULL_SENTINELS) -> DataFrame:
    """Replace sentinel values with null in every top-level string column."""
    return df.withColumns(
        {name: null_if_sentinel(named(name), sentinels) for name in text_columns(df)}
    )


def staging_type(data_type: DataType) -> str:
    """Return the Avro type that a column is staged as: long, double, boolean or string."""
    if isinstance(data_type, IntegralType):
        return "long"
    if isinstance(data_type, FractionalType):
        return "double"
    return "boolean" if isinstance(data_type, BooleanType) else "string"


def to_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string: JSON for nested types, base64 for binary, UTC for timezone-aware timestamps."""
    if isinstance(data_type, NESTED_TYPES):
        return to_json(value, JSON_OPTIONS)
    if isinstance(data_type, BinaryType):
        return base64(value)
    if isinstance(data_type, TimestampType):
        return to_utc_ntz(value).cast("string")
    return value.cast("string")


def to_time(value: Column, data_type: DataType) -> Column:
    """Convert a date, timestamp, timestamp string or epoch microseconds to ``timestamp_ntz``."""
    if isinstance(data_type, StringType):
        return parse_time(value)
    if isinstance(data_type, NumericType):
        return from_epoch_micros(value.try_cast("long"))
    if isinstance(data_type, TimestampType):
        return to_utc_ntz(value)
    return value.cast("timestamp_ntz")


def with_times(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert ``columns`` with :func:`to_time`, skipping any that are missing from ``df``."""
    time_columns = {name.lower() for name in columns}
    fields = [field for field in df.schema if field.name.lower() in time_columns]
    return df.withColumns(
        {field.name: to_time(named(field.name), field.dataType) for field in fields}
    )


def _encode_value(
    field: StructField, encode_time: Callable[[Column], Column]
) -> Column:
    value = named(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return null_if_sentinel(value)
    if isinstance(data_type, TIME_TYPES):
        return encode_time(to_time(value, data_type))
    target = staging_type(data_type)
    return to_text(value, data_type) if target == "string" else value.cast(target)


def encode_for_staging(df: DataFrame) -> DataFrame:
    """Convert every column to its :func:`staging_type`, cleaning strings and truncating timestamps to ISO seconds."""
    return df.select(
        *(_encode_value(field, iso_seconds).alias(field.name) for field in df.schema)
    )


def encode_for_export(df: DataFrame) -> DataFrame:
    """Encode columns like :func:`encode_for_staging`, but without loss of precision.

    Timestamps become epoch microseconds, and decimals too precise for a double become strings.
    """

    def encode(field: StructField) -> Column:
        if (
            isinstance(field.dataType, DecimalType)
            and field.dataType.precision > DOUBLE_DIGITS
        ):
            return named(field.name).cast("string")
        return _encode_value(field, epoch_micros)

    return df.select(*(encode(field).alias(field.name) for field in df.schema))


def without_nan(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def is_whole(value: Column) -> Column:
    """Return whether a double is an integer within the ``bigint`` range, or null for null input."""
    return (value == rint(value)) & (value >= -(2.0**63)) & (value < 2.0**63)


def convert_type(value: Column, source: DataType, target: DataType) -> Column:
    """Convert a value to the ``target`` type, reversing any staging or export encoding."""
    if source == target:
        return value
    if isinstance(target, TimestampType):
        return timestamp_micros(epoch_micros(to_time(value, source)))
    if isinstance(target, (TimestampNTZType, DateType)):
        return to_time(value, source).cast(target)
    if isinstance(source, StringType) and isinstance(target, NESTED_TYPES):
        return from_json(value, target, JSON_OPTIONS)
    if isinstance(source, StringType) and isinstance(target, BinaryType):
        return unbase64(value)
    if isinstance(source, DoubleType) and isinstance(target, IntegralType):
        # Exporters without nullable integers write them as doubles, with NaN for missing values.
        return without_nan(value).cast(target)
    if isinstance(source, DoubleType) and isinstance(target, StringType):
        return when(is_whole(value), value.try_cast("long").cast(target)).otherwise(
            without_nan(value).cast(target)
        )
    return value.cast(target)
