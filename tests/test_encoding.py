"""Tests for snapshot file encoding and DataFrame schema alignment."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from hirehouse.errors import SchemaMismatchError
from hirehouse.operators.encoding import encode_for_export, encode_for_staging
from hirehouse.operators.schemas import match_by_name, merge_schemas
from hirehouse.sources.names import validate_name, sanitize_names
from tests.support import assert_rows, create_df

DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30, 59, 999999)

# Maps each data type to (input value, expected staged value).
SAMPLES = {
    "string": (" nan", " nan"),
    "smallint": (-3, -3),
    "float": (0.5, 0.5),
    "decimal(12,2)": (Decimal("1234567890.12"), 1234567890.12),
    "decimal(38,10)": (
        Decimal("12345678901234567890.0123456789"),
        1.2345678901234567e19,
    ),
    "boolean": (False, False),
    "date": (date(1582, 10, 10), "1582-10-10"),
    "timestamp_ntz": (DST_GAP_TIMESTAMP, "2023-03-12T02:30:59"),
    "timestamp": (DST_GAP_TIMESTAMP.replace(tzinfo=UTC), "2023-03-12T02:30:59"),
    "binary": (b"\x00\xff", "AP8="),
    "array<string>": (["nan", None], '["nan",null]'),
    "map<string,int>": ({"a": 1}, '{"a":1}'),
    "struct<at:timestamp_ntz,n:int>": (
        {"at": DST_GAP_TIMESTAMP, "n": None},
        '{"at":"2023-03-12T02:30:59.999999","n":null}',
    ),
}


@pytest.fixture
def every_type(harsh):
    schema = ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(SAMPLES))
    return create_df(
        harsh,
        schema,
        [tuple(value for value, _ in SAMPLES.values()), (None,) * len(SAMPLES)],
    )


def test_staging_encodes_all_types_and_is_idempotent(every_type):
    staged = encode_for_staging(every_type)
    assert_rows(
        staged, [tuple(value for _, value in SAMPLES.values()), (None,) * len(SAMPLES)]
    )
    assert_rows(encode_for_staging(staged), staged)


def test_export_round_trips_all_types(storage, every_type):
    storage.exports.write("samples", date(2024, 2, 1), encode_for_export(every_type))
    exported = storage.exports.read("samples")
    assert {data_type for _, data_type in exported.dtypes} == {
        "string",
        "bigint",
        "double",
        "boolean",
    }
    assert_rows(match_by_name(exported, every_type.schema), every_type)


def test_column_names_can_contain_dots_and_backticks(spark):
    staged = encode_for_staging(
        create_df(spark, "`a.b` string, `c``d` date", [("None", date(2024, 1, 2))])
    )
    assert staged.columns == ["a.b", "c`d"]
    assert_rows(staged, [(None, "2024-01-02")])


def test_merged_schemas_keep_every_column_and_widen_types(spark):
    schemas = map(
        StructType.fromDDL,
        ["a int, b long, c long", "d boolean, C string, b double, a long"],
    )
    assert merge_schemas(schemas) == StructType.fromDDL(
        "a long, b double, c string, d boolean"
    )


def test_names_are_sanitized_or_rejected():
    assert sanitize_names(["Job Offers", "2fa", "é"]) == {
        "Job Offers": "Job_Offers",
        "2fa": "n2fa",
        "é": "_",
    }
    with pytest.raises(SchemaMismatchError, match="a b, A-B"):
        sanitize_names(["a b", "A-B", "c"])
    for name in ("", "..", "a/b", "a\n"):
        with pytest.raises(ValueError):
            validate_name(name)
