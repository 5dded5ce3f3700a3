"""Edge-case tests for column expressions. Names and contact details are synthetic."""

from bisect import bisect_right
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit, struct, xxhash64

from hirehouse.conventions import STATUS_LABELS
from hirehouse.functions import contacts, paths, text, times
from hirehouse.periods import add_months, list_month_starts, get_reporting_period
from hirehouse.session import session_settings
from tests.support import STRESS_TEST_SETTINGS, create_df


def assert_function_results(spark, data_type, function, expected):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    results = [row[0] for row in input_df.select(function(col("value"))).collect()]
    assert dict(zip(expected, results, strict=True)) == expected


def test_only_exact_sentinels_become_null(spark):
    non_sentinels = {value: value for value in (" ", "NaN", "none", "NULL", "nan ")}
    assert_function_results(
        spark,
        "string",
        text.null_if_sentinel,
        {**dict.fromkeys(["", "nan", "None", None]), **non_sentinels},
    )


@pytest.mark.parametrize(
    "data_type, convert",
    [("int", int), ("bigint", int), ("string", str), ("double", float)],
)
def test_status_codes_decode_from_any_type(spark, data_type, convert):
    expected = {convert(code): STATUS_LABELS.get(code) for code in (10, 7, -1, 3, 100)}
    assert_function_results(
        spark,
        data_type,
        lambda code: text.decode(code, STATUS_LABELS),
        {**expected, None: None},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_time_requires_exact_format(harsh, ansi):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-01-05T10:00:00.5": datetime(2023, 1, 5, 10, 0, 0, 500000),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    # Intentionally malformed timestamp strings.
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2023-1-5",
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-05 24:00:00",
        "now",
    ]
    with session_settings(harsh, {"spark.sql.ansi.enabled": ansi}):
        assert_function_results(
            harsh,
            "string",
            times.parse_time,
            {**valid_cases, **dict.fromkeys(invalid_inputs)},
        )


def test_strict_parsing_accepts_missing_values_and_raises_on_malformed_input(spark):
    def parse_strict(value):
        return times.parse_time(value, strict=True)

    assert_function_results(
        spark,
        "string",
        parse_strict,
        {"": None, "nan": None, None: None, "2024-01-01": datetime(2024, 1, 1)},
    )
    with pytest.raises(SparkRuntimeException, match="Unreadable time text: junk"):
        assert_function_results(spark, "string", parse_strict, {"junk": None})


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.datetimes(), max_size=60))
def test_timestamp_encodings_match_python_in_any_time_zone(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(2023, 3, 12, 2, 30, 0, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]

    def encode_with_spark(ts):
        micros = times.epoch_micros(ts)
        hour = times.floor_time(ts, times.HOUR)
        return struct(
            micros, times.from_epoch_micros(micros), times.iso_seconds(ts), hour
        )

    def encode_with_python(ts):
        micros = (ts - datetime(1970, 1, 1)) // times.MICROSECOND
        return (
            micros,
            ts,
            ts.isoformat(timespec="seconds"),
            ts.replace(minute=0, second=0, microsecond=0),
        )

    with session_settings(spark, STRESS_TEST_SETTINGS):
        assert_function_results(
            spark,
            "timestamp_ntz",
            encode_with_spark,
            {ts: encode_with_python(ts) for ts in timestamps},
        )


def test_durations_use_elapsed_time_and_sla_limit_is_inclusive(harsh):
    start = datetime(2023, 3, 7, 2, 30)

    def compute_metrics(end_col):
        start_col = times.time_literal(start)
        return struct(
            times.units_between(start_col, end_col, times.SECOND),
            times.whole_units_between(start_col, end_col, times.DAY),
            times.within_sla(start_col, end_col),
            times.within_sla(start_col, end_col, unit=times.SECOND),
        )

    expected = {
        start + timedelta(hours=23): (82800.0, 0, True, True),
        start + timedelta(days=5): (432000.0, 5, True, True),
        start + timedelta(days=5, seconds=0.5): (432000.5, 5, False, True),
        start + timedelta(days=5, seconds=1): (432001.0, 5, False, False),
        start - timedelta(hours=36): (-129600.0, -1, True, True),
        None: (None, None, False, False),
    }
    assert_function_results(harsh, "timestamp_ntz", compute_metrics, expected)


def test_timezone_aware_run_time_is_converted_to_utc():
    assert times.as_utc(
        datetime(2024, 2, 1, 3, tzinfo=timezone(timedelta(hours=7)))
    ) == datetime(2024, 1, 31, 20)


@pytest.mark.parametrize("count", [0, 1, 7, 8])
def test_binary_search_over_dates(spark, count):
    days = [date(2024, 1, 2 + 3 * index) for index in range(count)]
    expected = {
        day: bisect_right(days, day)
        for day in (date(2024, 1, day_of_month) for day_of_month in range(1, 29))
    }
    assert_function_results(
        spark,
        "date",
        lambda day: times.count_dates_up_to(day, days),
        {**expected, None: 0},
    )


def test_parses_table_and_date_from_snapshot_path(spark):
    expected = {
        "data/dwh/query_log/query_log_20240201.avro": ("query_log", date(2024, 2, 1)),
        "dim_job.avro": ("dim_job", None),
        "data/dim_job_20230229.avro": ("dim_job_20230229", None),
        "data/dwh/dim_job/load_date=2024-02-01/part-00000.avro": (
            "dim_job",
            date(2024, 2, 1),
        ),
    }
    assert_function_results(spark, "string", paths.snapshot_parts, expected)


def test_names_and_contacts_are_normalized(spark):
    names = dict.fromkeys(
        ["Rệwyn Đasar", " REWYN,  dasar", "Rệwyn Dasar"], "rewyn dasar"
    )
    assert_function_results(
        spark,
        "string",
        contacts.canonical_name,
        {**names, "N/A": None, "NaN": None, " ": None},
    )
    emails = {" A.B+jobs@Post.test ": "a.b@post.test", "n/a": None}
    assert_function_results(spark, "string", contacts.canonical_email, emails)
    phones = dict.fromkeys(
        ["+999 123 456 789", "00999123456789", "0123-456.789"], "999123456789"
    )
    phones |= {"+44 123 456 789": "44123456789", "0": None}
    assert_function_results(
        spark,
        "string",
        lambda phone: contacts.normalize_phone(phone, home_country="999"),
        phones,
    )
    variant_hashes = array(*(xxhash64(lit(variant)) for variant in ("ab", "aa", "aab")))
    assert_function_results(
        spark,
        "string",
        lambda value: contacts.slip_keys(value) == variant_hashes,
        {"aab": True, "abb": False},
    )


def test_reporting_period_helpers():
    assert add_months(date(2024, 1, 31), -13) == date(2022, 12, 1)
    assert get_reporting_period(datetime(2024, 2, 1)) == (
        date(2023, 1, 1),
        date(2024, 1, 31),
    )
    assert list_month_starts(date(2023, 12, 9), date(2024, 1, 2)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
