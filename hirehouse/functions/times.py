"""Timestamp parsing, formatting and arithmetic.

Timestamps are ``timestamp_ntz`` values interpreted as UTC. Spark's ``date_format``, ``date_trunc`` and
``timestamp_diff`` convert them through the session time zone, which shifts values that fall in a
daylight-saving gap, so these functions use intervals and casts instead.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    pmod,
    raise_error,
    regexp_extract_all,
    replace,
    substring_index,
    trunc,
    try_element_at,
    unix_micros,
    when,
)

from hirehouse.conventions import SLA
from hirehouse.functions.text import has_value

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# YYYY-MM-DD from year 1, optionally followed by a space or T and HH:MM:SS with up to six fractional digits.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    return moment.replace(tzinfo=None) - (moment.utcoffset() or timedelta())


def time_literal(moment: date | datetime) -> Column:
    """Convert a datetime, or a date at midnight, to a ``timestamp_ntz`` literal."""
    moment = as_utc(moment) if isinstance(moment, datetime) else moment
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def _epoch() -> Column:
    return time_literal(date(1970, 1, 1))


def parse_time(text: Column, strict: bool = False) -> Column:
    """Parse ``text`` as a timestamp. Date-only values become midnight; nulls and sentinels become null.

    Unparseable values also become null, or fail the job if ``strict`` is set.
    """
    parsed = when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Unreadable time text: "), text))
    return coalesce(parsed, when(has_value(text), parse_error))


def is_unreadable_time(text: Column) -> Column:
    """Check whether ``text`` has a value that cannot be parsed as a timestamp. Never returns null."""
    return has_value(text) & parse_time(text).isNull()


def iso_seconds(time: Column) -> Column:
    """Format ``time`` as YYYY-MM-DDTHH:MM:SS, truncating fractional seconds."""
    return replace(substring_index(time.cast("string"), ".", 1), lit(" "), lit("T"))


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Count the whole units elapsed from ``start`` to ``end``. For example, 23:00 to 01:00 is zero days."""
    return call_function("div", end - start, interval(unit))


def units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional units."""
    return whole_units_between(start, end, MICROSECOND) / (unit // MICROSECOND)


def epoch_micros(time: Column) -> Column:
    """Return exact microseconds since the Unix epoch, negative for earlier timestamps."""
    return whole_units_between(_epoch(), time, MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return _epoch() + interval(MICROSECOND) * micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def floor_time(time: Column, unit: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``unit``, aligned to the Unix epoch."""
    return time - interval(MICROSECOND) * pmod(
        epoch_micros(time), lit(unit // MICROSECOND)
    )


def month_start(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(time.cast("date"), "month")


def within_sla(
    start: Column, end: Column, limit: timedelta = SLA, unit: timedelta = MICROSECOND
) -> Column:
    """Check whether ``end`` is at most ``limit`` after ``start``, counting whole units only.

    Returns true if ``end`` precedes ``start`` and false if either is null, so the result is never null.
    """
    return coalesce(whole_units_between(start, end, unit) <= limit // unit, lit(False))


def date_array(dates: Sequence[date]) -> Column:
    """Convert Python dates to a constant array column."""
    return regexp_extract_all(lit(" ".join(map(str, dates))), lit(r"(\S+)")).cast(
        "array<date>"
    )


def count_dates_up_to(cutoff: Column, dates: Sequence[date]) -> Column:
    """Count the ``dates`` (sorted ascending) on or before ``cutoff`` by binary search. Returns 0 for a null cutoff."""
    dates_col = date_array(dates)
    strides = lit([2**power for power in range(len(dates).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: acc
        + when(try_element_at(dates_col, acc + stride) <= cutoff, stride).otherwise(0),
    )
