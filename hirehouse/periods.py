"""Date ranges for reports and backfills."""

from datetime import date, datetime, timedelta

from hirehouse.conventions import REPORTED_MONTHS


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def list_month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of ``start_date`` to that of ``end_date``, inclusive."""
    month_count = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [add_months(start_date, offset) for offset in range(month_count)]


def get_last_full_day(run_time: datetime) -> date:
    """Return the last complete day before ``run_time``."""
    return run_time.date() - timedelta(days=1)


def get_reporting_period(
    run_time: datetime, months: int = REPORTED_MONTHS
) -> tuple[date, date]:
    """Return the start and end dates of a period spanning ``months`` calendar months, ending on the last full day."""
    end_date = get_last_full_day(run_time)
    return add_months(end_date, 1 - months), end_date
