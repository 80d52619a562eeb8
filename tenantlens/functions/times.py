"""Timestamp and calendar period helpers. All times are in UTC."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_trunc,
    get,
    lit,
    to_date,
    trunc,
    unix_micros,
    weekday,
    when,
)

from tenantlens.functions.text import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Weekday names per report language, starting with Monday.
DAY_NAMES = {
    "en": (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ),
    "fr": ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"),
}

_AUDIT_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?\z"


def utc(moment: date) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight; naive datetimes are assumed to be UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time(), UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def quarter_bounds(quarter: str) -> tuple[datetime, datetime]:
    """Return the inclusive start and exclusive end of a quarter such as ``2026-Q1``."""
    year, _, quarter_num = quarter.partition("-Q")
    if not year.isdigit() or quarter_num not in ("1", "2", "3", "4"):
        raise ValueError(f"A quarter is written like 2026-Q1, got {quarter!r}.")
    end_month_idx = 12 * int(year) + 3 * int(quarter_num)
    start, end = (
        datetime(idx // 12, idx % 12 + 1, 1, tzinfo=UTC)
        for idx in (end_month_idx - 3, end_month_idx)
    )
    return start, end


def days_before(moment: date, days: int) -> datetime:
    """Subtract ``days`` days from ``moment`` and return a UTC datetime."""
    return utc(moment) - timedelta(days=days)


def to_sql_timestamp(moment: date) -> str:
    """Format a date or datetime as a SQL timestamp literal."""
    return f"TIMESTAMP '{utc(moment).isoformat()}'"


def readable_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional ``Z``. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(_AUDIT_TIME_PATTERN), text.try_cast("timestamp"))


def timestamp_text_between(
    text: ColumnOrName, start_date: date, end_date: date
) -> Column:
    """Check whether a timestamp string is valid and falls within the inclusive date range.

    Valid timestamp strings sort chronologically, so the range filter is applied to the raw column
    to allow Parquet predicate pushdown.
    """
    text = as_column(text)
    end_exclusive = end_date + timedelta(days=1)
    in_range = (text >= start_date.isoformat()) & (text < end_exclusive.isoformat())
    return in_range & readable_time(text).isNotNull()


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_trunc("hour", moment)


def week_start(moment: ColumnOrName) -> Column:
    """Return the first day of the week (Monday) as a date."""
    return trunc(to_date(moment), "week")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_date(moment), "month")


def day_name(moment: ColumnOrName, language: str = "en") -> Column:
    """Return the full weekday name in the given language."""
    return get(lit(list(DAY_NAMES[language])), weekday(moment))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
