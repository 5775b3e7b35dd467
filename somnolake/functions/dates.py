"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of date for the predefined queries.
REPORTING_DATE = date(2025, 1, 1)


def date_literal(value: date) -> Column:
    """Build a date literal via an ISO string to avoid time zone conversion."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_ntz_literal(value: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. A plain `lit` would shift with the session time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so retried tasks write the same timestamp."""
    return timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a year-month string, such as 2024-01."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def age_in_years(date_of_birth: Column | str, on: Column | str) -> Column:
    """Return age as the difference in calendar years, ignoring whether the birthday has passed."""
    return F.year(on) - F.year(date_of_birth)


def days_between(start: Column, end: Column) -> Column:
    """Count calendar days between dates or `timestamp_ntz` values; negative if `end` is earlier."""
    return F.datediff(end.cast("date"), start.cast("date"))
