"""Order timestamp and calendar expressions, all independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import DATE, TIMESTAMP

# Spark casts are lenient (whitespace, unpadded fields, time zones), so validate the format first.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-2][0-9]:[0-5][0-9]:[0-5][0-9]"


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict `YYYY-MM-DDTHH:MM:SS` format, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\z"), text.try_cast(TIMESTAMP)
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format, returning null if invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast(DATE))


def date_literal(day: date | None) -> Column:
    """Build a date literal, passed as a string to avoid calendar rebasing of early dates."""
    return F.lit(day and day.isoformat()).cast(DATE)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between two timezone-naive timestamps, including fractions."""
    return (end - start).cast("decimal(18,6)")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Derive the date dimension's attributes. Day of week starts at 0 for Sunday."""
    day_of_week = F.dayofweek(date_col) - 1
    return {
        "day_of_week": day_of_week,
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "year": F.year(date_col),
        "is_weekend": day_of_week.isin(0, 6),
    }


def is_in_dates(column: str, days: Collection[date | None]) -> Column:
    """Check whether a date is in `days`, where None matches null. Supports partition pruning."""
    literals = [date_literal(day) for day in days if day is not None]
    return (F.isnotnull(column) & F.col(column).isin(literals)) | (
        F.isnull(column) & (None in days)
    )
