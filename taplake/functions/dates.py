"""Run date parsing and timestamp arithmetic, independent of the session time zone."""

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

RunDate = date | str

# YYYY-MM-DD, with optional leading zeros for month and day.
_DAY_PATTERN = "(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def parse_run_date(value: RunDate) -> date:
    """Parse `value` as a date, raising ValueError if it is invalid."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    match = re.fullmatch(_DAY_PATTERN, value) if isinstance(value, str) else None
    if match is None:
        raise ValueError(f"run date must look like YYYY-MM-DD, got {value!r}")
    try:
        return date(*map(int, match.groups()))
    except ValueError as error:
        raise ValueError(f"run date {value!r} is not a calendar day") from error


def parse_run_dates(values: Iterable[RunDate]) -> list[date]:
    """Validate all values up front and return the sorted, deduplicated dates."""
    return sorted({parse_run_date(value) for value in values})


def try_parse_run_date(text: Column) -> Column:
    """Parse a string column like `parse_run_date`, returning null for invalid dates."""
    return when(text.rlike(rf"^{_DAY_PATTERN}\z"), text.try_cast("date"))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `seconds` that contains `timestamp`."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def plus_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000
