"""Timestamp and date helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    extract,
    floor,
    lit,
    month,
    trim,
    trunc,
    unix_seconds,
    weekofyear,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with optional time and offset; return null for any other format.

    Spark's cast is more lenient (it accepts ``2026`` and ``12:00``) and assumes the session time
    zone, so the format is validated and any missing time or offset is filled in before casting.
    """
    text = trim(text)
    with_timezone = (
        when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_timezone.try_cast("timestamp")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_utc_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(to_utc_date(timestamp), "month")


def extract_date_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the ISO week-based ``year``, ISO ``week`` and calendar ``month``.

    The year follows the ISO week, not the month: 2025-12-29 is year 2026, week 1, month 12.
    """
    utc_date = to_utc_date(timestamp)
    return {
        "year": extract(lit("YEAROFWEEK"), utc_date).cast("long"),
        "week": weekofyear(utc_date).cast("long"),
        "month": month(utc_date).cast("long"),
    }
