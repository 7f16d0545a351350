"""Timestamp and date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    isnotnull,
    lit,
    pmod,
    regexp_like,
    replace,
    substring,
    timestamp_micros,
    translate,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

# The store's business day ends at midnight in this fixed UTC offset, with no daylight saving time.
BUSINESS_TIMEZONE = "+02:00"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"
)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset, returning null for any other input."""
    return when(regexp_like(text, lit(_TIMESTAMP_PATTERN)), try_to_timestamp(text))


def is_valid_timestamp(text: Column | str) -> Column:
    return isnotnull(parse_timestamp(text))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading date, ignoring any time or offset. Return null if there is no valid date prefix."""
    return when(
        regexp_like(text, lit(_DATE_PATTERN)), substring(text, 1, 10).try_cast("date")
    )


def normalize_timestamp(text: Column | str) -> Column:
    """Normalize a timestamp string to use a ``T`` separator and a numeric offset, preserving its local time."""
    normalized = replace(translate(text, " ", "T"), lit("Z"), lit("+00:00"))
    return when(is_valid_timestamp(text), normalized)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def to_local_date(timestamp: Column | str, timezone: str = BUSINESS_TIMEZONE) -> Column:
    """Convert a timestamp to its local date in ``timezone``."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, timezone))
    return date_from_unix_date(floor(local_seconds / 86_400))


def oldest_open_day(now: Column | str, grace_period: timedelta) -> Column:
    """Return the earliest business day still open at ``now``. Days stay open for ``grace_period`` after they end."""
    return to_local_date(timestamp_micros(unix_micros(now) - to_micros(grace_period)))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
