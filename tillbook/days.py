"""Date ranges and date filters for jobs and reports."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from tillbook.functions.times import BUSINESS_TIMEZONE

ONE_DAY = timedelta(days=1)

_MAX_RANGES = 32


def parse_date(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` date, raising ``ValueError`` for any other input."""
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        with suppress(ValueError):
            return date.fromisoformat(text)
    raise ValueError(f"Expected a date like 2025-08-06, got {text!r}.")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``, unbounded if both are omitted."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if (self.first is None) != (self.last is None):
            raise ValueError("A range of days needs both of its ends, or neither.")
        if self.bounded and self.first > self.last:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}."
            )

    @classmethod
    def parse(cls, first: str, last: str | None = None) -> DayRange:
        """Parse a single date or an inclusive date range."""
        return cls(parse_date(first), parse_date(first if last is None else last))

    @classmethod
    def half_open(cls, start: date, end: date | None = None) -> DayRange:
        """Create the range ``[start, end)``, where ``end`` defaults to the day after ``start``."""
        return cls(start, start if end is None else end - ONE_DAY)

    @classmethod
    def yesterday(cls) -> DayRange:
        """Return a single-day range for yesterday in the business time zone."""
        day = (
            datetime.now(datetime.strptime(BUSINESS_TIMEZONE, "%z").tzinfo).date()
            - ONE_DAY
        )
        return cls(day, day)

    @property
    def bounded(self) -> bool:
        return self.first is not None

    def dates(self) -> list[date]:
        """Return every date in the range, which must be bounded."""
        return [
            self.first + offset * ONE_DAY
            for offset in range((self.last - self.first).days + 1)
        ]

    def months(self) -> list[date]:
        """Return the sorted, distinct month start dates for the covered days."""
        return sorted({day.replace(day=1) for day in self.dates()})

    def stretches(self, padding: timedelta = timedelta()) -> list[tuple[date, date]]:
        """Return a few inclusive intervals covering all dates, each extended by ``padding`` on both sides."""
        return [(self.first - padding, self.last + padding)]

    def covers(self, date_column: str) -> Column:
        """Return a predicate matching rows whose date is in the range."""
        return (
            col(date_column).between(self.first, self.last)
            if self.bounded
            else lit(True)
        )

    def __str__(self) -> str:
        return f"{self.first} to {self.last}" if self.bounded else "all days"


@dataclass(frozen=True)
class DaySet(DayRange):
    """A range restricted to the dates in ``chosen``. File scans skip large gaps between them."""

    chosen: tuple[date, ...] = ()

    @classmethod
    def of(cls, dates: Iterable[date]) -> DaySet:
        """Create a set from a non-empty iterable of dates."""
        unique_dates = tuple(sorted(set(dates)))
        return cls(min(unique_dates), max(unique_dates), unique_dates)

    def dates(self) -> list[date]:
        return list(self.chosen)

    def stretches(self, padding: timedelta = timedelta()) -> list[tuple[date, date]]:
        gaps = [
            (end, start)
            for end, start in pairwise(self.chosen)
            if start - end > 2 * padding + ONE_DAY
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        bounds = sorted(
            [self.first, *(day for gap in largest_gaps for day in gap), self.last]
        )
        return [
            (first - padding, last + padding)
            for first, last in zip(bounds[::2], bounds[1::2], strict=True)
        ]

    def covers(self, date_column: str) -> Column:
        # The range predicates are logically redundant, but they enable data skipping in file scans.
        quoted_col = f"`{date_column}`"
        date_literals = ", ".join(f"DATE '{day}'" for day in self.chosen)
        range_predicate = " OR ".join(
            f"{quoted_col} >= DATE '{first}' AND {quoted_col} <= DATE '{last}'"
            for first, last in self.stretches()
        )
        return expr(f"({range_predicate}) AND {quoted_col} IN ({date_literals})")

    def __str__(self) -> str:
        return ", ".join(map(str, self.chosen))


ALL_DAYS = DayRange()
