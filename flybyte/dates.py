"""Date ranges and each job's processing window for a given run date."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from flybyte.errors import InvalidDateError

# Window lengths in days.
FEED_WEEK_DAYS = 7
TRAINING_HOLDBACK_DAYS = 7
REPORT_LOOKBACK_DAYS = 7
MONITOR_DAYS = 7
BASELINE_DAYS = 90
LABEL_LAG_DAYS = 30


def parse_date(value: date | str | None) -> date:
    """Parse a date or YYYY-MM-DD string, raising `InvalidDateError` for any other value."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(
        r"\d{4}-\d{2}-\d{2}", value, re.ASCII
    ):
        raise InvalidDateError(f"expected a date written YYYY-MM-DD, got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise InvalidDateError(f"{value!r} is not a real day") from error


def shift(day: date, days: int) -> date:
    """Return `day` offset by the given number of days."""
    return day + timedelta(days=days)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. `None` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def inclusive(cls, first: date | str | None, last: date | str | None) -> DateRange:
        """Build an inclusive range from user input, rejecting malformed dates."""
        return cls(
            *(None if bound is None else parse_date(bound) for bound in (first, last))
        )

    @classmethod
    def half_open(cls, start: date | str | None, end: date | str | None) -> DateRange:
        """Build a range from `start` (inclusive) to `end` (exclusive)."""
        return cls.inclusive(start, None if end is None else shift(parse_date(end), -1))

    @property
    def end(self) -> date | None:
        """The exclusive upper bound, one day after `last`."""
        return self.last and shift(self.last, 1)

    def contains(self, column: str) -> Column:
        """Return a filter on a date column that supports Parquet predicate pushdown."""
        predicate = lit(True)
        if self.first:
            predicate &= col(column) >= self.first
        if self.last:
            predicate &= col(column) <= self.last
        return predicate

    def day_numbers(self) -> range:
        """Return the range as days since the Unix epoch."""
        bounds = self.first or date.min, self.last or date.max
        first, last = ((day - date(1970, 1, 1)).days for day in bounds)
        return range(first, last + 1)

    def __str__(self) -> str:
        return f"{self.first or 'open'}_{self.last or 'open'}"


ALL_DATES = DateRange()


def last_days(run_date: date, n: int = REPORT_LOOKBACK_DAYS) -> DateRange:
    """Return a range covering the run date and the preceding `n` days."""
    return DateRange(shift(run_date, -n), run_date)


def single_day(day: date) -> DateRange:
    """Return a range containing only `day`."""
    return DateRange(day, day)


def feed_week(run_date: date, start: date | None = None) -> DateRange:
    """Return the seven-day window from `start`, defaulting to the seven days before the run date."""
    start = start or shift(run_date, -FEED_WEEK_DAYS)
    return DateRange.half_open(start, shift(start, FEED_WEEK_DAYS))


def training_cutoff(run_date: date) -> date:
    """Return the latest discovery date allowed in the training data for `run_date`."""
    return shift(run_date, -TRAINING_HOLDBACK_DAYS)


def last_sunday(day: date) -> date:
    """Return the most recent Sunday (the retraining day) on or before `day`."""
    return shift(day, -(day.isoweekday() % 7))


def monitoring_window(run_date: date) -> DateRange:
    """Return the seven-day window before the run date."""
    return DateRange.half_open(shift(run_date, -MONITOR_DAYS), run_date)


def drift_baseline_window(run_date: date) -> DateRange:
    """Return the 90-day window before the monitoring window."""
    end = shift(run_date, -MONITOR_DAYS)
    return DateRange.half_open(shift(end, -BASELINE_DAYS), end)


def lagged_week(run_date: date) -> DateRange:
    """Return the monitoring window lagged by 30 days so that labels have matured."""
    return monitoring_window(shift(run_date, -LABEL_LAG_DAYS))
