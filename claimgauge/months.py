"""Calendar month arithmetic and ranges. A month is always represented by its first day."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, sequence

MONTHS_IN_YEAR = 12


def month_ordinal(day: date) -> int:
    """Return a sequential month index; subtracting two indices gives the difference in calendar months."""
    return day.year * MONTHS_IN_YEAR + day.month - 1


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after the month of ``day``."""
    year, month = divmod(month_ordinal(day) + months, MONTHS_IN_YEAR)
    return date(year, month + 1, 1)


def same_day_previous_month(day: date) -> date:
    """Return the same day of the previous month, clamped to that month's last day."""
    return min(shift_month(day, -1) + timedelta(day.day - 1), day - timedelta(day.day))


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months from ``first`` to ``last``; empty if ``last`` is before ``first``."""

    first: date
    last: date

    @classmethod
    def year_ending(cls, month: date) -> MonthRange:
        return cls(shift_month(month, 1 - MONTHS_IN_YEAR), shift_month(month, 0))

    @classmethod
    def year_starting(cls, month: date) -> MonthRange:
        return cls(shift_month(month, 0), shift_month(month, MONTHS_IN_YEAR - 1))

    @classmethod
    def year_before(cls, month: date) -> MonthRange:
        return cls.year_ending(shift_month(month, -1))

    @classmethod
    def calendar_year(cls, year: int) -> MonthRange:
        return cls.year_starting(date(year, 1, 1))

    def __len__(self) -> int:
        return max(0, month_ordinal(self.last) - month_ordinal(self.first) + 1)

    def __iter__(self) -> Iterator[date]:
        return (shift_month(self.first, offset) for offset in range(len(self)))

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last_day

    @property
    def last_day(self) -> date:
        return shift_month(self.last, 1) - timedelta(days=1)

    def as_array(self) -> Column:
        """Return the months as a constant array column. The range must not be empty."""
        return sequence(lit(self.first), lit(self.last), expr("INTERVAL 1 MONTH"))

    def cover(self, date_col: str) -> Column:
        """Check whether a date column falls in these months, using a range predicate that allows scan pruning."""
        return col(date_col).between(lit(self.first), lit(self.last_day))
