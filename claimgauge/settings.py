"""Run configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from claimgauge.months import MonthRange, shift_month
from claimgauge.rules import Rules


@dataclass(frozen=True)
class Inflation:
    """Annual inflation rates assumed by plans, in percent. Service type 2 is dental care."""

    percent: float = 4.0
    percent_by_service_type: Mapping[int, float] = field(
        default_factory=lambda: {2: 20.0}
    )


@dataclass(frozen=True)
class Settings:
    """All job inputs other than the source tables. Jobs never read the system clock.

    Attributes:
        run_date: The as-of date of the data. Determines ages and the last closed month.
        target_dir: The output directory for stored tables. Reports read the monthly fact table from it
            if present. If unset, jobs write their tables to a session-scoped scratch directory.
        history_start: The first service month to include.
        grace_months: The number of months after the service month in which a finalized batch counts as on time.
        plan_year: The year of the January and July plans.
        inflation: The inflation rates assumed by plans.
        rules: The business rules for claim eligibility and slice assignment.
    """

    run_date: date = date(2023, 7, 15)
    target_dir: str | None = None
    history_start: date = date(2020, 1, 1)
    grace_months: int = 1
    plan_year: int = 2022
    inflation: Inflation = field(default_factory=Inflation)
    rules: Rules = field(default_factory=Rules)

    def __post_init__(self) -> None:
        if self.history_start.day != 1:
            raise ValueError(
                f"history_start must be the first day of a month, not {self.history_start}"
            )
        if self.grace_months < 0:
            raise ValueError(
                f"grace_months must not be negative, not {self.grace_months}"
            )
        if not self.report_months:
            raise ValueError(
                f"no rolling year since {self.history_start} is closed on {self.run_date}"
            )

    @property
    def closed_months(self) -> MonthRange:
        """The service months that ended before the run date."""
        return MonthRange(self.history_start, shift_month(self.run_date, -1))

    @property
    def report_months(self) -> MonthRange:
        """The closed months that have a complete rolling 12-month window."""
        return MonthRange(
            MonthRange.year_starting(self.history_start).last, self.closed_months.last
        )

    @property
    def january_start(self) -> date:
        return date(self.plan_year, 1, 1)

    @property
    def july_start(self) -> date:
        return date(self.plan_year, 7, 1)

    @property
    def plan_starts(self) -> tuple[date, date]:
        return self.january_start, self.july_start

    def describe(self) -> str:
        """Return all settings that affect results as a single line, used to match stored tables to a run."""
        return repr(replace(self, target_dir=None))


DEFAULTS = Settings()
