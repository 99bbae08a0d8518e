"""The planning method.

A plan is based on the on-time actuals of the twelve months before its start, the *base year*. The rolling
year ending in plan month k is projected as the base months still inside that window (*retained* months),
plus k/12 of the full base year. Inflation applies only to monetary measures, and no model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from claimgauge.functions.classify import first_match
from claimgauge.functions.measures import coalesce_zero
from claimgauge.months import MONTHS_IN_YEAR, MonthRange
from claimgauge.operators.periods import Period
from claimgauge.settings import Inflation


def plan_periods(starts: Iterable[date]) -> list[Period]:
    """Return twelve periods per plan, numbered by ``horizon``, each with its base and retained months."""
    periods = []
    for start in starts:
        base_year, plan_year = MonthRange.year_before(start), MonthRange.year_starting(
            start
        )
        for horizon, month in enumerate(plan_year, 1):
            labels = {
                "plan_start": plan_year.first,
                "report_month": month,
                "horizon": horizon,
            }
            retained_months = [
                base_month
                for base_month in base_year
                if base_month in MonthRange.year_ending(month)
            ]
            periods.append(
                Period(labels, {"retained_": retained_months, "base_": base_year})
            )
    return periods


def inflation_factor(inflation: Inflation) -> Column:
    """Return the exact decimal inflation factor for each row's ``service_type_id``, such as 1.04."""

    def to_factor(percent: float) -> Decimal:
        return 1 + Decimal(str(percent)) / 100

    by_type = inflation.percent_by_service_type.items()
    overrides = first_match(
        (col("service_type_id") == type_id, to_factor(percent))
        for type_id, percent in by_type
    )
    return overrides.otherwise(to_factor(inflation.percent))


def project_plan(
    components: DataFrame, inflation: Column, measures: Sequence[str]
) -> DataFrame:
    """Add ``planned_pairs`` and each planned measure to rows with retained and base totals.

    A null base gives a null planned value. Planned pairs are fractional, and a pair may count in both components.
    """
    year_fraction = col("horizon") / MONTHS_IN_YEAR
    planned_columns = {
        name: coalesce_zero(f"retained_{name}").cast("double")
        + year_fraction * col(f"base_{name}").cast("double") * inflation.cast("double")
        for name in measures
    }
    return components.withColumns(
        {
            "planned_pairs": col("retained_pairs") + year_fraction * col("base_pairs"),
            **planned_columns,
        }
    )
