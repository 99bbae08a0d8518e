"""Tests for calendar arithmetic and run settings."""

from __future__ import annotations

from datetime import date

import pytest

from claimgauge import Settings
from claimgauge.datasets.history import monthly_run_dates
from claimgauge.months import MonthRange, shift_month
from tests.support.tables import month


def test_shift_month_crosses_years_and_truncates_to_month_start():
    assert shift_month(date(2021, 1, 31), -1) == month("2020-12")
    assert shift_month(date(2021, 12, 15), 14) == month("2023-02")


def test_month_range_includes_entire_last_month():
    year = MonthRange.year_ending(month("2020-02"))
    assert (len(year), list(year)[0], year.last_day) == (
        12,
        month("2019-03"),
        date(2020, 2, 29),
    )
    assert date(2020, 2, 29) in year
    assert date(2020, 3, 1) not in year
    assert list(MonthRange(month("2020-02"), month("2020-01"))) == []


def test_report_months_span_end_of_first_full_year_to_last_closed_month():
    assert Settings().report_months == MonthRange(month("2020-12"), month("2023-06"))
    assert Settings(run_date=date(2023, 8, 1)).report_months.last == month("2023-07")


@pytest.mark.parametrize(
    "wrong",
    [
        {"run_date": date(2020, 12, 31)},
        {"history_start": date(2020, 1, 2)},
        {"grace_months": -1},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_describe_excludes_target_dir_and_includes_run_date():
    assert Settings(target_dir="elsewhere").describe() == Settings().describe()
    assert Settings(run_date=date(2023, 7, 16)).describe() != Settings().describe()


def test_monthly_run_dates_are_clamped_to_month_end():
    expected = [date(2023, 1, 31), date(2023, 2, 28), date(2023, 3, 31)]
    assert monthly_run_dates(month("2023-01"), date(2023, 3, 31)) == expected
