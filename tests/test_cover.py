"""Tests for tenure at cover period boundaries: anniversaries, renewals and gaps."""

from __future__ import annotations

from datetime import date

from claimgauge.reports.cover import cost_by_cover_tenure
from tests.support.compare import assert_rows_equal
from tests.support.tables import claim, write_sources

PERIODS = [
    ("2020-03-01", "2021-02-28"),
    ("2021-03-01", "2021-05-31"),
    ("2021-09-01", None),
]
LOSSES = {
    "2021-02-28": 1,
    "2021-03-01": 2,
    "2021-05-31": 4,
    "2021-06-01": 8,
    "2021-09-01": 16,
}


def test_tenure_is_new_then_renewed_then_returning_after_gap(spark, tmp_path):
    periods = [
        (
            n,
            1,
            1,
            "fronting_risk",
            "fronting_risk",
            date.fromisoformat(start),
            end and date.fromisoformat(end),
        )
        for n, (start, end) in enumerate(PERIODS * 2)
    ]
    claims = [
        claim(n, service_date, loss)
        for n, (service_date, loss) in enumerate(LOSSES.items())
    ]
    source = write_sources(
        tmp_path,
        cover_periods=periods,
        claims=[*claims, claim(9, loss=32, patient_id=None)],
    )
    year_end_df = cost_by_cover_tenure(spark, source).filter(
        "report_month = '2021-12-01'"
    )
    assert_rows_equal(
        year_end_df.select(
            "tenure", "insured_months", "pairs", "loss", "loss_per_insured_month"
        ),
        [
            ("new", 2.0, 1, 1, 0.5),
            ("renewed", 3.0, 1, 6, 2.0),
            ("returning", 4.0, 1, 16, 4.0),
            ("uncovered", 0.0, 2, 40, None),
        ],
    )
