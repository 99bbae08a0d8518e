"""Example-based tests for patient-level and billing-level reports."""

from __future__ import annotations

from datetime import date
from math import sqrt

import pytest
from pyspark.sql import functions as F

from claimgauge import Settings
from claimgauge.quality.double_billing import double_billing_audit
from claimgauge.reports.episodes import care_episodes
from claimgauge.reports.uncertainty import avg_bill_standard_errors
from tests.support.compare import assert_rows_equal
from tests.support.plans import planned
from tests.support.tables import claim, month, write_sources


def test_episodes_split_when_gap_is_exceeded_and_count_distinct_records(
    spark, tmp_path
):
    claims = [
        claim(1, "2021-01-01", clinic_id=None),
        claim(1, "2021-01-31", clinic_id=12),
        claim(2, "2021-01-31", None, clinic_id=12),
        claim(3, "2021-03-03", -5),
        claim(4, None),
        claim(5, patient_id=None),
    ]
    source_dir = write_sources(tmp_path, claims=claims)
    first_date = date(2021, 1, 1)
    boundary_date = date(2021, 1, 31)
    last_date = date(2021, 3, 3)
    assert_rows_equal(
        care_episodes(spark, source_dir),
        [
            (1, first_date, boundary_date, 2, 2, 2, 200, 12),
            (1, last_date, last_date, 1, 1, 1, -5, 10),
        ],
    )
    assert_rows_equal(
        care_episodes(spark, source_dir, gap_days=31),
        [(1, first_date, last_date, 3, 3, 3, 195, 12)],
    )
    with pytest.raises(ValueError, match="negative"):
        care_episodes(spark, source_dir, gap_days=-1)


def test_double_billing_requires_same_services_in_different_record_and_registry(
    spark, tmp_path
):
    claims = [
        claim(1),
        claim(2),
        claim(1, registry_id=2),
        *[claim(record, loss=80, registry_id=2) for record in (3, 3, 4, 5)],
    ]
    record_services = [
        (record, service) for record in (1, 2, 3, 3) for service in (7, 8, None)
    ] + [(4, 7), (5, None)]
    source_dir = write_sources(tmp_path, claims=claims, record_services=record_services)
    assert_rows_equal(
        double_billing_audit(spark, source_dir),
        [(3, 2, 1, 10, date(2021, 3, 10), 80, 2, 1, 1, 100)],
    )


def test_uniform_change_across_patients_has_zero_standard_error(spark, tmp_path):
    """The run date is late enough for the report months to span two bitmask blocks."""
    losses_by_date = {
        "2025-03-10": (100, 300),
        "2026-03-10": (150, 350),
        "2027-03-10": (90,),
    }
    claims = [
        claim(0, day, loss, patient_id=patient)
        for day, losses in losses_by_date.items()
        for patient, loss in enumerate(losses)
    ]
    source_dir = write_sources(tmp_path, claims=claims)
    standard_errors_df = avg_bill_standard_errors(
        spark, source_dir, Settings(run_date=date(2028, 1, 1))
    )
    exchanges = [
        line for line in planned(standard_errors_df).splitlines() if "Exchange" in line
    ]
    assert not any("slice_name" in line and "patient_id" in line for line in exchanges)
    december_df = standard_errors_df.filter(
        "scenario = 'all_data' AND slice_name = 'total'"
    ).filter(F.month("report_month") == 12)
    assert_rows_equal(
        december_df.select(
            "report_month", "avg_bill", "bill_se", "yearly_change", "change_se"
        ),
        [
            (month("2025-12"), 200, 50 * sqrt(2), None, None),
            (month("2026-12"), 250, 50 * sqrt(2), 50, 0),
            (month("2027-12"), 90, None, -160, None),
        ],
    )
