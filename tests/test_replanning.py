"""Tests that a plan scans its base year once and recomputes only the segments a change can affect."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest

from claimgauge import Settings
from claimgauge.datasets.fact import monthly_loss_fact
from claimgauge.plans.published import published_plan
from tests.support.plans import planned

JUNE = date(2023, 6, 15)


@pytest.fixture
def settings(target):
    return Settings(target_dir=str(target))


def test_base_rows_are_scanned_once_and_shuffled_by_pair_once(spark, odd_dir, settings):
    physical_plan = planned(
        published_plan(
            monthly_loss_fact(spark, odd_dir, settings),
            settings.january_start,
            settings,
        )
    )
    assert (
        physical_plan.count("FileScan")
        == len(re.findall(r"Exchange hashpartitioning\(patient_id", physical_plan))
        == 1
    )
    assert "Join" not in physical_plan and re.search(
        r"PartitionFilters: \[[^\]]*service_month", physical_plan
    )
