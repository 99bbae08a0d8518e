"""Tests that table maintenance jobs are idempotent and can resume after a failure."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimgauge import Settings
from claimgauge.datasets.history import refresh_history_backfill
from claimgauge.quality.claims import (
    CHECKED_CLAIMS,
    claims_latest_version,
    claims_quarantine,
)
from claimgauge.sources.stored import FINISHED_MARKER
from claimgauge.sources.tables import Sources
from tests.support.compare import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_tuples,
)
from tests.support.faults import crashing_at, list_data_files
from tests.support.tables import claim, month, make_registry, write_sources


@pytest.fixture
def settings(target):
    return Settings(target_dir=str(target))


def count_rows_per_dataset(summary_df):
    return dict(collect_tuples(summary_df.groupBy("dataset").sum("row_count")))


def test_backfill_adds_missing_run_dates_and_overwrites_only_on_rerun(
    spark, tmp_path, target, settings
):
    source = write_sources(
        tmp_path,
        claims=[claim(1, "2023-04-10"), claim(2, "2023-04-11", 50, registry_id=2)],
        registries=[
            make_registry(1, None, created="2023-04-20"),
            make_registry(2, None, created="2023-06-15"),
        ],
    )

    def list_partition_files(run_date: str):
        return list_data_files(target / "refresh_history" / f"run_date={run_date}")

    with crashing_at(f"run_date=2023-06-15/{FINISHED_MARKER}"):
        refresh_history_backfill(
            spark, source, settings, first_run_date=month("2023-05")
        )
    may_files = list_partition_files("2023-05-15")
    history_df = refresh_history_backfill(
        spark, source, settings, first_run_date=month("2023-05")
    )
    april_filter = (col("scenario") == "all_data") & (
        col("report_month") == month("2023-04")
    )
    assert_rows_equal(
        history_df.filter(april_filter).select(
            F.month("run_date"), "loss", "restated_loss"
        ),
        [(5, 100, None), (6, 100, 0), (7, 150, 50)],
    )

    july_files = list_partition_files("2023-07-15")
    rerun_df = refresh_history_backfill(
        spark, source, settings, first_run_date=month("2023-07"), rerun=True
    )
    assert_rows_equal(
        rerun_df.filter(april_filter).select("loss", "restated_loss"), [(150, 50)]
    )
    assert list_partition_files("2023-05-15") == may_files
    assert not list_partition_files("2023-07-15") & july_files


def test_latest_versions_are_upserted_by_record_id(spark, tmp_path, target, settings):
    registries = [make_registry(1, "2021-04-01"), make_registry(2, "2021-03-20")]
    first_source = write_sources(
        tmp_path / "first",
        claims=[claim(1, registry_id=2), claim(2)],
        registries=registries,
    )
    corrected_claims = [
        claim(1, registry_id=2),
        claim(1, loss=70),
        claim(1, loss=70),
        claim(3),
    ]
    second_source = write_sources(
        tmp_path / "second", claims=corrected_claims, registries=registries
    )

    claims_latest_version(spark, first_source, settings)
    latest_df = claims_latest_version(spark, second_source, settings)
    assert_rows_equal(
        latest_df.select("record_id", "loss", "copies", "versions", "surplus_loss"),
        [(1, 70, 3, 2, 170), (2, 100, 1, 1, 0), (3, 100, 1, 1, 0)],
    )
    files_before = list_data_files(target)
    claims_latest_version(spark, second_source, settings)
    assert list_data_files(target) == files_before


def test_every_claim_is_stored_as_valid_or_quarantined(
    spark, odd_dir, target, settings
):
    quarantined_df = claims_quarantine(spark, odd_dir, settings)
    stored_df = CHECKED_CLAIMS.at(target).read()
    assert_dataframes_equal(
        stored_df.drop("reasons", "status"), Sources(spark, odd_dir).claims
    )
    assert (
        stored_df.filter("status = 'valid' AND reasons IS NULL").count()
        + quarantined_df.count()
        == stored_df.count()
    )
