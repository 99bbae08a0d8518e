"""Tests for row-level source change detection. A dataset with unapplied changes must be treated as stale."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date
from random import Random

import pytest

from claimgauge import Settings
from claimgauge.sources import provenance
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.provenance import (
    SOURCE_COPIES_DIR,
    detect_source_changes,
    create_missing_snapshots,
    get_source_versions,
)
from claimgauge.sources.schemas import SOURCE_SCHEMAS
from claimgauge.sources.tables import Sources
from tests.support.compare import assert_rows_equal
from tests.support.faults import list_data_files
from tests.support.tables import write_rows, write_sources

JUNE = date(2023, 6, 15)
MOSCOW = "Москва и область"
PROVINCES = "Регионы"


@pytest.fixture
def settings(target):
    return Settings(target_dir=str(target))


def overwrite(directory, **tables):
    for name, rows in tables.items():
        write_rows(directory / f"{name}.parquet", SOURCE_SCHEMAS[name], rows)


def list_dataset_files(target):
    return {
        path for path in list_data_files(target) if SOURCE_COPIES_DIR not in path.parts
    }


def test_snapshot_appends_deltas_and_is_rewritten_at_max_parts(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(provenance, "MAX_PARTS", 4)
    sources = Sources(spark, write_sources(tmp_path, record_services=[(1, None)] * 3))
    versions = get_source_versions(sources)
    versions |= create_missing_snapshots(
        sources, target, {"record_services": versions["record_services"]}
    )
    for row_count, expected_delta, expected_parts in (
        (1, -2, 2),
        (5, 4, 3),
        (0, -5, 1),
        (2, 2, 2),
    ):
        overwrite(tmp_path, record_services=[(1, None)] * row_count)
        changes = detect_source_changes(sources, target, versions, trust_files=True)
        assert_rows_equal(
            changes.tables["record_services"].rows, [(1, None, expected_delta)]
        )
        versions |= create_missing_snapshots(
            sources, target, {"record_services": changes.origins["record_services"]}
        )
        assert versions["record_services"].parts == expected_parts


def test_overwriting_nested_file_changes_directory_state(spark, tmp_path):
    directory = HadoopPath(spark, str(tmp_path))
    file = tmp_path / "day=1" / "rows.parquet"
    write_rows(file, SOURCE_SCHEMAS["cities"], [(1, 1)])
    os.utime(file, (1, 1))
    initial_state = directory.state()
    assert directory.state() == initial_state
    write_rows(file, SOURCE_SCHEMAS["cities"], [(1, 2)])
    assert directory.state() != initial_state
