"""Tests for disk usage during and after table writes."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimgauge import Settings
from claimgauge.datasets.fact import monthly_loss_fact
from claimgauge.session import configured
from claimgauge.sources.scratch import materialize
from claimgauge.sources.stored import TableSpec
from claimgauge.sources.tables import Sources
from tests.support.faults import list_data_files
from tests.support.stages import StageMetrics, finished_stages
from tests.support.tables import claim, write_sources

PARTITIONED_TABLE = TableSpec(
    "shelves", {"id": "bigint", "shelf": "int"}, ("shelf",), rebalance=False
)


@pytest.fixture
def spring_claims(tmp_path):
    """Write source tables with claims of varying amounts for three holdings over three months."""
    claims = [
        claim(n, f"2023-0{4 + n // 20}-10", n * 37 % 60, holding_id=n % 3, patient_id=n)
        for n in range(60)
    ]
    return write_sources(
        tmp_path, claims=claims, holdings=[(n, False, False, "small") for n in range(3)]
    )


def test_single_task_writes_twelve_partitions_without_sorting(spark, target):
    with finished_stages(spark) as stages:
        table = PARTITIONED_TABLE.at(target).overwrite(
            spark.range(0, 1200, 1, 1).selectExpr("id", "id % 12 AS shelf")
        )
    assert stages == [StageMetrics(memory=0, rows_written=1200)]
    assert len(list_data_files(target)) == 12
    assert sorted(map(tuple, table.read().collect())) == [
        (n, n % 12) for n in range(1200)
    ]


def test_fact_files_are_zstd_compressed_and_sorted_by_holding_and_patient(
    spark, tmp_path, target
):
    claims = [claim(n, holding_id=n % 3, patient_id=-n) for n in range(60)]
    source = write_sources(
        tmp_path, claims=claims, holdings=[(n, False, False, "small") for n in range(3)]
    )
    assert (
        monthly_loss_fact(spark, source, Settings(target_dir=str(target))).count() == 60
    )
    for file in map(pq.ParquetFile, list_data_files(target)):
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
        sort_keys = [
            (row["holding_id"], row["patient_id"]) for row in file.read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_writes_clean_up_shuffle_files(spark, target):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    df = spark.range(100).selectExpr("id", "1 AS shelf").repartition(3, "id")
    PARTITIONED_TABLE.at(target).overwrite(df)
    materialize(df)
    assert list_shuffle_files() <= files_before


def test_config_override_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(configured(spark, {key: "7"}))
        second.enter_context(configured(spark, {key: "7"}))
        first.close()
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original_value
