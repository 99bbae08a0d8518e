"""Tests for source table validation, CSV export ingestion and scratch directory creation."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from claimgauge.quality.profiles import broken_references, source_validation
from claimgauge.sources.exports import (
    EXPORT_CSV_OPTIONS,
    load_exports,
    read_rejected_lines,
)
from claimgauge.sources.schemas import SOURCE_SCHEMAS
from claimgauge.sources.scratch import CHECKPOINT_DIR, create_scratch_folder
from claimgauge.sources.tables import SourceError, Sources
from tests.support.compare import assert_dataframes_equal, collect_tuples
from tests.support.odd import EDGE_CASE_TEXTS
from tests.support.tables import claim, write_rows, write_sources

HEADER = ",".join(SOURCE_SCHEMAS["claims"])


def make_csv_line(
    record_id: object, served: str = "2021-03-10", loss: str = "1.50"
) -> str:
    return f"{record_id},1,{served},1,1,1,name,10,title,1,,1,type,a,b,{loss},,,"


def test_validation_reports_all_schema_errors(spark, tmp_path):
    schemas = {
        **SOURCE_SCHEMAS,
        "companies": {"company_id": "bigint"},
        "cities": {"city_id": "string", "region_id": "bigint", "spare": "int"},
    }
    for name in schemas.keys() - {"regions"}:
        write_rows(tmp_path / f"{name}.parquet", schemas[name], [])
    with pytest.raises(SourceError) as exc_info:
        source_validation(spark, str(tmp_path))
    assert str(exc_info.value).split("; ") == [
        "column companies.address is missing",
        "column cities.city_id is string, not bigint",
        f"table regions is missing from {tmp_path}",
    ]


def test_empty_table_profiles_have_zero_counts(spark, tmp_path):
    source_dir = write_sources(tmp_path, holdings=[], registries=[])
    column_count = sum(len(schema) for schema in SOURCE_SCHEMAS.values())
    assert (
        collect_tuples(
            source_validation(spark, source_dir), "row_count", "null_count", "is_key"
        )
        == [(0, 0, True)] * column_count
    )
    assert (
        collect_tuples(broken_references(spark, source_dir).drop("link"))
        == [(0, 0, 0, 0, 0)] * 11
    )


def test_csv_export_round_trip_preserves_data(spark, tmp_path, target):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "\t",
        "\r",
        "\n",
        '"',
        "\\",
        '\\"',
        "null",
        "\\N",
        "#",
        "﻿",
        "é" * 70_000,
    ]
    claims = [
        claim(record_id, holding_name=text, contract_type=text)
        for record_id, text in enumerate(texts)
    ]
    claims += [
        claim(2**63 - 1, "0001-01-01", "-9999999999999999.99"),
        claim(-1, "9999-12-31", None),
    ]
    claims_df = Sources(
        spark, write_sources(tmp_path / "source", claims=claims * 2)
    ).claims
    claims_df.write.options(**EXPORT_CSV_OPTIONS).csv(str(tmp_path / "exports"))
    assert_dataframes_equal(load_exports(str(tmp_path / "exports"), target), claims_df)


def test_malformed_lines_are_quarantined_and_files_are_loaded_once(tmp_path, target):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    # These lines are intentionally malformed.
    malformed_lines = [
        make_csv_line(2, "unknown"),
        make_csv_line("x"),
        make_csv_line(3, loss="1e40"),
        make_csv_line(4, "2021-02-30"),
    ]
    (exports_dir / "first.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line(1), *malformed_lines, make_csv_line(5, served="")]
        )
    )

    assert sorted(
        collect_tuples(load_exports(str(exports_dir), target), "record_id")
    ) == [(1,), (5,)]
    assert load_exports(str(exports_dir), target).count() == 2
    (exports_dir / "second.csv").write_text(f"{HEADER}\n{make_csv_line(1)}\n")
    assert (
        collect_tuples(load_exports(str(exports_dir), target), "loss")
        == [(Decimal("1.50"),)] * 3
    )

    rejected_lines = [
        (Path(file).name, line)
        for file, line in collect_tuples(read_rejected_lines(target))
    ]
    assert sorted(rejected_lines) == sorted(
        ("first.csv", line) for line in malformed_lines
    )
    assert list(Path(str(target)).glob("*/*/status=loaded/service_month=2021-03-01"))


def test_load_fails_on_header_mismatch(tmp_path, target):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    swapped_header = HEADER.replace("patient_id,company_id", "company_id,patient_id")
    (exports_dir / "swapped.csv").write_text(f"{swapped_header}\n{make_csv_line(1)}\n")
    with pytest.raises(StreamingQueryException):
        load_exports(str(exports_dir), target)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    checkpoint_root = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert str(first_dir).startswith(checkpoint_root)
    assert first_dir.exists()
    assert first_dir != second_dir


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
