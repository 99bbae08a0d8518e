"""Helpers for building small source tables for tests. All data is synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimgauge.columns import MEASURE_COLUMNS
from claimgauge.sources.schemas import ALL_SCHEMAS, Schema

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<bigint>": pa.list_(pa.int64()),
}

# The default holding (client) for test claims.
HOLDINGS = [(1, False, False, "small")]


def month(year_month: str) -> date:
    """Parse a string such as ``"2021-03"`` into the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def claim(
    record_id: int,
    served: str | None = "2021-03-10",
    loss: object = 100,
    **columns: object,
) -> dict:
    """Build an eligible claim. Defaults to patient 1, clinic 10, registry 1 and ``loss`` for all four amounts."""
    row = {
        "record_id": record_id,
        "registry_id": 1,
        "service_date": served and date.fromisoformat(served),
        "patient_id": 1,
        "company_id": 1,
        "holding_id": 1,
        "holding_name": "holding",
        "clinic_id": 10,
        "clinic_title": "clinic",
        "pricelist_id": 1,
        "program_region": None,
        "service_type_id": 1,
        "service_type": "outpatient",
        "accounting_type": "fronting_risk",
        "contract_type": "fronting_risk",
        **dict.fromkeys(MEASURE_COLUMNS, loss),
        **columns,
    }
    return row | {
        name: Decimal(row[name]) for name in MEASURE_COLUMNS if row[name] is not None
    }


def make_registry(
    registry_id: int, finished: str | None, created: str | None = None
) -> tuple:
    return (
        registry_id,
        None,
        *[
            timestamp and datetime.fromisoformat(timestamp)
            for timestamp in (created, finished)
        ],
    )


def write_rows(path: Path, schema: Schema, rows: Sequence[Mapping | Sequence]) -> None:
    """Write rows to a single Parquet file. Each row is a mapping or a sequence in schema order."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_sources(source_dir: Path, **tables: Sequence[Mapping | Sequence]) -> str:
    """Write all source tables. Omitted tables are empty, except for one default holding and one default registry."""
    tables = {
        "holdings": HOLDINGS,
        "registries": [make_registry(1, "2021-03-20")],
        **tables,
    }
    for name, schema in ALL_SCHEMAS.items():
        write_rows(source_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(source_dir)
