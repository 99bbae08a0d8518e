"""Source table schemas. All columns are nullable unless noted."""

from __future__ import annotations

from collections.abc import Mapping

from claimgauge.columns import MEASURE_COLUMNS

Schema = Mapping[str, str]

AMOUNT_TYPE = "decimal(18,2)"

SOURCE_SCHEMAS: Mapping[str, Schema] = {
    # Billed records. record_id is never null, but it is not unique: duplicates and corrections reuse it.
    "claims": {
        "record_id": "bigint",
        "registry_id": "bigint",
        "service_date": "date",
        "patient_id": "bigint",
        "company_id": "bigint",
        "holding_id": "bigint",
        "holding_name": "string",
        "clinic_id": "bigint",
        "clinic_title": "string",
        "pricelist_id": "bigint",
        "program_region": "string",
        "service_type_id": "int",
        "service_type": "string",
        "accounting_type": "string",
        "contract_type": "string",
        **dict.fromkeys(MEASURE_COLUMNS, AMOUNT_TYPE),
    },
    # Tables keyed by their first column.
    "registries": {
        "registry_id": "bigint",
        "received_date": "date",
        "created_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
    },
    "patients": {
        "patient_id": "bigint",
        "address": "string",
        "priority": "int",
        "birth_date": "date",
    },
    "companies": {"company_id": "bigint", "address": "string"},
    "holdings": {
        "holding_id": "bigint",
        "exclude_from_all": "boolean",
        "partnership": "boolean",
        "holding_size": "string",
    },
    "clinic_sites": {"site_id": "bigint", "clinic_id": "bigint", "city_id": "bigint"},
    "cities": {"city_id": "bigint", "region_id": "bigint"},
    "regions": {"region_id": "bigint", "title": "string", "group_title": "string"},
    # Tables without a unique key, which may contain duplicate rows and IDs.
    "record_services": {"record_id": "bigint", "service_id": "bigint"},
    "pricelist_groups": {
        "clinic_id": "bigint",
        "pricelist_id": "bigint",
        "group_id": "string",
    },
    "group_clusters": {"group_id": "string", "cluster_title": "string"},
    "service_tree": {"service_id": "bigint", "path": "array<bigint>"},
}

_EDIT_COLUMNS = {"edited_at": "timestamp_ntz", "action": "string"}

# Tables not needed to build the fact table: coverage periods, and edit logs with the values before each edit.
HISTORY_SCHEMAS: Mapping[str, Schema] = {
    "cover_periods": {
        **dict.fromkeys(("cover_id", "patient_id", "holding_id"), "bigint"),
        **dict.fromkeys(("accounting_type", "contract_type"), "string"),
        **dict.fromkeys(("start_date", "end_date"), "date"),
    },
    "patient_edits": {
        **dict.fromkeys(("edit_id", "patient_id"), "bigint"),
        **_EDIT_COLUMNS,
        "old_address": "string",
        "old_priority": "int",
        "old_birth_date": "date",
    },
    "holding_edits": {
        **dict.fromkeys(("edit_id", "holding_id"), "bigint"),
        **_EDIT_COLUMNS,
        **dict.fromkeys(("old_exclude_from_all", "old_partnership"), "boolean"),
        "old_holding_size": "string",
    },
    "tier_edits": {
        **dict.fromkeys(("edit_id", "clinic_id", "pricelist_id"), "bigint"),
        "group_id": "string",
        **_EDIT_COLUMNS,
        **dict.fromkeys(("old_group_id", "old_cluster_title"), "string"),
    },
}
ALL_SCHEMAS: Mapping[str, Schema] = {**SOURCE_SCHEMAS, **HISTORY_SCHEMAS}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
