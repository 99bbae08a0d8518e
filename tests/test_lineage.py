"""Tests that derived tables recompute only the partitions whose inputs or data files have changed."""

from __future__ import annotations

from dataclasses import replace

import pytest
from claimgauge.sources.stored import STAGED_PARTITIONS, TableSpec
from tests.support.faults import crashing_at
from tests.support.tables import month

NOTES_TABLE = TableSpec(
    "notes", {"shelf": "int", "name": "string"}, ("shelf",), key=("shelf", "name")
)
ROWS_SQL = "VALUES (1, 'a'), (10, 'b'), (2, 'c') AS t(shelf, name)"
PARTITION_INPUTS = {
    "shelf=1": "one",
    "shelf=10": "ten",
    "shelf=2": "two",
    "shelf=3": "without rows",
}


@pytest.mark.parametrize(
    "table", [NOTES_TABLE, replace(NOTES_TABLE, bucket_by=("name",))]
)
def test_each_upsert_mode_updates_only_affected_partition_versions(
    spark, target, table
):
    writer = table.at(target).overwrite(spark.sql(ROWS_SQL))
    reader = NOTES_TABLE.at(target)
    known_versions = reader.partition_versions()

    def poll_changed_partitions():
        current_versions = reader.partition_versions()
        changed = {
            name
            for name in current_versions
            if current_versions[name] != known_versions.get(name)
        }
        known_versions.update(current_versions)
        return changed

    def make_partition_df(partition_value):
        return spark.sql(f"VALUES ({partition_value}, 'a') AS t(shelf, name)")

    assert (known_versions.keys(), poll_changed_partitions()) == (
        {"shelf=1", "shelf=10", "shelf=2"},
        set(),
    )
    writer.upsert(make_partition_df(1))
    assert poll_changed_partitions() == {"shelf=1"}
    for partition_value in (2, 7, 2):
        writer.upsert_pending(make_partition_df(partition_value))
        assert poll_changed_partitions() == {f"shelf={partition_value}"}
    with crashing_at(STAGED_PARTITIONS, written=True):
        writer.fold()
    assert poll_changed_partitions() == {"shelf=2", "shelf=7"}
