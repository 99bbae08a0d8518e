"""Source version tracking and snapshot-based change detection for the fact table.

Sources are overwritten in place, and neither their edit logs nor batch timestamps capture every change. The target
directory therefore stores a snapshot of each source table, and changes are detected by diffing against it. Snapshots
are small compared with the datasets, which contain each fact row up to 48 times.

A change never rewrites a snapshot. Each snapshot is a sequence of parts with signed row counts: the first is a full
copy and each later one is the delta from one run, so it also serves as an audit trail. A part is committed only once
the fact table's metadata lists it, so the fact table and its snapshots are updated atomically.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, shiftright

from claimgauge.operators.differences import GAINED, netted, netted_by_blocks
from claimgauge.session import run_concurrently
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.schemas import SOURCE_SCHEMAS
from claimgauge.sources.stored import IncrementalTable, TableSpec
from claimgauge.sources.tables import Sources

SOURCE_COPIES_DIR = "source_copies"
# Rebuild a snapshot once it has this many parts, so a diff against it still costs about one table scan.
MAX_PARTS = 64
# Tables are diffed in blocks of 1,024 consecutive IDs. Rows are stored in load order, so each task reads few blocks.
BLOCK_BITS = 10


class SourceVersion(NamedTuple):
    """A table's file fingerprint and the number of snapshot parts that hold its rows (0 if there is no snapshot)."""

    files: str
    parts: int = 0


Provenance = Mapping[str, SourceVersion]

UNKNOWN_VERSION = SourceVersion("unknown")
# Sentinel version for claims ingested by a streaming query.
STREAMED_VERSION = SourceVersion("streamed")


@dataclass(frozen=True)
class TableChanges:
    """A table's net changes (``rows``) and the signed snapshot parts of its previous version (``earlier``)."""

    rows: DataFrame
    earlier: DataFrame

    def added(self) -> DataFrame:
        return self.rows.filter(col(GAINED) > 0)

    def removed(self) -> DataFrame:
        return self.rows.filter(col(GAINED) < 0)

    def earlier_rows(self) -> DataFrame:
        """Reconstruct the previous version of the table, including duplicate rows. Intended for small tables."""
        return (
            netted(self.earlier)
            .withColumn(GAINED, explode(sequence(lit(1), GAINED)))
            .drop(GAINED)
        )


@dataclass(frozen=True)
class SourceChanges:
    """The result of diffing the current sources against the versions a fact table was built from.

    Attributes:
        sources: The pinned sources that were compared.
        origins: The fact table's source versions after the changes are applied.
        tables: The changes by table name, for changed tables only.
        uncompared: The tables that may have changed but have no snapshot to diff against.
    """

    sources: Sources
    origins: Provenance
    tables: Mapping[str, TableChanges]
    uncompared: tuple[str, ...]


def get_source_versions(sources: Sources) -> dict[str, SourceVersion]:
    """Return the source versions for a fact table built from the current source files."""
    return {
        name: SourceVersion(fingerprint)
        for name, fingerprint in sources.state().items()
    }


def get_source_snapshot(name: str, target_dir: HadoopPath) -> IncrementalTable:
    spec = TableSpec(name, {**SOURCE_SCHEMAS[name], GAINED: "bigint"}, in_place=True)
    return spec.parts_at(target_dir / SOURCE_COPIES_DIR, "part", "int")


def create_missing_snapshots(
    sources: Sources, target_dir: HadoopPath, versions: Provenance
) -> dict[str, SourceVersion]:
    """Snapshot each pinned source table that has no snapshot yet and return the updated versions."""

    def ensure_snapshot(name: str) -> SourceVersion:
        if versions[name].parts:
            return versions[name]
        get_source_snapshot(name, target_dir).part(0).overwrite(
            sources.table(name).withColumn(GAINED, lit(1))
        )
        return versions[name]._replace(parts=1)

    return dict(
        zip(
            versions,
            run_concurrently(sources.spark, ensure_snapshot, versions),
            strict=True,
        )
    )


def detect_source_changes(
    sources: Sources,
    target_dir: HadoopPath,
    old_versions: Provenance,
    *,
    trust_files: bool,
) -> SourceChanges:
    """Diff each table against its version in ``old_versions`` and write the delta as its next snapshot part.

    With ``trust_files``, tables whose file names, sizes and modification times are unchanged are skipped.
    """
    sources = sources.pinned()
    old_versions = {
        name: old_versions.get(name, UNKNOWN_VERSION) for name in SOURCE_SCHEMAS
    }
    fingerprints = sources.state()
    candidate_tables = [
        name
        for name in SOURCE_SCHEMAS
        if not trust_files or old_versions[name].files != fingerprints[name]
    ]
    tables_to_diff = [name for name in candidate_tables if old_versions[name].parts]

    def diff_table(name: str) -> TableChanges | None:
        snapshot = get_source_snapshot(name, target_dir)
        num_parts = old_versions[name].parts
        previous_df = snapshot.read(range(num_parts)).drop(snapshot.column)
        combined_df = (
            sources.table(name)
            .withColumn(GAINED, lit(1))
            .unionByName(previous_df.withColumn(GAINED, -col(GAINED)))
        )
        delta_df = (
            snapshot.part(num_parts)
            .overwrite(netted_by_blocks(combined_df, _block(name)))
            .read()
        )
        return None if delta_df.isEmpty() else TableChanges(delta_df, previous_df)

    diffs = zip(
        tables_to_diff,
        run_concurrently(sources.spark, diff_table, tables_to_diff),
        strict=True,
    )
    changes_by_table = {name: changes for name, changes in diffs if changes}
    part_counts = {
        name: version.parts + (name in changes_by_table)
        for name, version in old_versions.items()
    }
    new_versions = {
        name: SourceVersion(fingerprints[name], count if count < MAX_PARTS else 0)
        for name, count in part_counts.items()
    }
    return SourceChanges(
        sources,
        new_versions,
        changes_by_table,
        tuple(name for name in candidate_tables if name not in tables_to_diff),
    )


def _block(name: str) -> Column:
    column, data_type = next(iter(SOURCE_SCHEMAS[name].items()))
    return shiftright(column, BLOCK_BITS) if data_type == "bigint" else col(column)
