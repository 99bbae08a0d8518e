"""Output tables, stored as plain partitioned Parquet folders that any Spark or SQL engine can read."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    max_by,
    pmod,
    xxhash64,
)

from claimgauge.operators.joins import fits_broadcast, join_null_safe
from claimgauge.settings import Settings
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.parquet import write_parquet
from claimgauge.sources.schemas import Schema, to_ddl
from claimgauge.sources.scratch import create_scratch_folder

# Spark's readers skip names that start with an underscore.
FINISHED_MARKER = "_FINISHED"
STAGED_PARTITIONS = "_STAGED_PARTITIONS"
PENDING = "pending"
VISIBLE_FILES_GLOB = "[^_.]*"

IDS_PER_BLOCK = 1 << 16
ID_BUCKETS = 1024
HASH_BUCKET, HASH_BUCKETS = "hash_bucket", 8


def get_target_folder(spark: SparkSession, settings: Settings) -> HadoopPath:
    """Return the job's output folder, or a scratch folder if none is configured."""
    return (
        HadoopPath(spark, str(settings.target_dir))
        if settings.target_dir
        else create_scratch_folder(spark)
    )


def combine_versions(versions: Iterable[str]) -> str:
    """Return a short hash that changes when any of the given versions changes."""
    return hashlib.blake2b("\n".join(versions).encode(), digest_size=16).hexdigest()


def id_bucket(column: str) -> Column:
    """Return the partition bucket for an id column.

    Neighbouring ids share a bucket, so an upsert of recent ids rewrites few partitions. The
    number of buckets is fixed regardless of the id range.
    """
    return expr(f"CAST(pmod(`{column}` DIV {IDS_PER_BLOCK}, {ID_BUCKETS}) AS int)")


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and physical layout of a stored table.

    ``rebalance`` shuffles rows into well-sized files and splits large partitions across tasks. Disable it when each
    task already holds only a few partitions. If that is true only for large inputs, set ``rebalance_small`` to keep
    small inputs from producing many small files. ``in_place`` overwrites without staging, which is safe only if
    nothing reads the existing rows during the write. ``bucket_by`` splits each partition into subfolders by a hash of
    those columns, so a small upsert rewrites only part of it. ``sort_by`` sorts each file by those columns, which
    clusters similar rows and improves compression.
    """

    name: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    rebalance: bool = True
    in_place: bool = False
    bucket_by: tuple[str, ...] = ()
    rebalance_small: bool = False
    sort_by: tuple[str, ...] = ()

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return (
            (*self.partition_by, HASH_BUCKET) if self.bucket_by else self.partition_by
        )

    def folder_name(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        segments = [
            concat(lit(f"{column}="), col(column).cast("string"))
            for column in self.folder_columns
        ]
        return concat_ws("/", *segments)

    def within(self, df: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Filter to the given partition folders. A table scan prunes the others."""
        return df.filter(self.folder_name().isin(folders))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return df
        return df.withColumn(HASH_BUCKET, pmod(xxhash64(*self.bucket_by), HASH_BUCKETS))

    def at(self, folder: HadoopPath) -> StoredTable:
        """Return the stored table under ``folder``."""
        return StoredTable(self, folder / self.name)

    def parts_at(
        self, folder: HadoopPath, column: str, data_type: str
    ) -> IncrementalTable:
        """Return an incremental table under ``folder``, with one part per value of an extra partition column."""
        return IncrementalTable(self, folder / self.name, column, data_type)

    def conform(self, df: DataFrame, *extra: str) -> DataFrame:
        """Select and cast columns to match the table schema, followed by any ``extra`` columns."""
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.schema.items()
            ],
            *extra,
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, then bucket, rebalance and sort it for writing as configured."""
        df = self.with_bucket(self.conform(df))
        if self.partition_by and (
            self.rebalance or (self.rebalance_small and fits_broadcast(df))
        ):
            df = df.hint("rebalance", *self.folder_columns)
        return df.sortWithinPartitions(*self.sort_by) if self.sort_by else df

    def merged(
        self, current: DataFrame, changes: DataFrame, sequence: Column, keep: Column
    ) -> DataFrame:
        """Merge ``changes`` into ``current`` by key.

        The change with the highest zero-based ``sequence`` is upserted if ``keep`` is true; otherwise the key is
        deleted. A single shuffle both matches keys and distributes rows for writing. It range-partitions by folder
        columns and key, so each task writes to few folders and large folders are split across tasks.
        """
        target = current.withColumns({"_turn": lit(-1), "_wanted": lit(True)})
        source = self.conform(
            changes.withColumns({"_turn": sequence, "_wanted": keep}),
            "_turn",
            "_wanted",
        )
        columns = dict.fromkeys(
            [
                *self.folder_columns,
                *(name for name in self.sort_by if name in self.key),
                *self.key,
            ]
        )
        df = self.with_bucket(target.unionByName(source)).repartitionByRange(*columns)
        is_latest = col("_turn") == F.max("_turn").over(Window.partitionBy(*columns))
        return (
            df.withColumn("_wanted", col("_wanted") & is_latest)
            .filter("_wanted")
            .select(*self.schema)
        )


@dataclass(frozen=True)
class StoredTable:
    """A table at a storage path. A commit marker, written last, distinguishes complete writes from partial ones."""

    table: TableSpec
    path: HadoopPath
    staging: HadoopPath | None = None

    def is_finished(self) -> bool:
        return (self.path / FINISHED_MARKER).exists()

    def stamp(self) -> str | None:
        """Return the input fingerprint recorded by the writer, or None if the table is not committed."""
        marker = (self.path / FINISHED_MARKER).read_text()
        return marker and marker.partition("\n")[2]

    def version(self) -> str | None:
        """Return the current data version, which changes with every write that modifies rows."""
        num_pending = self.pending_upserts()
        return (
            f"{self._folded_version()}+{num_pending}"
            if num_pending
            else self._folded_version()
        )

    def partition_versions(self) -> dict[str, str]:
        """Return the data version of each partition, covering all its buckets. Only pending rows are read.

        Spark gives every file a unique name, so the version is a hash of the partition's file names and latest
        pending upsert. A partition with staged changes never matches an earlier version.
        """
        pattern = _partition_glob(self.table.partition_by)
        depth = len(self.table.partition_by)
        entries = self.path.matching(f"{pattern}/{VISIBLE_FILES_GLOB}")
        if any(f"/{HASH_BUCKET}=" in entry for entry in entries):
            entries += self.path.matching(
                f"{pattern}/{HASH_BUCKET}=*/{VISIBLE_FILES_GLOB}"
            )
        entries += [
            f"{folder}/{uuid.uuid4().hex}" for folder in self._staged_partitions()
        ]
        entries += [
            f"{name}/{self._folded_version()}+{sequence}"
            for name, sequence in self._last_pending().items()
        ]
        by_partition = groupby(
            sorted(entries), lambda entry: "/".join(entry.split("/")[:depth])
        )
        return {
            name: combine_versions(partition_entries)
            for name, partition_entries in by_partition
        }

    def restamp(self, stamp: str) -> None:
        """Update the input fingerprint without changing the data or its version."""
        (self.path / FINISHED_MARKER).write_text(f"{self._folded_version()}\n{stamp}")

    def read(self) -> DataFrame:
        """Read the table with all pending upserts applied."""
        base_df = self._read_folded()
        pending_df = self._pending_rows()
        return (
            base_df
            if pending_df is None
            else self._without(base_df, pending_df).unionByName(pending_df)
        )

    def overwrite(self, df: DataFrame, *, stamp: str = "") -> StoredTable:
        """Overwrite the table. Existing rows stay readable until all new rows are written."""
        if self.table.in_place or not self.is_finished() or self._staged_partitions():
            self._write(self.table.arrange(df), "static")
        elif self.table.partition_by:
            return self.replace_partitions(
                df,
                self.path.matching(_partition_glob(self.table.folder_columns)),
                stamp=stamp,
            )
        else:
            staging_table = StoredTable(
                replace(self.table, in_place=True), self._staging_path()
            )
            self._write(staging_table.overwrite(df).read(), "static")
        return self._finish(stamp)

    def replace_partitions(
        self, df: DataFrame, partitions: Sequence[str], *, stamp: str
    ) -> StoredTable:
        """Overwrite the given partitions with ``df``, truncating those for which it has no rows.

        Spark stages the new files and swaps the folders once all tasks have succeeded. The stamp is
        cleared during the write, so a table with an interrupted swap is never considered up to date.
        """
        self.restamp("")
        file_glob = f"{_partition_glob(self.table.folder_columns)}/{VISIBLE_FILES_GLOB}"
        # Spark gives every file a unique name, so a partition that still has an old file was not overwritten.
        old_files = set(self.path.matching(file_glob))
        self._write(self.table.arrange(df), "dynamic")
        not_replaced = {
            entry.rpartition("/")[0]
            for entry in old_files.intersection(self.path.matching(file_glob))
        }
        for partition in not_replaced.intersection(partitions):
            self._empty(partition)
        return self._finish(stamp)

    def upsert(
        self, changes: DataFrame, *, deleted: Column | None = None
    ) -> StoredTable:
        """Update, insert or (where ``deleted`` is true) delete rows, using null-safe key matching.

        ``changes`` must have one row per key and is read several times, so it should be cached or stored.
        Only affected partitions are rewritten. Their new content is fully staged before any of them is
        modified, so an interrupted upsert can be resumed. The operation is idempotent and preserves the stamp.
        Partition columns must be non-null and derived from the key.
        """
        keep = lit(True) if deleted is None else ~deleted
        if not self.is_finished():
            return self.overwrite(changes.filter(keep))
        return self.fold()._rewrite(changes, lit(0), keep)

    def upsert_pending(self, changes: DataFrame) -> StoredTable:
        """Write a merge-on-read upsert to a committed table. The cost depends only on the size of ``changes``.

        ``changes`` must have one row per key. It is stored next to the table and is immediately visible to
        :meth:`read`. Other readers see it after the next :meth:`fold`. Retrying the latest upsert changes no rows.
        """
        if not self.is_finished():
            raise FileNotFoundError(
                f"{self.path} is missing or was not written to the end"
            )
        self.finish_upsert()
        self._pending_parts().part(self.pending_upserts()).overwrite(
            changes, stamp=self._folded_version()
        )
        return self

    def pending_upserts(self) -> int:
        """Count the pending upserts. Each records its base version, so compaction invalidates them all at once."""
        version = self._folded_version()
        parts = self._pending_parts()
        return next(
            sequence
            for sequence in count()
            if not version or parts.part(sequence).stamp() != version
        )

    def fold(self) -> StoredTable:
        """Compact all staged and pending changes into the base partitions."""
        self.finish_upsert()
        if num_pending := self.pending_upserts():
            self._rewrite(
                self._pending_parts().read(range(num_pending)), col(PENDING), lit(True)
            )._finish(self.stamp())
        return self

    def finish_upsert(self) -> None:
        """Commit any staged partitions to the table."""
        partitions = self._staged_partitions()
        if not partitions:
            return
        staged_df = self._scan(self._staging_path())
        self._write(self.table.with_bucket(staged_df), "dynamic")
        for empty_partition in set(partitions) - set(self._partitions_of(staged_df)):
            self._empty(empty_partition)
        self._finish(self.stamp() or "")
        (self.path / STAGED_PARTITIONS).write_text("")

    def _folded_version(self) -> str | None:
        marker = (self.path / FINISHED_MARKER).read_text()
        return marker and marker.partition("\n")[0]

    def _read_folded(self) -> DataFrame:
        """Read the base table, including the full result of any staged upsert, even if only partly committed."""
        if not self.is_finished():
            if self.path.exists() and (self._staging_path() / FINISHED_MARKER).exists():
                return self._scan(self._staging_path())
            raise FileNotFoundError(
                f"{self.path} is missing or was not written to the end"
            )
        if partitions := self._staged_partitions():
            return self._scan_except(partitions).unionByName(
                self._scan(self._staging_path())
            )
        return self._scan(self.path)

    def _pending_parts(self) -> IncrementalTable:
        spec = TableSpec(self.table.name, self.table.schema, in_place=True)
        return IncrementalTable(
            spec, HadoopPath(self.path.spark, f"{self.path}.{PENDING}"), PENDING, "int"
        )

    def _pending_rows(self) -> DataFrame | None:
        """Return the latest pending row for each key, or None if no upserts are pending."""
        if not (num_pending := self.pending_upserts()):
            return None
        latest = [
            max_by(name, PENDING).alias(name)
            for name in self.table.schema
            if name not in self.table.key
        ]
        by_key = self._pending_parts().read(range(num_pending)).groupBy(*self.table.key)
        return self.table.conform(by_key.agg(F.max(PENDING), *latest))

    def _last_pending(self) -> dict[str, int]:
        """Return the sequence number of the latest pending upsert for each affected partition."""
        if not (num_pending := self.pending_upserts()):
            return {}
        by_partition = (
            self._pending_parts()
            .read(range(num_pending))
            .groupBy(*self.table.partition_by)
        )
        partition_path = replace(self.table, bucket_by=()).folder_name()
        return dict(
            by_partition.agg(F.max(PENDING).alias(PENDING))
            .select(partition_path, PENDING)
            .collect()
        )

    def _without(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        return join_null_safe(
            df, changes.select(*self.table.key), self.table.key, "left_anti"
        )

    def _rewrite(
        self, changes: DataFrame, sequence: Column, keep: Column
    ) -> StoredTable:
        """Rewrite the affected partitions with the result of :meth:`TableSpec.merged`."""
        if partitions := self._partitions_of(changes):
            folders = [self.path / partition for partition in partitions]
            current = _read_partitions(
                self.path,
                [folder for folder in folders if folder.exists()],
                self.table.schema,
            )
            write_parquet(
                self.table.merged(current, changes, sequence, keep),
                self._staging_path(),
                "overwrite",
            )
            (self.path / STAGED_PARTITIONS).write_text(json.dumps(partitions))
            self.finish_upsert()
        return self

    def _finish(self, stamp: str) -> StoredTable:
        (self.path / FINISHED_MARKER).write_text(f"{uuid.uuid4().hex}\n{stamp}")
        return self

    def _empty(self, partition: str) -> None:
        empty_df = _read_partitions(self.path, [], self.table.schema).drop(
            *self.table.partition_by
        )
        empty_df.write.parquet(str(self.path / partition), mode="overwrite")

    def _staging_path(self) -> HadoopPath:
        return self.staging or _beside(self.path)

    def _staged_partitions(self) -> list[str]:
        return json.loads((self.path / STAGED_PARTITIONS).read_text() or "[]")

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths of the rows in ``df``, sorted."""
        partitions_df = (
            self.table.with_bucket(df).select(*self.table.folder_columns).distinct()
        )
        return sorted(
            name for (name,) in partitions_df.select(self.table.folder_name()).collect()
        )

    def _scan(self, path: HadoopPath) -> DataFrame:
        return (
            path.spark.read.schema(to_ddl(self.table.schema))
            .parquet(str(path))
            .select(*self.table.schema)
        )

    def _scan_except(self, partitions: Sequence[str]) -> DataFrame:
        """Read all other partitions. The layout is inferred from the paths, as it may have buckets this spec lacks."""
        pattern = _partition_glob(
            segment.partition("=")[0] for segment in partitions[0].split("/")
        )
        remaining = sorted(set(self.path.matching(pattern)) - set(partitions))
        return _read_partitions(
            self.path,
            [self.path / partition for partition in remaining],
            self.table.schema,
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        write_parquet(
            df,
            self.path,
            "overwrite",
            self.table.folder_columns,
            partitionOverwriteMode=overwrite_mode,
        )


@dataclass(frozen=True)
class IncrementalTable:
    """A table written one part (top-level partition) at a time, such as a run date, plan or micro-batch.

    Rewriting a part overwrites only that part, and readers see only committed parts.
    """

    table: TableSpec
    path: HadoopPath
    column: str
    data_type: str

    def part(self, value: object) -> StoredTable:
        name = f"{self.column}={value}"
        return StoredTable(self.table, self.path / name, _beside(self.path) / name)

    def finished(self) -> Sequence[str]:
        """Return the partition values of all committed parts, as strings."""
        return [
            name.removeprefix(f"{self.column}=")
            for name in self.path.folders_with(FINISHED_MARKER)
        ]

    def read(self, values: Iterable[object] | None = None) -> DataFrame:
        """Read the given parts (all committed parts by default), with the partition column first."""
        folders = [
            self.part(value).path
            for value in (self.finished() if values is None else values)
        ]
        return _read_partitions(
            self.path, folders, {self.column: self.data_type, **self.table.schema}
        )


def _partition_glob(columns: Iterable[str]) -> str:
    return "/".join(f"{column}=*" for column in columns)


def _beside(table_path: HadoopPath) -> HadoopPath:
    """Return the staging path. It is outside the table folder so that recursive file listings do not pick it up."""
    return HadoopPath(table_path.spark, f"{table_path}.staged")


def _read_partitions(
    table_path: HadoopPath, folders: Sequence[HadoopPath], schema: Schema
) -> DataFrame:
    """Read the given partition folders, returning an empty DataFrame if there are none."""
    reader = table_path.spark.read.schema(to_ddl(schema))
    if folders:
        reader = reader.option("basePath", str(table_path))
    return reader.parquet(*map(str, folders)).select(*schema)
