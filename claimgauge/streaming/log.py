"""An incrementally compacted log of a stream's micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from claimgauge.sources.files import HadoopPath
from claimgauge.sources.stored import IncrementalTable, TableSpec

BUCKET = "bucket"


@dataclass(frozen=True)
class BatchLog:
    """An LSM-style log of micro-batches. The active levels correspond to the set bits of the batch count.

    Level ``k`` holds ``2 ** k`` batches, reduced by ``combine`` to one row per key. A year of ten-minute batches
    therefore needs at most 16 folders, and each row is rewritten at most 16 times. A batch writes only to an
    unused level and does not modify its inputs, so it is safe to retry.

    Each level is clustered by ``bucket``, a fixed-cardinality function of the key, so a batch can skip
    the files and pages that contain none of its keys.
    """

    table: TableSpec
    folder: HadoopPath
    combine: Callable[[DataFrame], DataFrame]
    bucket: Column

    def before(self, batch_id: int, *, near: DataFrame | None = None) -> DataFrame:
        """Read all batches before ``batch_id``. If ``near`` is given, read only its buckets and the null bucket.

        Valid only for the batch currently being written and the next one.
        """
        df = self._levels().read(
            [level for level in range(batch_id.bit_length()) if batch_id >> level & 1]
        )
        if near is not None:
            buckets = (
                near.select(self.bucket.alias(BUCKET)).dropna().distinct().collect()
            )
            buckets_sql = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
            df = df.filter(f"{BUCKET} IN ({buckets_sql}) OR {BUCKET} IS NULL")
        return df.select(*self.table.schema)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch to the first unused level, compacting all lower levels into it."""
        level = (batch_id ^ (batch_id + 1)).bit_length() - 1
        merged_df = (
            self._levels()
            .read(range(level))
            .select(*self.table.schema)
            .unionByName(self.table.conform(df))
        )
        bucketed_df = self.combine(merged_df).withColumn(BUCKET, self.bucket)
        self._levels().part(level).overwrite(
            bucketed_df.repartitionByRange(BUCKET).sortWithinPartitions(BUCKET)
        )

    def _levels(self) -> IncrementalTable:
        bucketed_spec = replace(
            self.table, schema={**self.table.schema, BUCKET: "int"}, in_place=True
        )
        return bucketed_spec.parts_at(self.folder, "level", "int")
