"""Balance shards by byte size with a histogram sort that uses only built-in Spark functions.

Each row gets a hash key. Splitters are found without shuffling the rows: each pass computes exact cumulative
byte and row counts at a set of probe keys across all partitions, and the next pass refines only the intervals
whose splitter is not yet within tolerance. The rows are then shuffled once.

A shard may be far too large for one task, so the same search splits it into partitions of roughly equal size.
The cumulative counts give each partition's first slot, so every partition can be numbered by a separate task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from claimgauge.llm.expressions import (
    long_array,
    range_index,
    get_shuffle_partitions,
    unique_column_name,
)
from claimgauge.sources.scratch import materialize

KEY_BITS = 62
# The low bits of a key come from the row id hash, and the high bits from the group hash.
ID_BITS = 22
PROBES_PER_PASS = 1 << 14
# Partitions within a shard only provide parallelism, so their boundaries may be off by this fraction of a partition.
PIECE_TOLERANCE = 0.125


@dataclass(frozen=True, order=True)
class SplitPoint:
    """A key with the exact byte size and count of all rows that have a smaller key."""

    key: int
    size: int
    rows: int


@dataclass(frozen=True)
class SplitTarget:
    """A splitter's target cumulative size, default tolerance and tolerance for keeping a group intact, all in bytes."""

    size: float
    tolerance: float
    group_tolerance: float


def assign_shards(
    df: DataFrame,
    num_shards: int,
    row_size: Column,
    group_key: Column,
    row_id: Column,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based row index within each shard.

    A shard boundary deviates from its target by at most ``tolerance`` times the shard size or half the largest row,
    whichever is greater. Rows with the same ``group_key`` are adjacent and span shards only when that bound requires it.
    Null group keys and ids are treated as ordinary values, and null or negative sizes count as 0. Duplicate rows go to
    the same shard. Some shards are empty if there are fewer rows than shards. The result is independent of the input
    partitioning.
    """
    key = shiftleft(
        shiftrightunsigned(xxhash64(group_key), 64 - KEY_BITS + ID_BITS), ID_BITS
    )
    key = key + shiftrightunsigned(xxhash64(row_id), 64 - ID_BITS)
    keys_df = materialize(
        df.select(
            key.alias("key"), greatest(row_size.cast("long"), lit(0)).alias("size")
        )
    )
    partitions_per_shard = math.ceil(get_shuffle_partitions(df) / num_shards)
    starts = _find_partition_starts(
        keys_df, num_shards, partitions_per_shard, tolerance
    )
    slot_offsets = [
        start.rows - starts[i - i % partitions_per_shard].rows
        for i, start in enumerate(starts)
    ]

    key_col_name = unique_column_name(df, "key")
    partition_col_name = unique_column_name(df, "piece")
    partition_id = col(partition_col_name)
    keyed_df = df.withColumn(key_col_name, key)
    keyed_df = keyed_df.withColumn(
        partition_col_name,
        range_index(col(key_col_name), [start.key for start in starts[1:]]),
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_id).orderBy(key_col_name, row_id)
    )
    shard_cols = {
        "shard": (partition_id / partitions_per_shard).cast("int"),
        "slot": long_array(slot_offsets)[partition_id] + row_number - 1,
    }
    return (
        keyed_df.repartitionById(len(starts), partition_id)
        .withColumns(shard_cols)
        .drop(key_col_name, partition_col_name)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_partition_starts(
    keys_df: DataFrame, num_shards: int, partitions_per_shard: int, tolerance: float
) -> list[SplitPoint]:
    total_bytes, row_count, max_row_bytes = (
        value or 0
        for value in keys_df.agg(F.sum("size"), count("*"), F.max("size")).first()
    )
    targets = []
    for i in range(num_shards * partitions_per_shard):
        tolerance_bytes = (
            total_bytes
            / num_shards
            * (
                PIECE_TOLERANCE / partitions_per_shard
                if i % partitions_per_shard
                else tolerance
            )
        )
        targets.append(
            SplitTarget(
                total_bytes * i / (num_shards * partitions_per_shard),
                tolerance_bytes,
                max(tolerance_bytes, max_row_bytes / 2),
            )
        )
    end = SplitPoint(1 << KEY_BITS, total_bytes, row_count)
    splitters = _find_splitters(keys_df, targets, end)

    # Partition boundaries have a looser tolerance, so clamp them to their shard's range.
    shard_boundaries = [*sorted(splitters[::partitions_per_shard]), end]
    inner_boundaries = [
        min(
            max(splitter, shard_boundaries[i // partitions_per_shard]),
            shard_boundaries[i // partitions_per_shard + 1],
        )
        for i, splitter in enumerate(splitters)
        if i % partitions_per_shard
    ]
    return sorted([*shard_boundaries[:-1], *inner_boundaries])


def _find_splitters(
    keys_df: DataFrame, targets: list[SplitTarget], end: SplitPoint
) -> list[SplitPoint]:
    """Narrow an interval around each target until an endpoint is within tolerance or the interval has a single key.

    All unresolved intervals span ``2 ** width_bits`` keys. The number of counts collected per pass depends
    only on the number of targets.
    """
    splitters, width_bits = {}, KEY_BITS
    intervals = dict.fromkeys(targets, (SplitPoint(0, 0, 0), end))
    while intervals:
        lower_bounds = sorted({low for low, _ in intervals.values()})
        step_bits = min(
            width_bits, max(2, (PROBES_PER_PASS // len(lower_bounds)).bit_length() - 1)
        )
        probes = _compute_cumulative_histogram(
            keys_df, lower_bounds, width_bits, step_bits
        )
        next_intervals = {}
        for target, (low, high) in intervals.items():
            # Bisecting makes the result independent of the number of probes in this pass.
            while not (
                splitter := _choose_splitter(target, low, high)
            ) and high.key - low.key > 1 << (width_bits - step_bits):
                middle = probes[(low.key + high.key) // 2]
                low, high = (
                    (middle, high) if middle.size <= target.size else (low, middle)
                )
            if splitter:
                splitters[target] = splitter
            else:
                next_intervals[target] = low, high
        intervals, width_bits = next_intervals, width_bits - step_bits
    return [splitters[target] for target in targets]


def _choose_splitter(
    target: SplitTarget, low: SplitPoint, high: SplitPoint
) -> SplitPoint | None:
    nearest = low if target.size - low.size <= high.size - target.size else high
    tolerance_bytes = (
        target.group_tolerance
        if high.key - low.key == 1 << ID_BITS
        else target.tolerance
    )
    cannot_split = high.rows - low.rows <= 1 or high.key - low.key == 1
    return (
        nearest
        if cannot_split or abs(nearest.size - target.size) <= tolerance_bytes
        else None
    )


def _compute_cumulative_histogram(
    keys_df: DataFrame, lower_bounds: list[SplitPoint], width_bits: int, step_bits: int
) -> dict[int, SplitPoint]:
    """Split each interval into ``2 ** step_bits`` buckets and return the cumulative counts at each bucket's start key."""
    prefixes = ", ".join(f"{low.key >> width_bits}L" for low in lower_bounds)
    buckets = keys_df.filter(f"shiftright(key, {width_bits}) IN ({prefixes})").groupBy(
        shiftright("key", width_bits - step_bits)
    )
    histogram = {
        bucket: (size, row_count)
        for bucket, size, row_count in buckets.agg(F.sum("size"), count("*")).collect()
    }
    probes = {}
    for probe in lower_bounds:
        for _ in range(1 << step_bits):
            probes[probe.key] = probe
            size, row_count = histogram.get(
                probe.key >> (width_bits - step_bits), (0, 0)
            )
            probe = SplitPoint(
                probe.key + (1 << (width_bits - step_bits)),
                probe.size + size,
                probe.rows + row_count,
            )
    return probes
