"""Repartitioning ahead of operations that fan out rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Aggregating this many narrow rows takes about 150 MB of memory per task.
COPIES_PER_TASK = 1_000_000
MAX_TASKS = 100_000


def spread(df: DataFrame, keys: Sequence[str], fanout: int) -> DataFrame:
    """Repartition by ``keys``, sizing partitions for about ``fanout`` output rows per input row.

    Adaptive query execution sizes partitions by shuffle bytes and cannot anticipate fan-out. The partition count
    is therefore set explicitly, in proportion to the largest input table. It does not affect results.
    """
    return df.repartition(task_count(df, fanout), *keys)


def task_count(df: DataFrame, fanout: int) -> int:
    """Return the number of partitions that :func:`spread` uses."""
    spark = df.sparkSession
    estimated_rows = _estimate_max_input_rows(df)
    if estimated_rows is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        math.ceil(estimated_rows * fanout / COPIES_PER_TASK), MAX_TASKS
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _estimate_max_input_rows(df: DataFrame) -> int | None:
    """Estimate the largest input table's row count at one stored byte per value; return None if any size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = [leaves.apply(index) for index in range(leaves.size())]
    table_stats = [
        (int(str(table.stats().sizeInBytes())), table.output().size())
        for table in tables
    ]
    if (
        max(size_bytes for size_bytes, _ in table_stats)
        >= df.sparkSession._jconf.defaultSizeInBytes()
    ):
        return None
    return max(
        size_bytes // max(num_columns, 1) for size_bytes, num_columns in table_stats
    )
