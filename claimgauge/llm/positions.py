"""Row numbering for groups too large for a single task, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from claimgauge.operators.joins import join_null_safe
from claimgauge.sources.scratch import materialize


def split_by_group_size(
    df: DataFrame, group_col: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``max_rows``, and the rows in larger groups (``None`` if there are none)."""
    large_groups = materialize(
        df.groupBy(group_col).count().filter(col("count") > max_rows).select(group_col)
    )
    if large_groups.isEmpty():
        return df, None
    return join_null_safe(df, large_groups, [group_col], "left_anti"), join_null_safe(
        df, large_groups, [group_col], "left_semi"
    )


def with_positions(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group (nulls first) and the group size, ``group_rows``.

    A window would sort an entire group in one task. Instead, rows are range-partitioned and numbered within each
    partition, and the window sees only one count per group and partition. Tied rows are also spread across
    partitions. Both sets of row ids are materialized before use so that task retries cannot change them.
    """
    sort_keys = [group_col, *order_cols, "_row"]
    keyed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
    id_exprs = {"_row": monotonically_increasing_id(), "_range": spark_partition_id()}
    numbered_df = materialize(
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(id_exprs)
    )

    partition_stats = numbered_df.groupBy(group_col, "_range").agg(
        F.min("_row").alias("first"), count("*").alias("rows")
    )
    group_window = Window.partitionBy(group_col)
    offset = (
        F.sum("rows").over(group_window.orderBy("_range")) - col("rows") - col("first")
    )
    offsets = partition_stats.select(
        group_col,
        "_range",
        offset.alias("_offset"),
        F.sum("rows").over(group_window).alias("group_rows"),
    )
    joined_df = join_null_safe(numbered_df, materialize(offsets), [group_col, "_range"])
    return joined_df.withColumn("position", col("_row") + col("_offset")).drop(
        "_row", "_range", "_offset"
    )
