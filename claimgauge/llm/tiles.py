"""Split the pairwise comparison of an oversized group into a grid of tiles that each fit in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

TILE_KEYS = ("tile_row", "tile_column")


def hash_partition_id(id_col: str, num_partitions: Column) -> Column:
    """Return a row's zero-based hash partition. It depends only on the id, so it is deterministic across task retries."""
    return pmod(xxhash64(id_col), num_partitions.cast("long"))


def in_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    id_col: str,
    num_left_partitions: Column,
    num_right_partitions: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_KEYS`` to both sides, replicating rows so each left-right pair in a group shares exactly one tile."""

    def explode_partition_ids(num_partitions: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), num_partitions.cast("long") - 1))

    row_key, column_key = TILE_KEYS
    return (
        left_df.withColumn(
            row_key, hash_partition_id(id_col, num_left_partitions)
        ).withColumn(column_key, explode_partition_ids(num_right_partitions)),
        right_df.withColumn(
            row_key, explode_partition_ids(num_left_partitions)
        ).withColumn(column_key, hash_partition_id(id_col, num_right_partitions)),
    )
