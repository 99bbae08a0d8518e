"""Bitmap encoding of id sets, with one ``bigint`` mask per block of 64 consecutive ids.

Grouping by block and OR-ing the masks gives an exact set using a regular hash aggregation with a map-side
combine. Unlike a collected list, a large set is spread over many small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftright,
)


def bitmap_block(column: str) -> Column:
    return shiftright(column, 6).alias("block")


def bitmap_mask_agg(column: str) -> Column:
    """Aggregate a group's ids into a bit mask. All ids must be in the same block."""
    return expr(f"bit_or(shiftleft(1L, int(`{column}` & 63))) AS mask")


def explode_bitmap_ids(bitmaps_df: DataFrame, column: str) -> DataFrame:
    """Explode each row's ``block`` and ``mask`` into one row per encoded id."""
    return (
        bitmaps_df.withColumn("_bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("mask", "_bit") == 1)
        .withColumn(column, shiftleft("block", 6) + col("_bit"))
        .drop("block", "mask", "_bit")
    )
