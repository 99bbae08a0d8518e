"""Lookups derived from tables without a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def select_unambiguous_values(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the keys that have exactly one distinct non-null value in ``value_col``, along with that value.

    Comparing the minimum and maximum takes one shuffle, whereas a distinct count takes two.
    """
    min_max = df.groupBy(key).agg(
        F.min(value_col).alias(value_col), F.max(value_col).alias("_greatest")
    )
    return min_max.filter(col(value_col) == col("_greatest")).drop("_greatest")
