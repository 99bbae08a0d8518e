"""Exact quantiles and other order statistics for groups of any size.

Sorting a group, or collecting its values for ``percentile``, puts the whole group in one task. Instead,
amounts are first counted in narrow log-scale buckets (bands). Each group's histogram identifies the band
containing each target rank, and only the distinct amounts in those bands are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    signum,
    size,
    when,
)

from claimgauge.functions.measures import as_column, cast_money, total
from claimgauge.operators.joins import join_null_safe

# Each band has a relative width of about 0.5%, and there are fewer than 25,000 bands in total.
BANDS_PER_DOUBLING = 128


def percentile_position(percent: Column | int, count: Column | str) -> Column:
    """Return the 1-based nearest rank of a percentile: ``ceil(count * percent / 100)``."""
    return call_function("div", as_column(count) * percent + 99, lit(100))


def order_statistics(
    df: DataFrame, by: Sequence[str], amount_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each group, without interpolation.

    Returns one row per group and ``percent``, with its ``rank``, ``value`` and cumulative sum up to and including
    that rank (``sum_through``), plus ``group_rows`` and ``group_sum``. Amounts must not be null.
    """
    value, frequency = col("value"), col("copies")
    band = floor(
        signum(value) * log2(1 + F.abs(value.cast("double"))) * BANDS_PER_DOUBLING
    )
    value_counts = (
        df.groupBy(*by, col(amount_col).alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumns({"band": band, "worth": cast_money(value * frequency)})
    )

    band_window = (
        Window.partitionBy(*by, "band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = join_null_safe(
        value_counts, _find_target_bands(value_counts, by, percents), [*by, "band"]
    ).withColumns(
        {
            "last_rank": col("rows_before") + F.sum(frequency).over(band_window),
            "last_sum": cast_money(
                col("sum_before") + F.sum("worth").over(band_window)
            ),
        }
    )
    rank_offset = col("last_rank") - col("rank")
    return (
        ranked.withColumn("percent", explode("percents"))
        .withColumn("rank", percentile_position(col("percent"), "group_rows"))
        .filter((rank_offset >= 0) & (rank_offset < frequency))
        .withColumn(
            "sum_through", cast_money(col("last_sum") - cast_money(value * rank_offset))
        )
        .select(
            *by, "percent", "rank", "value", "sum_through", "group_rows", "group_sum"
        )
    )


def value_at_percentile(percent: int, column: Column | str = "value") -> Column:
    """Return an aggregate expression that selects ``column`` at one percentile of a group's order statistics."""
    return F.max(when(col("percent") == percent, as_column(column)))


def _find_target_bands(
    value_counts: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the bands containing a target rank, with their ``percents`` and the totals of all lower bands."""
    group_window = Window.partitionBy(*by).orderBy("band")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    frequency = col("copies")

    def is_in_band(percent: Column) -> Column:
        return (
            percentile_position(percent, "group_rows") - col("rows_before")
        ).between(1, frequency)

    return (
        value_counts.groupBy(*by, "band")
        .agg(F.sum(frequency).alias("copies"), total("worth").alias("worth"))
        .withColumns(
            {
                "group_rows": F.sum(frequency).over(full_window),
                "group_sum": cast_money(F.sum("worth").over(full_window)),
                "rows_before": F.sum(frequency).over(running_window) - frequency,
                "sum_before": cast_money(
                    F.sum("worth").over(running_window) - col("worth")
                ),
            }
        )
        .withColumn(
            "percents",
            F.filter(expr(f"array({', '.join(map(str, percents))})"), is_in_band),
        )
        .filter(size("percents") > 0)
        .drop("copies", "worth")
    )
