"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source, and a source's sampling rate is its target divided by its size. Each document is
emitted ``floor(rate)`` times, and once more if a hash of its id falls below the fractional part of the rate.
Sources are never collected to the driver, so high-cardinality sources such as web hosts are supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from claimgauge.llm.expressions import long_array, unique_column_name
from claimgauge.operators.joins import join_null_safe
from claimgauge.sources.scratch import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
ROW_BITS = 33


def compute_source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Return the total ``source_size`` per ``source``, including null. Null and negative sizes count as 0."""
    total_size = F.sum(greatest(size.cast("long"), lit(0))).alias("source_size")
    return materialize(
        docs.groupBy(col(source_col).cast("string").alias("source")).agg(total_size)
    )


def with_named_weights(
    sources: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column by looking up each source in ``weights``, falling back to ``default``."""
    weight_rows = [(source, float(weight)) for source, weight in weights.items()]
    weights_df = sources.sparkSession.createDataFrame(
        weight_rows, "source string, weight double"
    )
    return join_null_safe(sources, weights_df, ["source"], "left").fillna(
        {"weight": default}
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin to the sources, in code point order, nulls last."""
    numbered = sources.orderBy(asc_nulls_last("source")).withColumn(
        "number", monotonically_increasing_id()
    )
    numbered = materialize(numbered)
    partition_id = shiftright("number", ROW_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    row_index = long_array(list(partition_offsets))[partition_id] + col("number") % (
        1 << ROW_BITS
    )
    weight = lit([float(weight) for weight in weights])[
        (row_index % len(weights)).cast("int")
    ]
    return numbered.withColumn("weight", weight).drop("number")


def compute_sampling_rates(
    sources: DataFrame, fraction: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Return the ``source_size``, ``target`` size and sampling ``rate`` of each weighted source.

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at ``max_rate`` times
    its source's size, and the excess is redistributed until no target exceeds its cap. Any remainder is left unused.
    Sources that are empty or lack a positive weight get 0.
    """
    weight = greatest("weight", lit(0.0))
    cap = max_rate * col("source_size")
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= size_per_weight * weight)
        total_size, capped_count, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            # Sum as decimals so that row order cannot change the last digit of a rate.
            F.sum(when(~is_capped, weight.cast("decimal(38,15)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (fraction * total_size - max_rate * capped_size) / float(uncapped_weight),
        )
        prev_capped_count = capped_count
    target = least(cap, size_per_weight * weight)
    rate = when(
        col("source_size") > 0, least(target / col("source_size"), lit(max_rate))
    ).otherwise(0.0)
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(
    docs: DataFrame, rates: DataFrame, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add the source's ``source_size`` and ``target``, and the number of ``copies`` of each row in the mix.

    The random draw depends only on ``doc_id`` and the seed, so it is deterministic across reruns and task retries.
    Duplicate ids share a draw, as do null ids. Sources without a rate get 0 copies. No rows are dropped.
    """
    joined, plan_col = _join_sampling_rates(docs, rates, source_col)
    size_columns = {name: col(plan_col)[name] for name in ("source_size", "target")}
    return joined.withColumns(
        {**size_columns, "copies": _sample_copy_count(col(plan_col)["rate"], seed)}
    ).drop(plan_col)


def mix(
    docs: DataFrame, rates: DataFrame, source_col: str = "source", seed: int = 0
) -> DataFrame:
    """Emit each row, unchanged, the number of times computed by :func:`with_copy_counts`."""
    joined, plan_col = _join_sampling_rates(docs, rates, source_col)
    return joined.withColumn(
        plan_col,
        explode(array_repeat(lit(0), _sample_copy_count(col(plan_col)["rate"], seed))),
    ).drop(plan_col)


def _join_sampling_rates(
    docs: DataFrame, rates: DataFrame, source_col: str
) -> tuple[DataFrame, str]:
    """Left-join the rates as a struct column, and return the result with that column's name.

    Spark broadcasts the rates if their materialized size allows it, and otherwise splits skewed join partitions.
    """
    join_key = unique_column_name(docs, "source")
    plan_col = unique_column_name(docs, "plan")
    rate_lookup = rates.select(
        col("source").alias(join_key),
        struct("source_size", "target", "rate").alias(plan_col),
    )
    return (
        docs.join(
            rate_lookup,
            col(source_col).cast("string").eqNullSafe(col(join_key)),
            "left",
        ).drop(join_key),
        plan_col,
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_draw = shiftrightunsigned(
        xxhash64(lit("mix"), lit(seed), "doc_id"), 11
    ) / float(1 << 53)
    return coalesce(
        floor(rate).cast("int") + (uniform_draw < rate - floor(rate)).cast("int"),
        lit(0),
    )
