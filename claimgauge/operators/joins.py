"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, pmod, xxhash64

from claimgauge.functions.bitsets import bitmap_block, bitmap_mask_agg

# Maximum on-disk lookup size per partition for a shuffle hash join. It can be up to 40 times larger in memory.
HASHED_BYTES = 8 << 20
# The Bloom filter has at most half a million masks. Its false positive rate is about 3% per million keys.
BLOOM_FILTER_BITS = 1 << 25


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup so that skewed keys can be split. Null keys never match.

    Adaptive query execution does not split a skewed join that shares its partitioning with an upstream or
    downstream aggregation on the same key. A null-safe join always gets its own shuffles, so a hot key's rows
    are distributed across tasks whenever the lookup turns out to be too large to broadcast.
    """
    return join_null_safe(rows, lookup.dropna(subset=list(keys)), keys, how)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter of ``keys_df`` to ``rows`` without shuffling them. Some false positives remain.

    Use this before a join that would shuffle many rows only to drop them. Key types must be the same on both sides,
    and null keys match each other. The keys are hashed into a broadcast bitmap with a fixed number of bits.
    """
    key_hash = pmod(xxhash64(*keys), BLOOM_FILTER_BITS).alias("_hash")
    bloom = (
        keys_df.select(key_hash)
        .groupBy(bitmap_block("_hash"))
        .agg(bitmap_mask_agg("_hash"))
        .toDF("_block", "_mask")
    )
    is_bit_set = (bitmap_block("_hash") == col("_block")) & expr(
        "bit_get(_mask, int(_hash & 63)) = 1"
    )
    # With an inner join here, Spark would push a later semi-join below it.
    return (
        rows.select("*", key_hash)
        .join(broadcast(bloom), is_bit_set, "left_semi")
        .drop("_hash")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame's estimated size is within the session's auto-broadcast threshold."""
    return _estimated_size(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def broadcast_if_small(lookup: DataFrame, size_proxy: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``size_proxy`` is small enough. The lookup must have at most a few rows per proxy row.

    Spark estimates a join's size as the product of its inputs. For a lookup built by joining small reference
    tables, it would start shuffling all claims before discovering that it could have broadcast the lookup.
    """
    return broadcast(lookup) if fits_broadcast(size_proxy) else lookup


def shuffle_hash_if_small(
    lookup: DataFrame, size_proxy: DataFrame, rows: DataFrame
) -> DataFrame:
    """Hint a shuffle hash join for a lookup that is too large to broadcast, to avoid sorting ``rows``.

    The lookup must have at most one row per ``size_proxy`` row. A hash table cannot spill, so the join strategy is
    left to Spark unless ``size_proxy`` is much smaller than ``rows`` and there are enough shuffle partitions for it.
    """
    size = _estimated_size(size_proxy)
    partitions = int(size_proxy.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if fits_broadcast(size_proxy) or size > min(
        partitions * HASHED_BYTES, _estimated_size(rows) // 3
    ):
        return lookup
    return lookup.hint("shuffle_hash")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _estimated_size(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
