"""Pair each document with the next one in id order, such as consecutive versions or pages of a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lead,
    lit,
    pmod,
    posexplode,
    when,
)

from claimgauge.llm.expressions import (
    long_array,
    range_index,
    get_shuffle_partitions,
    text_or_empty,
)
from claimgauge.llm.fingerprints import with_fingerprints

# Sentinel that makes documents with a null id sort first.
MIN_ID = -(1 << 63)


def with_next_document(docs_df: DataFrame) -> DataFrame:
    """Return each document with its ``tree``, ``next_text`` and ``next_tree``, shuffling the texts only once.

    Documents are range-partitioned, with each range starting at an existing id. The first document of each range is
    replicated to the end of the previous range, wrapping around, so the last document is paired with the first and a
    single document with itself. Null texts are treated as empty, and rows with the same id are ordered by text.
    """
    key = coalesce(col("doc_id").cast("long"), lit(MIN_ID))
    docs_df = docs_df.select(
        "doc_id", key.alias("key"), text_or_empty("text").alias("text")
    )
    range_starts = _compute_range_boundaries(
        docs_df.select("key"), get_shuffle_partitions(docs_df)
    )
    docs_df = docs_df.withColumn("range", range_index(col("key"), range_starts) - 1)
    previous_range = pmod(col("range") - 1, lit(len(range_starts)))
    target_ranges = when(
        col("key") == long_array(range_starts)[col("range")],
        array("range", previous_range),
    )
    target_ranges = posexplode(target_ranges.otherwise(array("range"))).alias(
        "lent", "range"
    )
    replicated_df = docs_df.select("doc_id", "key", "text", target_ranges)
    window = Window.partitionBy("range").orderBy("lent", "key", "text")
    lead_cols = {f"next_{name}": lead(name).over(window) for name in ("text", "tree")}
    replicated_df = replicated_df.repartitionById(len(range_starts), col("range"))
    return (
        with_fingerprints(replicated_df).withColumns(lead_cols).filter(col("lent") == 0)
    )


def _compute_range_boundaries(keys_df: DataFrame, num_ranges: int) -> list[int]:
    """Return the first id of each range. Quantiles lose precision as doubles, so a second pass finds the exact ids."""
    quantiles = keys_df.approxQuantile(
        "key", [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
    )
    approx_boundaries = sorted(
        {min(int(quantile), -MIN_ID - 1) for quantile in quantiles}
    )
    range_starts = (
        keys_df.groupBy(range_index(col("key"), approx_boundaries).alias("range"))
        .agg(F.min("key").alias("start"))
        .collect()
    )
    return sorted(row.start for row in range_starts) or [MIN_ID]
