"""Prune candidate edges between a cluster's components using shingle counts, without pairwise comparisons.

Pages generated from the same template are all similar, but each has too much unique text to be a near duplicate.
A shingle unique to one component (``part``) cannot contribute to an overlap with another. This gives an upper
bound on each document's overlap, and therefore its ``reach``: the size of the largest shingle set it could match.
Two documents can match only if each one's size is within the other's reach. Pruning causes no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size, when

from claimgauge.llm.batches import apply_in_batches
from claimgauge.llm.shingles import hash_shingles
from claimgauge.operators.joins import join_lookup, union_by_name
from claimgauge.operators.lookups import select_unambiguous_values
from claimgauge.sources.scratch import materialize


def with_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its set of hashed ``shingles`` and the set's ``size``, and materialize the result."""

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_shingles(text, shingle_words).view(np.int64)
                for text in texts.to_pylist()
            ],
            pa.list_(pa.int64()),
        )

    shingle_sets = docs.withColumn(
        "shingles", apply_in_batches(shingle_batch, col("text"), "array<long>")
    )
    return materialize(
        shingle_sets.withColumn("size", size("shingles").cast("long")).drop("text")
    )


def filter_by_overlap_bound(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep the rows from :func:`with_shingle_sets` that could match a row in another component of their ``cluster``.

    Each row belongs to a connected component (``part``) of ``part_rows`` rows. All but one component per cluster
    are marked ``is_outside``. A match requires ``overlap * (100 + threshold_pct) >= threshold_pct * (size_a + size_b)``.
    """
    max_match_size = F.expr(
        f"least(size, shared) * {100 + threshold_pct} DIV {threshold_pct} - size"
    )
    doc_bounds = join_lookup(
        shingle_sets.drop("shingles"),
        _count_shared_shingles(shingle_sets),
        ["part"],
        "inner",
    ).withColumn("reach", max_match_size)
    outside_bound = when(col("is_outside"), col("reach")).alias("of_outside")
    match_bounds = doc_bounds.select(
        "cluster",
        col("size").alias("reach"),
        col("reach").alias("of_any"),
        outside_bound,
    )
    max_exprs = {name: F.max(name) for name in ("of_any", "of_outside")}
    # Each cluster has one row per size here, so its longest text bounds the size of the window partition.
    by_size = union_by_name(
        [match_bounds, doc_bounds.select("cluster", "reach")]
    ).groupBy("cluster", "reach")
    by_size = by_size.agg(*(expr.alias(name) for name, expr in max_exprs.items()))
    size_window = Window.partitionBy("cluster").orderBy("reach")
    running_max = materialize(
        by_size.withColumns(
            {name: expr.over(size_window) for name, expr in max_exprs.items()}
        )
    )
    size_limit = when(col("is_outside"), col("of_any")).otherwise(col("of_outside"))
    candidates = join_lookup(
        doc_bounds, running_max, ["cluster", "reach"], "inner"
    ).filter(col("size") <= size_limit)
    return materialize(
        shingle_sets.join(candidates.select("doc_id"), "doc_id", "left_semi")
    )


def _count_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count each component's ``shared`` shingles: its distinct shingles minus those found in no other component.

    Subtracting lets template shingles be aggregated map-side instead of being shuffled once per page.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.select("part", explode("shingles").alias("shingle"))

    is_singleton = col("part_rows") == 1
    partial_counts = [
        shingle_sets.filter(is_singleton).select("part", "size"),
        explode_shingles(shingle_sets.filter(~is_singleton))
        .distinct()
        .select("part", lit(1).alias("size")),
        select_unambiguous_values(
            explode_shingles(shingle_sets), "shingle", "part"
        ).select("part", lit(-1).alias("size")),
    ]
    return materialize(
        union_by_name(partial_counts).groupBy("part").agg(F.sum("size").alias("shared"))
    )
