"""Compare the documents of a large cluster by delta-encoding them against the cluster's majority shingles.

Two sets match if and only if their symmetric difference is small enough relative to their sizes. That difference is
unchanged when both are replaced by their deltas from the cluster's *common* set. A shingle unique to one document adds
one to its distance from every other document, so it only needs to be counted. A near-duplicate thus reduces to a few
integers, and a task can hold far more of these variants than full texts. The result equals a comparison of full sets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    size,
)

from claimgauge.llm.batches import lengths_to_offsets
from claimgauge.llm.shingles import find_component_roots
from claimgauge.operators.joins import join_lookup
from claimgauge.sources.scratch import materialize


def encode_as_variants(shingles_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Replace each document's ``shingles`` with its ``differences`` from the cluster's common set, and add ``need``.

    Two documents match if their number of shared differences times ``2 * (100 + threshold_pct)`` is at least the sum
    of their ``need`` values. A common set is at most twice the mean set size of its ``cluster``.
    """
    grouped_shingles = shingles_df.select(
        "cluster", "doc_id", explode("shingles").alias("shingle")
    ).groupBy("cluster", "shingle")
    doc_freqs_df = materialize(
        grouped_shingles.agg(
            count("*").alias("holders"), F.min("doc_id").alias("doc_id")
        )
    )
    unique_df = (
        doc_freqs_df.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(collect_list("shingle").alias("private"))
    )
    shared_df = join_lookup(
        doc_freqs_df.filter(col("holders") > 1),
        shingles_df.groupBy("cluster").count(),
        ["cluster"],
        "inner",
    )
    common_by_cluster = shared_df.filter(2 * col("holders") > col("count")).groupBy(
        "cluster"
    )
    variants_df = join_lookup(shingles_df, unique_df, ["doc_id"])
    variants_df = join_lookup(
        variants_df,
        materialize(common_by_cluster.agg(collect_list("shingle").alias("common"))),
        ["cluster"],
    )

    shared_shingles = array_except("shingles", coalesce("private", array()))
    common_shingles = coalesce("common", array())
    differences = concat(
        array_except("own", common_shingles), array_except(common_shingles, "own")
    )
    variants_df = variants_df.withColumn("own", shared_shingles).withColumn(
        "differences", differences
    )
    distance = col("size") - size("own") + size("differences")
    overlap_threshold = (100 + threshold_pct) * distance - (100 - threshold_pct) * col(
        "size"
    )
    return materialize(
        variants_df.withColumn("need", overlap_threshold).drop(
            "shingles", "own", "private", "common"
        )
    )


def link_variants(
    variants_df: DataFrame, block_keys: Sequence[str], threshold_pct: int
) -> DataFrame:
    """Map each non-root ``doc_id`` to the ``root`` of its connected component within each block.

    Overlaps are counted with an inverted index.
    """

    def find_block_components(table: pa.Table) -> pa.Table:
        differences = table["differences"].combine_chunks()
        overlap_thresholds = table["need"].to_numpy()
        sizes = differences.value_lengths().to_numpy()
        _, shingle_ids, doc_freqs = np.unique(
            differences.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        postings = np.split(
            np.repeat(np.arange(len(table)), sizes)[np.argsort(shingle_ids)],
            np.cumsum(doc_freqs),
        )
        offsets = lengths_to_offsets(sizes)

        def is_adjacent(node: int, candidates: np.ndarray) -> np.ndarray:
            matched_postings = [
                postings[shingle_id]
                for shingle_id in (*shingle_ids[offsets[node] : offsets[node + 1]], -1)
            ]
            overlaps = np.bincount(
                np.concatenate(matched_postings), minlength=len(table)
            )[candidates]
            return (
                2 * (100 + threshold_pct) * overlaps
                >= overlap_thresholds[node] + overlap_thresholds[candidates]
            )

        return pa.table(
            {
                "doc_id": table["doc_id"],
                "root": table["doc_id"].take(
                    find_component_roots(len(table), is_adjacent)
                ),
            }
        )

    blocks = variants_df.select(
        "cluster", *block_keys, "doc_id", "differences", "need"
    ).groupBy("cluster", *block_keys)
    return materialize(
        blocks.applyInArrow(find_block_components, "doc_id long, root long").filter(
            col("doc_id") != col("root")
        )
    )
