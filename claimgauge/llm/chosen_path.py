"""Chosen Path candidate search, based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join".

All documents start at the root of a tree. Each node samples a few MinHash signature positions and has one child
for each token found at them. With ``1 / threshold`` positions on average, similar documents are likely to share
a node at every depth, while dissimilar ones separate quickly. Small nodes are compared exhaustively and large
ones are split further. Independent trees raise the probability of finding a pair to the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from claimgauge.llm.batches import blocks, lengths_to_offsets, splitmix64_hash
from claimgauge.llm.shingles import (
    SIGNATURE_LENGTH,
    find_component_roots,
    unpack_minhash_signatures,
)
from claimgauge.operators.joins import join_lookup, union_by_name
from claimgauge.sources.scratch import materialize

NODE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ChosenPathConfig:
    """Tree parameters for Chosen Path search.

    ``recall`` is the probability that a pair exactly at the threshold shares a node at maximum depth in at least one
    tree; it is higher for pairs that are more similar or reach a leaf sooner. Node sizes are counted every
    ``levels_per_step`` levels, for at most ``steps`` steps. Nodes with at most ``leaf_size`` members become leaves.
    """

    recall: float = 0.999
    leaf_size: int = 512
    levels_per_step: int = 4
    steps: int = 3

    def trees(self, threshold: float) -> int:
        """Return the number of trees needed for the target recall, given a pair's per-tree survival probability."""
        min_samples, extra_sample_prob = divmod(1 / threshold, 1)
        survival_prob = 1.0
        for _ in range(self.levels_per_step * self.steps):
            miss_prob = 1 - threshold * survival_prob
            survival_prob = 1 - miss_prob**min_samples * (
                1 - extra_sample_prob + extra_sample_prob * miss_prob
            )
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log(1 - self.recall) / math.log(1 - survival_prob))
        )

    def least_agreement(self, threshold: float) -> int:
        """Return the minimum matching tokens for a candidate pair, chosen to lose far less recall than the trees do."""
        n = SIGNATURE_LENGTH
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(
            cumulative_prob <= (1 - self.recall) / 100
            for cumulative_prob in accumulate(binomial_pmf)
        )


def find_candidate_edges(
    signatures: DataFrame, threshold: float, config: ChosenPathConfig
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect potentially similar documents, directly or transitively.

    ``signatures`` has ``doc_id`` and ``signature`` columns. Each tree node emits fewer edges than it has members.
    A node still oversized at maximum depth is treated as a cluster of near-duplicates, with all members connected.
    """
    root_paths = transform(
        sequence(lit(1), lit(config.trees(threshold))),
        lambda tree_id: xxhash64(tree_id),
    )
    frontier = signatures.withColumn("paths", root_paths)
    leaves = []
    for steps_left in reversed(range(config.steps)):
        members = _expand_paths(frontier, threshold, config.levels_per_step)
        node_sizes = members.groupBy("path").count().filter(col("count") > 1)
        shared_nodes = materialize(
            node_sizes.select(
                "path", (col("count") <= config.leaf_size).alias("is_small")
            )
        )
        candidates = materialize(members.join(shared_nodes.hint("merge"), "path"))
        leaves.append(candidates.filter("is_small"))
        oversized_nodes = candidates.filter(~col("is_small"))
        if not steps_left or oversized_nodes.isEmpty():
            break
        pending_paths = oversized_nodes.groupBy("doc_id").agg(
            collect_set("path").alias("paths")
        )
        frontier = materialize(signatures.join(pending_paths.hint("merge"), "doc_id"))
    oversized_node_edges = join_lookup(
        oversized_nodes,
        oversized_nodes.groupBy("path").agg(F.min("doc_id").alias("root")),
        ["path"],
        "inner",
    )
    leaf_edges = _compare_leaves(
        union_by_name(leaves), signatures, config.least_agreement(threshold)
    )
    return leaf_edges.union(oversized_node_edges.select("doc_id", "root"))


def _expand_paths(docs: DataFrame, threshold: float, levels: int) -> DataFrame:
    """Extend each document's ``paths`` by ``levels`` tree levels, returning one row per document and ``path``."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[block]
            for batch in batches
            for block in blocks(batch["paths"], NODE_BATCH_SIZE)
        ):
            tokens = unpack_minhash_signatures(chunk["signature"].to_pylist())
            nodes = chunk["paths"].flatten().to_numpy().view(np.uint64)
            doc_indices = np.repeat(
                np.arange(len(chunk)), chunk["paths"].value_lengths().to_numpy()
            )
            for _ in range(levels):
                nodes, doc_indices = _compute_child_nodes(
                    nodes, doc_indices, tokens, threshold
                )
            yield pa.record_batch(
                {
                    "path": nodes.view(np.int64),
                    "doc_id": chunk["doc_id"].take(doc_indices),
                }
            )

    return docs.select("doc_id", "signature", "paths").mapInArrow(
        expand_batches, "path long, doc_id long"
    )


def _compute_child_nodes(
    nodes: np.ndarray, doc_indices: np.ndarray, tokens: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Expand nodes by one level. A node's hash sets the sample count and positions, so all its members use the same."""
    sample_counts = (1 / threshold + (nodes >> 11) / 2.0**53).astype(np.int64)
    sample_indices = np.arange(sample_counts.sum()) - np.repeat(
        lengths_to_offsets(sample_counts)[:-1], sample_counts
    )
    sample_keys = np.repeat(nodes, sample_counts) + sample_indices.astype(np.uint64)
    doc_indices = np.repeat(doc_indices, sample_counts)
    return (
        splitmix64_hash(
            splitmix64_hash(sample_keys)
            + tokens[doc_indices, sample_keys % SIGNATURE_LENGTH]
        ),
        doc_indices,
    )


def _compare_leaves(
    leaves: DataFrame, signatures: DataFrame, min_matches: int
) -> DataFrame:
    """Compare all signatures within each leaf. Leaves with identical members are deduplicated first."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[block]
            for batch in batches
            for block in blocks(batch["members"], NODE_BATCH_SIZE)
        ):
            doc_ids, low_bytes = chunk["members"].flatten().flatten()
            tokens = np.frombuffer(b"".join(low_bytes.to_pylist()), np.uint8).reshape(
                -1, SIGNATURE_LENGTH
            )
            roots = np.arange(len(doc_ids))
            for start, stop in pairwise(
                lengths_to_offsets(chunk["members"].value_lengths().to_numpy())
            ):
                roots[start:stop] = start + _cluster_signatures(
                    tokens[start:stop], min_matches
                )
            yield pa.record_batch(
                {"node": doc_ids, "root": doc_ids.take(roots)}
            ).filter(roots != np.arange(len(roots)))

    memberships = leaves.groupBy("path").agg(
        sort_array(collect_set("doc_id")).alias("ids")
    )
    distinct_leaves = memberships.groupBy("ids").agg(F.min("path").alias("path"))
    members = distinct_leaves.select("path", explode("ids").alias("doc_id"))
    truncated_signatures = signatures.select(
        "doc_id", substring("signature", 1, SIGNATURE_LENGTH).alias("low_bytes")
    )
    nodes = members.join(truncated_signatures, "doc_id").groupBy("path")
    nodes = nodes.agg(
        sort_array(collect_list(struct("doc_id", "low_bytes"))).alias("members")
    )
    return nodes.select("members").mapInArrow(compare_batches, "node long, root long")


def _cluster_signatures(tokens: np.ndarray, min_matches: int) -> np.ndarray:
    return find_component_roots(
        len(tokens),
        lambda index, candidates: (tokens[candidates] == tokens[index]).sum(axis=1)
        >= min_matches,
    )
