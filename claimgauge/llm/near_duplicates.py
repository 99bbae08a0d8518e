"""Group near-duplicate documents using a chosen-path similarity join on word shingles.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further cost.
2. Use the ``chosen_path`` trees to connect documents with matching signatures into candidate *clusters*.
3. Fetch the text of the candidates only, and verify the edges within each cluster on the full shingle sets.
4. Take the connected components of the verified edges as the groups.

No step enumerates all pairs in a group: each emits at most one edge per document and block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    row_number,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from claimgauge.llm.batches import apply_in_batches
from claimgauge.llm.chosen_path import ChosenPathConfig, find_candidate_edges
from claimgauge.llm.expressions import unique_column_name, text_or_empty, expand_struct
from claimgauge.llm.id_filter import split_by_bloom_filter
from claimgauge.llm.overlap_bounds import with_shingle_sets, filter_by_overlap_bound
from claimgauge.llm.shingles import (
    find_component_roots,
    build_adjacency_matrix,
    hash_shingles,
    signature,
)
from claimgauge.llm.tiles import TILE_KEYS, in_tiles, hash_partition_id
from claimgauge.llm.variants import encode_as_variants, link_variants
from claimgauge.operators.components import connected_components
from claimgauge.operators.joins import join_lookup, union_by_name
from claimgauge.session import SHUFFLE_CLEANUP_CONF, configured
from claimgauge.sources.scratch import materialize, materialize_with_cleanup

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    Each task compares about ``block_documents`` texts, ``block_variants`` variants or ``block_shingles`` shingles
    against as many others. These limits do not affect results. They bound task memory, except for the longest text,
    which is never truncated.
    """

    shingle_words: int = 5
    percent: int = 80
    paths: ChosenPathConfig = ChosenPathConfig()
    block_documents: int = 512
    block_variants: int = 1 << 15
    block_shingles: int = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    The component id is the smallest id in the connected component, and only that document is kept. Only ``doc_id``
    and ``text`` are read. Texts that are null or have no words never match. Rows that share an id are treated as one
    document with the matches of all its texts. Rows with a null id never match and are always kept.
    """
    sketches = _compute_sketches(docs, config)
    roots = _find_duplicates(docs, sketches, config).withColumnRenamed("node", "doc_id")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, unchanged.

    Rows that share an id are deduplicated, keeping the one whose text sorts first.
    """
    sketches = _compute_sketches(docs, config)
    dropped_ids = _find_duplicates(docs, sketches, config).select(
        col("node").alias("doc_id")
    )
    possible_duplicates, non_duplicates = split_by_bloom_filter(
        docs, "doc_id", dropped_ids
    )
    retained = non_duplicates.unionByName(
        possible_duplicates.join(dropped_ids.hint("merge"), "doc_id", "left_anti")
    )
    repeated_ids = materialize(
        sketches.dropna(subset="doc_id")
        .groupBy("doc_id")
        .count()
        .filter(col("count") > 1)
    )
    if repeated_ids.isEmpty():
        return retained
    same_id = retained["doc_id"] == repeated_ids["doc_id"]
    rank_col = unique_column_name(docs, "place")
    text_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    )
    first_per_id = (
        retained.join(repeated_ids, same_id, "left_semi")
        .withColumn(rank_col, text_rank)
        .filter(col(rank_col) == 1)
    )
    return retained.join(repeated_ids, same_id, "left_anti").union(
        first_per_id.drop(rank_col)
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text")
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    shingle_size = config.shingle_words

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = (hash_shingles(text, shingle_size) for text in texts.to_pylist())
        return pa.array(
            [
                (len(shingles), xxh3_128_digest(shingles), signature(shingles))
                for shingles in shingle_sets
            ],
            SKETCH_TYPE,
        )

    sketches = apply_in_batches(
        sketch_batch, col("text"), "n_shingles long, digest binary, signature binary"
    )
    return materialize(expand_struct(_select_texts(docs), sketches).drop("text"))


def _find_duplicates(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each duplicate (``node``) to the smallest id in its group (``root``). Roots themselves get no row."""

    def compute_components() -> DataFrame:
        eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        min_aggs = [
            F.min(column).alias(column)
            for column in ("doc_id", "n_shingles", "signature")
        ]
        distinct = materialize(
            eligible.groupBy("digest").agg(*min_aggs, count("*").alias("rows"))
        )
        canonical_ids = distinct.filter(col("rows") > 1).select(
            "digest", col("doc_id").alias("root")
        )
        exact_duplicate_edges = eligible.join(canonical_ids, "digest").select(
            "doc_id", "root"
        )

        candidate_edges = find_candidate_edges(
            distinct.select("doc_id", "signature"), config.percent / 100, config.paths
        )
        endpoints = explode(array("node", "root")).alias("doc_id")
        clusters = (
            connected_components(candidate_edges)
            .select(col("root").alias("cluster"), endpoints)
            .distinct()
        )
        clusters = clusters.join(distinct.select("doc_id", "n_shingles"), "doc_id")
        verified_edges = _verify_candidate_edges(
            materialize(clusters), _select_texts(docs), config
        )
        return connected_components(
            verified_edges.union(exact_duplicate_edges).toDF("node", "root")
        )

    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_with_cleanup(docs.sparkSession, compute_components)


def _verify_candidate_edges(
    clusters: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``doc_id``, ``root``) with the same connected components as the true matches in each cluster."""
    block_counts = clusters.groupBy("cluster").agg(
        _count_required_blocks(config).alias("blocks")
    )
    # The members grow with the corpus, so use a sort-merge join rather than a broadcast or hash join.
    members = join_lookup(clusters, block_counts, ["cluster"], "inner").hint("merge")
    candidates, _ = split_by_bloom_filter(texts, "doc_id", clusters.select("doc_id"))
    members = materialize(
        candidates.join(members, "doc_id").dropDuplicates(["doc_id", "text"])
    )
    block_edges = _compare_within_blocks(
        members.withColumn("block", hash_partition_id("doc_id", col("blocks"))),
        ["block"],
        config,
    )
    multi_block = members.filter(col("blocks") > 1)
    cross_block_edges = (
        []
        if multi_block.isEmpty()
        else _find_cross_block_edges(multi_block, block_edges, config)
    )
    return union_by_name([block_edges, *cross_block_edges]).select("doc_id", "root")


def _find_cross_block_edges(
    members: DataFrame, block_edges: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Find the remaining edges in clusters that span multiple blocks.

    A few high-degree members, the *hubs*, are replicated to every block. This connects each dense group of
    near-duplicates into one component (``part``) in linear time. Members outside the largest component are then
    compared with all others in tiles. If these outliers span multiple blocks, no text is shuffled to the tiles:
    ``overlap_bounds`` prunes the members that cannot match, and the rest are compared as ``variants``.
    """
    hubs = materialize(
        members.join(_select_hub_ids(members, block_edges), "doc_id", "left_semi")
    )
    tile_inputs = in_tiles(
        hubs.withColumn("is_hub", lit(True)), members, "doc_id", lit(1), col("blocks")
    )
    hub_edges = _compare_within_blocks(union_by_name(tile_inputs), TILE_KEYS, config)

    members = members.join(_assign_components(members, hub_edges), "doc_id")
    grids = _compute_tile_grids(members, config)
    edges = [hub_edges]
    single_row_grids = grids.filter(col("rows") == 1)
    multi_row_grids = grids.filter(col("rows") > 1)
    if not single_row_grids.isEmpty():
        edges.append(
            _compare_within_blocks(
                _tile_outlier_comparisons(members, single_row_grids), TILE_KEYS, config
            )
        )
    if not multi_row_grids.isEmpty():
        shingle_sets = with_shingle_sets(
            members.join(multi_row_grids, "cluster", "left_semi"), config.shingle_words
        )
        variants = encode_as_variants(
            filter_by_overlap_bound(shingle_sets, config.percent), config.percent
        )
        variants = variants.withColumn("n_shingles", size("differences"))
        grids = _compute_tile_grids(
            variants, replace(config, block_documents=config.block_variants)
        )
        edges.append(
            link_variants(
                _tile_outlier_comparisons(variants, grids), TILE_KEYS, config.percent
            )
        )
    return edges


def _tile_outlier_comparisons(members: DataFrame, grids: DataFrame) -> DataFrame:
    members = members.join(grids, "cluster")
    return union_by_name(
        in_tiles(
            members.filter("is_outside"), members, "doc_id", col("rows"), col("columns")
        )
    )


def _select_hub_ids(members: DataFrame, block_edges: DataFrame) -> DataFrame:
    """Select the highest-degree member of each cluster, and of each component in the cluster's first block.

    Using only the first block ensures that the hubs fit in one block.
    """
    degrees = block_edges.join(members.select("doc_id", "blocks"), "doc_id")
    in_first_block = degrees.filter(
        (hash_partition_id("doc_id", col("blocks")) == 0) & (col("degree") > 1)
    )
    max_degree_id = max_by("doc_id", struct("degree", "doc_id")).alias("doc_id")
    groupings = degrees.groupBy("cluster"), in_first_block.groupBy("root")
    return materialize(
        union_by_name(
            grouped.agg(max_degree_id).select("doc_id") for grouped in groupings
        )
    )


def _assign_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its connected component (``part``) and that component's size (``part_rows``).

    ``is_outside`` flags documents that are not in their cluster's largest component.
    """
    roots = connected_components(
        links.select(col("doc_id").alias("node"), "root")
    ).toDF("doc_id", "root")
    components = members.join(roots, "doc_id", "left")
    components = components.select(
        "cluster", "doc_id", coalesce("root", "doc_id").alias("part")
    )
    sizes = components.groupBy("cluster", "part").agg(count("*").alias("part_rows"))
    largest = sizes.groupBy("cluster").agg(
        max_by("part", struct("part_rows", "part")).alias("largest")
    )
    sizes = join_lookup(sizes, largest, ["cluster"], "inner").withColumn(
        "is_outside", col("part") != col("largest")
    )
    assignments = join_lookup(
        components.distinct(), sizes, ["cluster", "part"], "inner"
    )
    return materialize(assignments.select("doc_id", "part", "part_rows", "is_outside"))


def _compute_tile_grids(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the tile grid's ``rows`` and ``columns`` for each cluster with members outside its largest component."""
    n_rows = _count_required_blocks(config, col("is_outside"))
    n_columns = _count_required_blocks(config)
    return materialize(
        members.groupBy("cluster")
        .agg(n_rows.alias("rows"), n_columns.alias("columns"))
        .dropna()
    )


def _count_required_blocks(
    config: SimilarityConfig, condition: Column | bool = True
) -> Column:
    block_fraction = greatest(
        col("n_shingles") / config.block_shingles, lit(1 / config.block_documents)
    )
    return ceil(
        F.sum(
            when(lit(condition), least(block_fraction, lit(1.0)).cast("decimal(12,11)"))
        )
    ).cast("long")


def _compare_within_blocks(
    members: DataFrame, block_keys: Sequence[str], config: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets within each block, returning each member's ``degree`` and component ``root``.

    The root is a hub if the component contains one, and otherwise the component's smallest id.
    """
    shingle_size = config.shingle_words
    percent = config.percent

    def compare_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("is_hub", "descending"), ("doc_id", "ascending")])
        adjacency = build_adjacency_matrix(
            [hash_shingles(text, shingle_size) for text in table["text"].to_pylist()],
            percent,
        )
        roots = find_component_roots(
            len(adjacency), lambda node, candidates: adjacency[node, candidates]
        )
        result_columns = {
            "root": table["doc_id"].take(roots),
            "degree": np.count_nonzero(adjacency, axis=1),
        }
        return pa.table(
            {"cluster": table["cluster"], "doc_id": table["doc_id"], **result_columns}
        )

    is_hub = col("is_hub").isNotNull() if "is_hub" in members.columns else lit(False)
    blocks = members.select(
        "cluster", *block_keys, "doc_id", "text", is_hub.alias("is_hub")
    ).groupBy("cluster", *block_keys)
    return materialize(
        blocks.applyInArrow(
            compare_block, "cluster long, doc_id long, root long, degree long"
        )
    )
