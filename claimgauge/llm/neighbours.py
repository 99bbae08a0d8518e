"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query to the buckets it probes. Adjacent bucket ids
are grouped into a *cell*, which is the shuffle key, and skewed cells are split into tiles. Each tile computes
exact distances for the pairs that share a bucket and emits a local top-k per query.
Neither the vectors nor the queries are broadcast or collected.

Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. A row is dropped if its id is
null or its vector is null, all zeros, or contains a null or non-finite component. Rows are deduplicated by id,
keeping the smallest vector. Shorter vectors are treated as zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    exists,
    explode,
    forall,
    greatest,
    lit,
    shiftright,
    xxhash64,
)

from claimgauge.llm.batches import blocks, apply_in_batches, spread
from claimgauge.llm.cross_polytope import CrossPolytopeTables
from claimgauge.llm.tiles import TILE_KEYS, in_tiles
from claimgauge.operators.joins import join_lookup
from claimgauge.sources.scratch import materialize

ROWS_PER_BUCKET = 2
ROWS_PER_CELL = 512
MIN_CELL_BITS = 7
HASH_BATCH_SIZE = 1 << 15
PROBE_BATCH_SIZE = 1 << 11
DISTANCE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class VectorIndex:
    """Materialized vectors with their ``buckets``, plus the recall measured on the tuning queries."""

    rows: DataFrame
    size: int
    hashing: CrossPolytopeTables
    k: int
    measured_recall: float


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 10,
    max_probes: int = 1024,
    num_tuning_queries: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors in hash tables tuned to reach the target ``recall`` at ``k``.

    Only tuning uses a sample: ``num_tuning_queries`` vectors, selected by hash, whose ground-truth neighbours
    are found by brute force over all rows. Tuning sets the number of probes and uses coarser buckets if
    ``max_probes`` per table is not enough.
    """
    valid_df = materialize(_clean_vectors(vectors))
    size, dimensions = valid_df.agg(
        count("*"), coalesce(F.max(F.size("embedding")), lit(1))
    ).first()
    lsh = CrossPolytopeTables(np.zeros(dimensions), 1.0, tables=1, bits=0, probes=1)
    measured_recall = 1.0
    if size > 1:
        sample = (
            valid_df.orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
            .limit(num_tuning_queries)
            .toArrow()
        )
        queries = _to_matrix(sample["embedding"], dimensions)
        centre = np.median(queries, axis=0)
        radius = float(np.median(np.linalg.norm(queries - centre, axis=1))) or 1.0
        initial_lsh = CrossPolytopeTables(
            centre,
            radius,
            tables,
            int(math.log2(size / ROWS_PER_BUCKET)),
            max_probes,
            seed,
        )
        ground_truth = _brute_force_knn(
            valid_df, sample["vec_id"].to_numpy(), queries, k
        ).toArrow()
        neighbours = _to_matrix(ground_truth["embedding"], dimensions)
        lsh, measured_recall = _tune_hash_tables(
            initial_lsh,
            queries,
            ground_truth["query_id"].to_numpy(),
            neighbours,
            recall,
        )
    return VectorIndex(
        materialize(_with_buckets(valid_df, lsh)), size, lsh, k, measured_recall
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, tile_rows: int = 1024
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded. The score is the exact distance in double precision, and ties go to the
    smaller id. A query with too few candidates falls back to a full scan, so it gets fewer than ``k`` results
    only if the index has no more rows.
    """
    queries = _clean_vectors(queries)
    index = replace(index, rows=_drop_excess_duplicates(index))
    results = materialize(_search_index(index, queries, tile_rows))
    complete_ids = results.filter(col("rank") == index.k).select("query_id")
    fallback_queries = materialize(
        queries.join(complete_ids, col("vec_id") == col("query_id"), "left_anti")
    )
    if fallback_queries.isEmpty():
        return results
    single_bucket_lsh = replace(index.hashing, tables=1, bits=0, probes=1)
    flat_index = replace(
        index,
        rows=_with_buckets(index.rows, single_bucket_lsh),
        hashing=single_bucket_lsh,
    )
    return results.join(complete_ids, "query_id", "left_semi").unionByName(
        _search_index(flat_index, fallback_queries, tile_rows)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _drop_excess_duplicates(index: VectorIndex) -> DataFrame:
    """Keep at most ``k + 1`` copies of each vector to avoid redundant distance computations.

    Identical vectors have the same buckets and distances, and ties go to the smaller id. Only the ``k`` smallest
    ids can be returned, plus one to replace the query's own id. Each task applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return materialize(
        index.rows.withColumn("place", row_number)
        .filter(col("place") <= index.k + 1)
        .drop("place")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded to at least ``dimensions`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _with_buckets(df: DataFrame, lsh: CrossPolytopeTables) -> DataFrame:
    def hash_batch(vectors: pa.Array) -> pa.Array:
        buckets = lsh.buckets(_to_matrix(vectors, len(lsh.centre)))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * lsh.tables, buckets.ravel()
        )

    return df.withColumn(
        "buckets",
        apply_in_batches(hash_batch, col("embedding"), "array<long>", HASH_BATCH_SIZE),
    )


def _brute_force_knn(
    df: DataFrame, query_vec_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Return exact neighbours and their vectors for a bounded query set; ``query_id`` indexes into ``queries``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        for chunk in (
            batch[block] for batch in batches for block in blocks(batch["embedding"])
        ):
            ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk["embedding"], queries.shape[1])
            scores = np.square(vectors).sum(axis=1) - 2 * queries @ vectors.T
            scores[query_vec_ids[:, None] == ids] = np.inf
            nearest = np.argpartition(scores, min(k, len(ids)) - 1, axis=1)[:, :k]
            query_idx = np.repeat(np.arange(len(queries)), nearest.shape[1])
            row_idx = nearest.ravel()
            pairs = {
                "query_id": query_idx,
                "vec_id": ids[row_idx],
                "score": scores[query_idx, row_idx],
            }
            pairs = pa.table(
                {**pairs, "embedding": chunk["embedding"].take(row_idx)}
            ).filter(query_vec_ids[query_idx] != ids[row_idx])
            top_k = [_select_local_top_k(pa.concat_tables([*top_k, pairs]), k)]
        return (batch for table in top_k for batch in table.to_batches())

    schema = f"query_id long, vec_id long, score double, embedding {dict(df.dtypes)['embedding']}"
    return _rank_top_k(df.mapInArrow(scan_partition, schema), k)


def _tune_hash_tables(
    lsh: CrossPolytopeTables,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
) -> tuple[CrossPolytopeTables, float]:
    """Return the tables with the most bits, then the fewest probes, that reach ``recall``, and their measured recall."""
    while True:
        probes_needed = np.full(len(neighbours), lsh.probes + 1)
        for query_idx, query in enumerate(queries):
            mask = query_indices == query_idx
            hits = (
                lsh.buckets(neighbours[mask])[..., None]
                == lsh.probed_buckets(query[None])
            ).any(axis=1)
            probes_needed[mask] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, lsh.probes + 1
            )
        probes = int(np.quantile(probes_needed, recall, method="higher"))
        if probes <= lsh.probes:
            return replace(lsh, probes=probes), float(np.mean(probes_needed <= probes))
        lsh = replace(lsh, bits=lsh.bits - 1)


def _search_index(index: VectorIndex, queries: DataFrame, tile_rows: int) -> DataFrame:
    lsh, k = index.hashing, index.k
    dimensions = len(lsh.centre)
    shift = max(
        0, lsh.bits - max(MIN_CELL_BITS, (index.size // ROWS_PER_CELL).bit_length())
    )

    def group_probes_by_cell(vectors: pa.Array) -> pa.Array:
        buckets = lsh.probed_buckets(_to_matrix(vectors, dimensions)[:, :dimensions])
        buckets = np.sort(buckets.reshape(len(vectors), -1))
        starts = np.flatnonzero(np.diff(buckets >> shift, prepend=-1))
        cells = pa.ListArray.from_arrays(
            np.append(starts, buckets.size), buckets.ravel()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, np.arange(len(vectors) + 1) * buckets.shape[1]),
            cells,
        )

    def rerank(index_table: pa.Table, query_table: pa.Table) -> pa.Table:
        return _select_local_top_k(
            _compute_distances(index_table.sort_by("bucket"), query_table, dimensions),
            k,
        )

    cells = apply_in_batches(
        group_probes_by_cell, col("embedding"), "array<array<long>>", PROBE_BATCH_SIZE
    )
    probes = materialize(queries.withColumn("cells", cells))
    probes = probes.select("vec_id", "embedding", explode("cells").alias("buckets"))
    probes = probes.withColumn("cell", shiftright(col("buckets")[0], shift))
    entries = index.rows.select(
        "vec_id", "embedding", explode("buckets").alias("bucket")
    )
    entries = entries.withColumn("cell", shiftright("bucket", shift))
    entries, probes = (
        df.groupBy("cell", *TILE_KEYS)
        for df in _split_skewed_cells(entries, probes, tile_rows)
    )
    return _rank_top_k(
        entries.cogroup(probes).applyInArrow(
            rerank, "query_id long, vec_id long, score double"
        ),
        k,
    )


def _split_skewed_cells(
    entries: DataFrame, probes: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    def count_splits(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / tile_rows), lit(1))

    combined_df = entries.select("cell", lit(True).alias("stored")).union(
        probes.select("cell", lit(False))
    )
    split_counts = combined_df.groupBy("cell").agg(
        count_splits(col("stored")).alias("rows"),
        count_splits(~col("stored")).alias("columns"),
    )
    skewed_cells = materialize(split_counts.filter(col("rows") * col("columns") > 1))
    entries, probes = (
        join_lookup(df, skewed_cells, ["cell"]).fillna(1, ["rows", "columns"])
        for df in (entries, probes)
    )
    return in_tiles(entries, probes, "vec_id", col("rows"), col("columns"))


def _compute_distances(
    index_table: pa.Table, query_table: pa.Table, dimensions: int
) -> pa.Table:
    """Compute each query's distance to the other rows in its probed buckets. ``index_table`` must be sorted by bucket."""
    buckets = index_table["bucket"].to_numpy()
    probed_buckets = query_table["buckets"].combine_chunks()
    starts, ends = (
        np.searchsorted(buckets, probed_buckets.flatten().to_numpy(), side)
        for side in ("left", "right")
    )
    query_idx = np.repeat(
        probed_buckets.value_parent_indices().to_numpy(), ends - starts
    )
    row_idx = spread(starts, ends - starts)
    queries = _to_matrix(query_table["embedding"], dimensions)
    vectors = _to_matrix(index_table["embedding"], queries.shape[1])
    scores = np.empty(len(row_idx))
    batch_size = DISTANCE_BATCH_SIZE // queries.shape[1] + 1
    for offset in range(0, len(row_idx), batch_size):
        batch = slice(offset, offset + batch_size)
        scores[batch] = np.sqrt(
            np.square(queries[query_idx[batch]] - vectors[row_idx[batch]]).sum(axis=1)
        )
    query_ids = query_table["vec_id"].to_numpy()[query_idx]
    ids = index_table["vec_id"].to_numpy()[row_idx]
    return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores}).filter(
        pa.array(query_ids != ids)
    )


def _select_local_top_k(pairs: pa.Table, k: int) -> pa.Table:
    query_ids = pairs["query_id"].to_numpy()
    order = np.lexsort(
        (pairs["vec_id"].to_numpy(), pairs["score"].to_numpy(), query_ids)
    )
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return pairs.take(order[ranks < k])


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct pairs per query. Spark applies the limit in each task before the shuffle."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = pairs.select("query_id", rank.alias("rank"), *pairs.columns[1:])
    return ranked.filter(col("rank") <= k).dropDuplicates(["query_id", "rank"])
