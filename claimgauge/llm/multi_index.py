"""Inverted multi-index (Babenko and Lempitsky) over integer vectors, with guaranteed upper bounds on inner products.

Vectors are split into two subvectors, each with its own codebook, and the pair of nearest codewords identifies the
vector's *cell*. A codeword's radius is the maximum distance to any subvector assigned to it. The inner product of such
a subvector with the query subvector is therefore at most that of the codeword, plus the radius times the norm of the
query subvector. A cell's bound is the sum of its two subspace bounds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, size, xxhash64

from claimgauge.llm.batches import apply_in_batches, lengths_to_offsets
from claimgauge.llm.expressions import range_index, expand_struct
from claimgauge.sources.scratch import materialize

KMEANS_ITERATIONS = 8
# Relative tolerance added to the bounds; far larger than any floating-point rounding error.
EPSILON = 1e-9


@dataclass(frozen=True)
class IndexConfig:
    """Index sizing parameters. They bound driver and task memory and do not affect results.

    Each cell holds about ``cell_rows`` rows, with at most ``codewords`` squared cells. Adjacent cells form a *shard*
    of about ``shard_values`` vector components. The codebooks are fitted on a sample of ``sample_values`` components.
    """

    codewords: int = 256
    cell_rows: int = 64
    shard_values: int = 1 << 19
    sample_values: int = 1 << 19


@dataclass(frozen=True)
class Codebooks:
    """The codewords (centroids) and their radii for each of the two subspaces."""

    centres: Sequence[np.ndarray]
    radii: Sequence[np.ndarray]

    @property
    def dimension(self) -> int:
        return sum(centroids.shape[1] for centroids in self.centres)

    def codes(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(cells, len(self.centres[1]))

    def half_bounds(self, query: np.ndarray) -> list[np.ndarray]:
        """Return, per subspace and codeword, an upper bound on any assigned subvector's score against the query."""
        subspaces = zip(
            _split_subvectors(query.astype(float)),
            self.centres,
            self.radii,
            strict=True,
        )
        return [
            centroids @ subvector + radii * np.linalg.norm(subvector)
            for subvector, centroids, radii in subspaces
        ]


@dataclass(frozen=True)
class MultiIndex:
    """The indexed ``rows`` with their ``cell`` and ``shard``, plus metadata whose size is bounded by the codebooks.

    ``cells`` lists the non-empty cells, and ``shard_starts`` holds each shard's offset into that list. A shard with an
    oversized cell is searched in several ``shard_parts`` of about ``task_rows`` rows each.
    """

    rows: DataFrame
    codebooks: Codebooks
    cells: np.ndarray
    shard_starts: np.ndarray
    shard_parts: np.ndarray
    task_rows: int


def build_multi_index(df: DataFrame, config: IndexConfig = IndexConfig()) -> MultiIndex:
    """Index every row of a materialized DataFrame that has a ``vec_id`` and an integer ``vector`` without nulls."""
    n_rows, dimension = df.agg(
        count("*"), greatest(F.max(size("vector")), lit(2))
    ).first()
    sample = (
        df.orderBy(xxhash64("vec_id"))
        .limit(config.sample_values // dimension + 1)
        .select("vector")
        .toArrow()
    )
    subvectors = _split_subvectors(
        as_matrix(sample["vector"].combine_chunks(), dimension).astype(float)
    )
    n_codewords = max(
        1, min(config.codewords, isqrt(n_rows // config.cell_rows), len(sample))
    )
    centroids = [_fit_kmeans(points, n_codewords) for points in subvectors]

    def assign_cells(vectors: pa.Array) -> pa.Array:
        subspaces = list(
            zip(
                _split_subvectors(as_matrix(vectors, dimension).astype(float)),
                centroids,
                strict=True,
            )
        )
        codes = [
            _find_nearest_centroids(points, codebook) for points, codebook in subspaces
        ]
        distances = [
            np.linalg.norm(points - codebook[code], axis=1)
            for (points, codebook), code in zip(subspaces, codes, strict=True)
        ]
        return pa.StructArray.from_arrays(
            [codes[0] * n_codewords + codes[1], *distances], ["cell", "gap_0", "gap_1"]
        )

    assigned = materialize(
        expand_struct(
            df,
            apply_in_batches(
                assign_cells, col("vector"), "cell long, gap_0 double, gap_1 double"
            ),
        )
    )
    max_distances = [F.max(name).alias(name) for name in ("gap_0", "gap_1")]
    cell_stats = (
        assigned.groupBy("cell")
        .agg(count("*").alias("rows"), *max_distances)
        .toArrow()
        .sort_by("cell")
    )
    cells = cell_stats["cell"].to_numpy()
    cell_sizes = cell_stats["rows"].to_numpy()
    radii = []
    for side, codes in enumerate(np.divmod(cells, n_codewords)):
        raw_radii = np.zeros(n_codewords)
        np.maximum.at(raw_radii, codes, cell_stats[f"gap_{side}"].to_numpy())
        radii.append(
            raw_radii + EPSILON * (raw_radii + np.linalg.norm(centroids[side], axis=1))
        )

    task_rows = config.shard_values // dimension + 1
    offsets = lengths_to_offsets(cell_sizes)
    shard_starts = np.flatnonzero(np.diff(offsets[:-1] // task_rows, prepend=-1))
    shard_parts = np.maximum(
        np.diff(offsets[[*shard_starts, len(cells)]]) // task_rows, 1
    )
    sharded = assigned.withColumn(
        "shard", range_index(col("cell"), cells[shard_starts[1:]].tolist())
    ).drop("gap_0", "gap_1")
    return MultiIndex(
        sharded,
        Codebooks(centroids, radii),
        cells,
        shard_starts,
        shard_parts,
        task_rows,
    )


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Yield ``(first[i] + second[j], i, j)`` for every pair of indices, in descending order of the sum.

    The heap holds only the frontier of the grid of sorted values, so stopping early avoids computing the other sums.
    """
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    neg_first = (-first[rows]).tolist()
    neg_second = (-second[columns]).tolist()
    frontier = [(neg_first[0] + neg_second[0], 0, 0)]
    while frontier:
        neg_sum, row, column = heapq.heappop(frontier)
        yield -neg_sum, rows[row], columns[column]
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (neg_first[row + 1] + neg_second[0], row + 1, 0))
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (neg_first[row] + neg_second[column + 1], row, column + 1)
            )


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert integer lists to a matrix with one zero-padded row per list."""
    matrix = np.zeros((len(vectors), dimension), np.int64)
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first points (a random sample). Empty clusters keep their centroid."""
    centroids = np.resize(points, (n_clusters, points.shape[1]))
    for _ in range(KMEANS_ITERATIONS):
        codes = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, codes, points)
        cluster_sizes = np.bincount(codes, minlength=n_clusters)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
