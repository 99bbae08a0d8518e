"""Exact top-k search over a multi-index within score windows.

A *request* has a ``vec_id``, a ``label``, a ``vector`` and ``windows``, each with a ``key`` and inclusive ``low`` and
``high`` score bounds. A window's *threshold* is its lower bound or, once it holds k results, its k-th best score. Its
results are final when the upper bound of every unvisited cell is below that threshold.

Each request is first routed to the shard containing its best cell, which raises its thresholds. It is then routed
only to the remaining shards that can still meet a threshold. Within a shard, the multi-sequence heap visits cells
until the results of all windows are final.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    map_from_entries,
    row_number,
    struct,
    transform,
)

from claimgauge.llm.expressions import long_array
from claimgauge.llm.multi_index import Codebooks, MultiIndex, as_matrix, multi_sequence
from claimgauge.llm.tiles import TILE_KEYS, in_tiles
from claimgauge.sources.scratch import materialize

CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(("request_id", "key", "vec_id", "score"), pa.int64())
)
# Cells are scored in batches. The target batch size starts at this many rows and doubles after each batch.
INITIAL_BATCH_ROWS = 64
# Inner products of integer vectors are exact in these dtypes as long as all squared norms are below the limit.
EXACT_FLOAT_TYPES = ((1 << 23, np.float32), (1 << 52, np.float64))


@dataclass(frozen=True)
class SearchCriteria:
    """Results per window, and whether their label must match or differ from the request's. Excludes self-matches."""

    count: int
    same_label: bool


def search_top_k_per_window(
    index: MultiIndex, requests: DataFrame, criteria: SearchCriteria
) -> DataFrame:
    """Return the top rows per ``request_id`` and window ``key``, ranked by descending ``score``, then ``vec_id``."""
    routed = materialize(
        requests.withColumn("shards", _candidate_shards(index, at_most=1))
    )
    top_k = materialize(
        _select_top_k(_search_shards(index, routed, criteria), criteria.count)
    )
    if len(index.shard_starts) < 2:
        return top_k

    def tighten_lower_bound(window: Column) -> Column:
        return window.withField(
            "low", coalesce(col("floors")[window["key"]], window["low"])
        )

    full_windows = top_k.filter(col("rank") == criteria.count).groupBy(
        col("request_id").alias("vec_id")
    )
    thresholds = full_windows.agg(
        map_from_entries(collect_list(struct("key", "score"))).alias("floors")
    )
    narrowed = routed.join(thresholds, "vec_id", "left").withColumn(
        "windows", transform("windows", tighten_lower_bound)
    )
    rerouted = narrowed.withColumn(
        "shards", array_except(_candidate_shards(index), "shards")
    ).drop("floors")
    return materialize(
        _select_top_k(
            top_k.drop("rank").union(
                _search_shards(index, materialize(rerouted), criteria)
            ),
            criteria.count,
        )
    )


class Shard:
    """The index rows assigned to one task, grouped by cell."""

    def __init__(
        self, rows: pa.Table, codebooks: Codebooks, vectors: np.ndarray
    ) -> None:
        self.codebooks, self.vectors = codebooks, vectors
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        order = np.argsort(rows["cell"].to_numpy())
        cells, starts = np.unique(rows["cell"].to_numpy()[order], return_index=True)
        (self.firsts, grid_rows), (self.seconds, grid_cols) = (
            np.unique_inverse(codes) for codes in codebooks.codes(cells)
        )
        grid_coords = zip(grid_rows.tolist(), grid_cols.tolist(), strict=True)
        self.members = dict(zip(grid_coords, np.split(order, starts[1:]), strict=True))
        self.rows_visited = 0

    def search(
        self, request: dict, query: np.ndarray, criteria: SearchCriteria
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the top matches for one request as ``CANDIDATE_SCHEMA`` rows."""
        windows = request["windows"]
        thresholds, upper_bounds = (
            np.array([[window[bound]] for window in windows])
            for bound in ("low", "high")
        )
        top_k: list[list[tuple[int, int]]] = [[] for _ in windows]
        for row_indices in self._uncertified(query, thresholds):
            self.rows_visited += len(row_indices)
            label_mask = (
                self.labels[row_indices] == request["label"]
            ) == criteria.same_label
            row_indices = row_indices[
                label_mask & (self.ids[row_indices] != request["vec_id"])
            ]
            scores = (self.vectors[row_indices] @ query).astype(np.int64)
            ids = self.ids[row_indices]
            in_window = (scores >= thresholds) & (scores <= upper_bounds)
            for window_idx in np.flatnonzero(in_window.any(axis=1)):
                hits = np.flatnonzero(in_window[window_idx])
                hits = hits[np.lexsort((ids[hits], -scores[hits]))[: criteria.count]]
                entries = zip((-scores[hits]).tolist(), ids[hits].tolist(), strict=True)
                top_k[window_idx] = sorted([*top_k[window_idx], *entries])[
                    : criteria.count
                ]
                if len(top_k[window_idx]) == criteria.count:
                    thresholds[window_idx] = -top_k[window_idx][-1][0]
        for window, entries in zip(windows, top_k, strict=True):
            yield from (
                (request["vec_id"], window["key"], vec_id, -neg_score)
                for neg_score, vec_id in entries
            )

    def _uncertified(
        self, query: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of row indices, best cells first, until no remaining cell can meet a threshold.

        The caller raises ``thresholds`` in place between batches. A cell whose bound equals a threshold is still
        visited, since it may contain a tie with a smaller ID.
        """
        first_bounds, second_bounds = self.codebooks.half_bounds(query)
        batch = []
        batch_size = 0
        target_size = INITIAL_BATCH_ROWS
        min_threshold = int(thresholds.min())
        for bound, *cell in multi_sequence(
            first_bounds[self.firsts], second_bounds[self.seconds]
        ):
            if bound < min_threshold:
                break
            if (members := self.members.get(tuple(cell))) is not None:
                batch.append(members)
                batch_size += len(members)
            if batch_size >= target_size:
                yield np.concatenate(batch)
                batch = []
                batch_size = 0
                target_size = 2 * target_size
                min_threshold = int(thresholds.min())
        if batch:
            yield np.concatenate(batch)


def _candidate_shards(index: MultiIndex, at_most: int | None = None) -> Column:
    """Return the shards with a cell whose upper bound meets the request's lowest threshold, best first."""
    codebooks = index.codebooks
    starts = index.shard_starts
    first_codes, second_codes = codebooks.codes(index.cells)

    def route_requests(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        routes = []
        for i, threshold in enumerate(thresholds.to_pylist()):
            first_bounds, second_bounds = codebooks.half_bounds(
                as_matrix(vectors[i : i + 1], codebooks.dimension)[0]
            )
            bounds = np.maximum.reduceat(
                first_bounds[first_codes] + second_bounds[second_codes], starts
            )
            routes.append(
                np.argsort(-bounds)[: np.count_nonzero(bounds >= threshold)][
                    :at_most
                ].astype(np.int32)
            )
        return pa.array(routes, pa.list_(pa.int32()))

    return arrow_udf(route_requests, "array<int>")(
        "vector", array_min(col("windows")["low"])
    )


def _search_shards(
    index: MultiIndex, requests: DataFrame, criteria: SearchCriteria
) -> DataFrame:
    """Search the ``shards`` of each request. Shards with many rows or many requests are split into tiles."""
    codebooks = index.codebooks
    shard_requests = requests.withColumn("shard", explode("shards")).drop("shards")
    request_counts = dict(shard_requests.groupBy("shard").count().collect())
    shards = range(len(index.shard_starts))
    request_partitions = long_array(
        [ceil(request_counts.get(shard, 0) / index.task_rows) for shard in shards]
    )
    partition_counts = (
        get(request_partitions, "shard"),
        get(long_array(index.shard_parts.tolist()), "shard"),
    )
    tiled_dfs = in_tiles(
        shard_requests,
        index.rows.filter(partition_counts[0] > 0),
        "vec_id",
        *partition_counts,
    )

    def search_tile(tile_requests: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(tile_requests) or not len(rows):
            return CANDIDATE_SCHEMA.empty_table()
        matrices = [
            as_matrix(table["vector"].combine_chunks(), codebooks.dimension)
            for table in (tile_requests, rows)
        ]
        max_squared_norm = max(
            np.square(matrix, dtype=float).sum(axis=1).max() for matrix in matrices
        )
        exact_dtype = next(
            (dtype for limit, dtype in EXACT_FLOAT_TYPES if max_squared_norm < limit),
            np.int64,
        )
        queries, vectors = (matrix.astype(exact_dtype) for matrix in matrices)
        shard = Shard(rows, codebooks, vectors)
        request_queries = zip(
            tile_requests.drop_columns("vector").to_pylist(), queries, strict=True
        )
        candidates = np.array(
            [
                row
                for request, query in request_queries
                for row in shard.search(request, query, criteria)
            ],
            np.int64,
        )
        return pa.table(
            list(candidates.reshape(-1, len(CANDIDATE_SCHEMA)).T.copy()),
            schema=CANDIDATE_SCHEMA,
        )

    left, right = (df.groupBy("shard", *TILE_KEYS) for df in tiled_dfs)
    return left.cogroup(right).applyInArrow(
        search_tile, "request_id long, key long, vec_id long, score long"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("request_id", "key").orderBy(
        desc("score"), "vec_id"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
