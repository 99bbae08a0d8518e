import math
from dataclasses import replace

import numpy as np
import pytest

from claimgauge.llm.cross_polytope import CrossPolytopeTables, hadamard_transform
from claimgauge.llm.neighbours import build_index, find_nearest_neighbours
from claimgauge.llm.queries import embedding_neighbours, read_table
from tests.llm.support import table, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(neighbours, points, query_ids):
    """Validate ranking and scores, then return recall@10 against an exact search."""
    rows, hits = sorted(neighbours.collect()), 0
    assert [(row.query_id, row.rank) for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for query_id in query_ids:
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        results = [(row.score, row.vec_id) for row in rows if row.query_id == query_id]
        assert results == sorted(set(results))
        assert all(
            vec_id != query_id and score == pytest.approx(distances[vec_id], rel=1e-12)
            for score, vec_id in results
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        hits += len({vec_id for _, vec_id in results} & set(expected_ids))
    return hits / len(rows)


def test_hadamard_transform_matches_orthonormal_sylvester_matrix():
    signs = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert np.allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_probe_sequence_starts_at_home_bucket_and_has_stable_prefix():
    points = np.random.default_rng(0).normal(size=(20, 7))
    lsh_tables = CrossPolytopeTables(np.zeros(7), 2.0, tables=3, bits=10, probes=30)
    probes = lsh_tables.probed_buckets(points)
    all_probes = replace(lsh_tables, probes=1024).probed_buckets(points)
    assert (probes[..., 0] == lsh_tables.buckets(points)).all()
    assert (probes == all_probes[..., :30]).all()
    assert sorted(all_probes[0].ravel()) == list(range(3 * 1024))


def test_recall_on_corpus(spark, corpus_dir):
    points = np.array(
        [
            row.embedding
            for row in sorted(read_table(spark, corpus_dir, "embeddings").collect())
        ]
    )
    assert (
        check_and_compute_recall(
            embedding_neighbours(spark, corpus_dir), points, range(0, len(points), 100)
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(1500, 20)) * rng.lognormal(0, 1, (1500, 1)) + 5).astype(
        np.float32
    )
    points[::3] = points[0]
    vectors = with_conflicting_columns(
        table(spark, enumerate(points.tolist()), SCHEMA), "bucket", "cell", "score"
    )
    index = build_index(vectors, tables=4)
    neighbours = find_nearest_neighbours(
        index, vectors.filter("vec_id % 10 = 0"), tile_rows=40
    )
    assert index.measured_recall >= 0.98
    assert check_and_compute_recall(neighbours, points, range(0, 1500, 10)) >= 0.9
    assert [
        row.vec_id for row in sorted(neighbours.filter("query_id = 30").collect())
    ] == list(range(0, 30, 3))


def test_duplicate_vectors_break_ties_by_id_and_exclude_self(spark):
    vectors = table(
        spark, [(n, [1.0, 0.0 if n % 2 else -0.0]) for n in range(200)], SCHEMA
    )
    neighbours = find_nearest_neighbours(build_index(vectors, k=3), vectors)
    expected_ids = {
        query_id: [vec_id for vec_id in range(4) if vec_id != query_id][:3]
        for query_id in range(200)
    }
    expected = [
        (query_id, rank, vec_id, 0.0)
        for query_id in expected_ids
        for rank, vec_id in enumerate(expected_ids[query_id], 1)
    ]
    assert sorted(map(tuple, neighbours.collect())) == expected


def test_queries_with_too_few_candidates_fall_back_to_brute_force(spark):
    points = np.random.default_rng(2).normal(size=(200, 8)).astype(np.float32)
    vectors = table(spark, enumerate(points.tolist()), SCHEMA)
    index = build_index(vectors, recall=0.01, tables=1)
    assert (
        check_and_compute_recall(
            find_nearest_neighbours(index, vectors.filter("vec_id < 5"), tile_rows=64),
            points,
            range(5),
        )
        == 1
    )


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    rows = [(0, [1, 0]), (0, [1, 0]), (1, [2, 0]), (2, [2]), (3, [1, 0, 3])]
    rows += [
        (4, None),
        (5, [0, 0]),
        (6, [1, None]),
        (7, [1, math.nan]),
        (8, [math.inf, 1]),
        (9, []),
        (None, [1, 0]),
    ]
    vectors = table(spark, rows, SCHEMA)
    neighbours = find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id = 0 OR vec_id > 3")
    )
    assert sorted(map(tuple, neighbours.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 3.0),
    ]


def test_empty_table(spark):
    vectors = table(spark, [], SCHEMA)
    assert find_nearest_neighbours(build_index(vectors), vectors).collect() == []
