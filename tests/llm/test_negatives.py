import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from claimgauge.crosscheck import load_query
from claimgauge.llm.multi_index import (
    IndexConfig,
    as_matrix,
    build_multi_index,
    multi_sequence,
)
from claimgauge.llm.negatives import MiningConfig, mine_hard_negatives
from claimgauge.llm.queries import hard_negatives
from claimgauge.llm.window_search import Shard, SearchCriteria
from tests.llm.support import table, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_negatives(rows, anchor_stride):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_by_id[vec_id] = min(row, valid_by_id.get(vec_id, row))
    for anchor_id, (anchor_label, anchor) in valid_by_id.items():
        if anchor_id % anchor_stride:
            continue
        scored = sorted(
            (-sum(map(int.__mul__, anchor, vector)), n, label)
            for n, (label, vector) in valid_by_id.items()
        )
        for negated_positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:5]:
            candidates = [
                row
                for row in scored
                if row[2] != anchor_label
                and -50 * negated_positive_score
                <= -100 * row[0]
                <= -95 * negated_positive_score
            ]
            for rank, (negated_score, negative_id, _) in enumerate(candidates[:3], 1):
                yield anchor_id, positive_id, rank, negative_id, -negated_positive_score, -negated_score


def test_corpus_negatives_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        hard_negatives(spark, corpus_dir), load_query("hard_negatives"), corpus_dir
    )


def test_ties_duplicates_and_edge_cases_across_shards_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *(rng.integers(-3, 4, (300, 5)) / 256).tolist(),
        *rng.normal(size=(200, 5)).tolist(),
    ]
    vectors += [[0.5, 0.25, 0, 0, 1]] * 200 + (1 + rng.random((150, 5)) / 50).tolist()
    vectors += [
        [0.0] * 5,
        [],
        [1.0],
        [1.0] * 8,
        [3e6] * 5,
        [2.5e6 + 1 / 256] * 5,
        [2e6] * 5,
    ] * 3
    vectors += [None, [None, 1.0], [math.nan] * 5, [math.inf] * 5, [1e30] * 5] * 3
    rows = [(n - 40, vector, int(rng.integers(3))) for n, vector in enumerate(vectors)]
    rows += [
        *rows[:20],
        (0, [-1.0] * 5, 0),
        (None, [1.0] * 5, 1),
        (9000, [1.0] * 5, None),
        (9003, [1.0] * 5, 77),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, SCHEMA),
        "vector",
        "cell",
        "score",
        "rank",
        "is_anchor",
        "row",
    )
    config = MiningConfig(
        layout=IndexConfig(cell_rows=16, shard_values=500, sample_values=2000)
    )
    assert_rows_equal(
        mine_hard_negatives(embeddings, col("vec_id") % 3 == 0, config),
        brute_force_negatives(rows, 3),
    )


def test_search_terminates_early_on_clustered_data(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 16)) * 100
    vectors = (
        np.repeat(centroids, 400, axis=0) + rng.normal(size=(4800, 16)) * 3
    ).astype(int)
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    ).withColumn("label", lit(0))
    index = build_multi_index(vectors_df, IndexConfig(cell_rows=2))
    index_table = index.rows.toArrow()
    shard = Shard(
        index_table,
        index.codebooks,
        as_matrix(index_table["vector"].combine_chunks(), 16),
    )
    request = {
        "vec_id": -1,
        "label": 0,
        "windows": [{"key": 0, "low": -(10**9), "high": 10**9}],
    }
    result_ids = [
        vec_id
        for _, _, vec_id, _ in shard.search(
            request, vectors[0], SearchCriteria(5, same_label=True)
        )
    ]
    assert result_ids == np.argsort(-(vectors @ vectors[0]), kind="stable")[:5].tolist()
    assert len(index_table) == 4800 and shard.rows_visited <= 800


def test_multi_sequence_yields_each_pair_once_by_descending_sum():
    first = np.array([2.0, 7.0, 2.0, -1.0])
    second = np.array([0.5, 3.0, 3.0])
    sums = list(multi_sequence(first, second))
    assert [total for total, *_ in sums] == sorted(
        map(sum, product(first, second)), reverse=True
    )
    assert sorted(sums) == sorted(
        (first[i] + second[j], i, j) for i in range(4) for j in range(3)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]])
def test_too_few_rows_yield_no_triplets(spark, rows):
    assert mine_hard_negatives(table(spark, rows, SCHEMA), lit(True)).collect() == []
