import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, when

from claimgauge.llm.additive import BoostingConfig, fit_additive_model
from claimgauge.llm.quality import fit_quality_model, score_quality
from claimgauge.llm.queries import quality_scores, read_table
from claimgauge.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_without_label_leakage(spark, corpus, corpus_dir, tmp_path):
    labels = read_table(spark, corpus_dir, "labels")
    scores = quality_scores(spark, corpus_dir)
    held_out = scores.filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            > 0.85
        )

    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_labels = labels.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    flipped_labels.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    corpus.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted(quality_scores(spark, str(tmp_path))) == collect_sorted(
        scores
    )


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).uniform(size=(4000, 4))
    labels = ((features[:, 1] > 0.3) ^ (features[:, 3] > 0.6)).astype(float)
    accuracy = {}
    for num_pairs in (0, 1):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=num_pairs)
        )
        accuracy[num_pairs] = np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )
    assert (1, 3) in model.tables
    assert accuracy[0] < 0.9 < 0.95 < accuracy[1]


def find_best_split(rows, feature):
    """Return the highest-gain binary split of (features, gradient) rows by trying every threshold."""
    thresholds = sorted({features[feature] for features, _ in rows})[1:]
    splits = [
        [
            [row for row in rows if (row[0][feature] < threshold) == is_left]
            for is_left in (True, False)
        ]
        for threshold in thresholds
    ]
    return max(splits, key=gain, default=[rows])


def newton_step(rows):
    return sum(gradient for _, gradient in rows) / (len(rows) / 4 + 1)


def gain(leaves):
    return sum(
        newton_step(rows) * sum(gradient for _, gradient in rows) for rows in leaves
    )


def test_first_trees_match_exhaustive_search():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (600, 2)).astype(float)
    latent_scores = np.sin(features[:, 0] * 1.3) * (features[:, 1] - 1.4) + rng.normal(
        size=600
    )
    labels = (latent_scores > np.median(latent_scores)).astype(float)
    rows = list(zip(features.tolist(), labels - 0.5, strict=True))

    def build_interaction_leaves(root_feature, threshold):
        branches = (
            [row for row in rows if (row[0][root_feature] < threshold) == is_left]
            for is_left in (True, False)
        )
        return [
            leaf
            for branch in branches
            for leaf in find_best_split(branch, 1 - root_feature)
        ]

    main_effect_leaves = [
        leaf
        for branch in find_best_split(rows, 0)
        for leaf in find_best_split(branch, 0)
    ]
    interaction_leaves = max(
        (
            build_interaction_leaves(root_feature, threshold)
            for root_feature in (0, 1)
            for threshold in range(1, 6)
        ),
        key=gain,
    )
    for leaves, num_features, cycles in (
        (main_effect_leaves, 1, 1),
        (interaction_leaves, 2, 0),
    ):
        config = BoostingConfig(cycles=cycles, pair_cycles=1, learning_rate=1)
        model = fit_additive_model(features[:, :num_features], labels, config)
        for leaf in leaves:
            probabilities = model.probabilities(
                np.array([row[0][:num_features] for row in leaf])
            )
            assert probabilities == pytest.approx(1 / (1 + np.exp(-newton_step(leaf))))


def test_scores_match_row_by_row_lookup():
    features = np.random.default_rng(2).normal(size=(300, 3))
    model = fit_additive_model(
        features, (features[:, 0] * features[:, 1] > features[:, 2]).astype(float)
    )
    for row, probability in zip(features, model.probabilities(features), strict=True):
        bins = [
            sum(edge < value for edge in edges)
            for value, edges in zip(row, model.bin_edges, strict=True)
        ]
        log_odds = model.intercept + sum(
            term_scores[*(bins[n] for n in term)]
            for term, term_scores in model.tables.items()
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_features_are_independent_of_batching():
    texts = pa.array(
        ["Aa bb Aa bb.\n12 #\n12 #", *(text or "" for text in EDGE_CASE_TEXTS)]
    )
    batch_features = extract_text_features(texts)
    assert np.isfinite(batch_features).all()
    assert (
        batch_features
        == np.vstack(
            [extract_text_features(texts[n : n + 1]) for n in range(len(texts))]
        )
    ).all()
    first_row = dict(zip(FEATURES, batch_features[0], strict=True))
    expected = dict(
        upper_share=2 / 22,
        distinct_word_share=5 / 8,
        top_pair_share=2 / 7,
        closed_line_share=1 / 3,
    )
    assert {name: first_row[name] for name in expected} == pytest.approx(expected)


def test_edge_case_texts_and_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "label", "features", "quality"
    )
    labels = table(
        spark,
        [(0, 0), (1, 0), (1, 1), (3, None), (4, 7), (6, 1), (7, 1), (99, 1), (None, 1)],
        LABELS_SCHEMA,
    )
    model = fit_quality_model(docs.union(docs), labels)
    scores = [row.score for row in collect_sorted(score_quality(docs, model))]
    assert model.intercept == 0
    assert all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] < 0.5 < scores[6]


def test_training_sample_is_capped_at_max_rows(spark):
    docs = documents(spark, ["some text"] * 50)
    model = fit_quality_model(docs, docs.withColumn("quality", lit(1)), max_rows=9)
    assert model.intercept == pytest.approx(np.log(10))


def test_empty_tables(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, ["text"]), model).first().score == 0.5
