"""Document quality classifier: an additive model over text statistics.

Spark computes features on the full text. The model is fitted on a bounded sample of labelled rows and consists of
a few kilobytes of lookup tables, so scoring needs no shuffle. Texts are never truncated or split, so a task's
memory usage scales with its longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from claimgauge.llm.additive import AdditiveModel, BoostingConfig, fit_additive_model
from claimgauge.llm.batches import apply_in_batches
from claimgauge.llm.expressions import text_or_empty
from claimgauge.llm.text_features import FEATURES, extract_text_features


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    max_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents, sampled by the hash of ``doc_id``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Ids are deduplicated, keeping
    the lowest label. Feature indices in the model's tables follow ``text_features.FEATURES``.
    """
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min(label_col).cast("double").alias("label")
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_df = docs.select("doc_id", text_or_empty(text_col).alias("text")).join(
        broadcast(sample), "doc_id"
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(FEATURES),
            extract_text_features(texts).ravel(),
        )

    features_df = labelled_df.withColumn(
        "features", apply_in_batches(featurize_batch, col("text"), "array<float>")
    )
    train_table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(train_table["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, train_table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1. Null text is scored as an empty string, and no rows are dropped."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return docs.withColumn(
        "score", apply_in_batches(score_batch, text_or_empty(text_col), "double")
    )
