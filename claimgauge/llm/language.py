"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of the labelled texts block by block and aggregates the counts in Spark. Inference
broadcasts the log probability matrix and multiplies each block's sparse count matrix by it. Texts are never
split across blocks, so a task's memory use scales with its longest text.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, from_json, lit

from claimgauge.llm.batches import blocks, apply_in_batches, flatten_code_points
from claimgauge.llm.expressions import unique_column_name, text_or_empty, expand_struct
from claimgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

UNDETERMINED = "und"
PREDICTION_SCHEMA = {
    "lang_pred": "string",
    "score": "double",
    "fit": "double",
    "unseen": "double",
}
SPACE = ord(" ")
# Below this code point, everything except a-z is treated as whitespace, digits or punctuation.
FIRST_ACCENTED_LETTER = 0xC0
GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Histogram bin width for fit values, which limits each language to a few hundred bins.
FIT_STEP = 0.125


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_unseen: np.ndarray
    longest_ngram: int
    bucket_bits: int


@dataclass(frozen=True)
class AcceptanceThresholds:
    """Thresholds for accepting a text's predicted language.

    The posterior only compares the known languages and is near 1 for almost any long text. The text's *fit* (mean
    log probability per n-gram) must therefore also be at most ``margin`` below the ``tail`` quantile of fit for
    that language's reference rows. ``max_unseen`` caps the fraction of its n-grams that were not seen in training.
    """

    min_score: float = 0.5
    tail: float = 0.1
    margin: float = 2.5
    max_unseen: float = 0.5


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label: str = "lang",
    max_ngram_length: int = 3,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train a model on all rows with a non-null text and label. Duplicate rows are each counted.

    The matrix is collected and broadcast. It has one cell per language and hash bucket: by default 1 MB per
    language, regardless of corpus size. If no rows are labelled, the model has no languages.
    """
    labelled_df = docs.filter(col(text_col).isNotNull() & col(label).isNotNull())
    labelled_df = labelled_df.select(
        col(label).cast("string").alias("lang"), text_or_empty(text_col).alias("text")
    )
    doc_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                texts = batch["text"][block]
                labels = batch["lang"][block].dictionary_encode()
                rows, buckets, counts = count_ngrams(
                    texts, labels.indices.to_numpy(), max_ngram_length, bucket_bits
                )
                yield pa.record_batch(
                    {
                        "lang": labels.dictionary.take(rows),
                        "bucket": buckets,
                        "count": counts,
                    }
                )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition_ngrams, "lang string, bucket long, count long"
    )
    cells = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(doc_counts), 1 << bucket_bits))
    rows = pc.index_in(cells["lang"], pa.array(doc_counts, pa.string())).to_numpy()
    counts[rows, cells["bucket"].to_numpy()] = cells["count"].to_numpy()

    # Ignore buckets that are empty for every language, as they would favour the language with the least text.
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    totals = smoothed.sum(axis=1)
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen_mask] = np.log(smoothed / totals[:, None])
    log_unseen = np.log(smoothing / totals)
    priors = np.array(list(doc_counts.values()), float) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(
        tuple(doc_counts),
        np.log(priors),
        log_probabilities,
        log_unseen,
        max_ngram_length,
        bucket_bits,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its posterior probability ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. All rows are preserved.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return expand_struct(
        docs, _prediction(docs.sparkSession, model, text_col, ("lang_pred", "score"))
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    thresholds: AcceptanceThresholds = AcceptanceThresholds(),
    text_col: str = "text",
    label: str | None = None,
) -> DataFrame:
    """Keep rows whose text contains a letter and whose prediction meets the thresholds. Duplicates are preserved.

    A language's reference rows are those whose ``label`` and prediction both match it, or just the prediction if
    there is no label column. Null labels are filled with the prediction; all other values are unchanged. If the
    model has no languages, a warning is logged and all rows are returned.
    """
    if not model.languages:
        log.warning(
            "no document has a language label, so none is rejected for its language"
        )
        return docs
    prediction_col = unique_column_name(docs, "prediction")
    prediction = col(prediction_col)
    language = col(prediction_col)["lang_pred"]
    scored_df = docs.withColumn(
        prediction_col,
        _prediction(docs.sparkSession, model, text_col, PREDICTION_SCHEMA),
    )
    is_confident = (prediction["score"] >= thresholds.min_score) & (
        prediction["unseen"] <= thresholds.max_unseen
    )
    scored_df = materialize(scored_df.filter((language != UNDETERMINED) & is_confident))

    reference_df = (
        scored_df.filter(col(label).cast("string") == language) if label else scored_df
    )
    fit_quantiles = _compute_fit_quantiles(
        reference_df.select(f"{prediction_col}.*"), thresholds.tail
    )
    quantile_map = from_json(lit(json.dumps(fit_quantiles)), "map<string,double>")
    accepted_df = scored_df.filter(
        coalesce(
            prediction["fit"] >= quantile_map[language] - thresholds.margin, lit(True)
        )
    )
    return (
        accepted_df.withColumn(label, coalesce(label, language))
        if label
        else accepted_df
    ).drop(prediction_col)


def _compute_fit_quantiles(
    predictions_df: DataFrame, quantile: float
) -> dict[str, float]:
    """Compute the given quantile of ``fit`` for each language from exact histogram counts."""
    histogram_df = predictions_df.groupBy(
        "lang_pred", (floor(col("fit") / FIT_STEP) * FIT_STEP).alias("fit")
    ).count()
    window = Window.partitionBy("lang_pred")
    cdf_df = histogram_df.withColumn(
        "share",
        F.sum("count").over(window.orderBy("fit")) / F.sum("count").over(window),
    )
    return dict(
        cdf_df.filter(col("share") >= quantile)
        .groupBy("lang_pred")
        .agg(F.min("fit"))
        .collect()
    )


def count_ngrams(
    texts: pa.Array, row_indices: np.ndarray, max_ngram_length: int, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse n-gram count matrix as (rows, buckets, counts), sorted by row.

    ``row_indices`` maps each text to its matrix row. Texts are lowercased and padded with spaces, and each run of
    non-word characters is collapsed to a single space.
    """
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    code_points, text_indices = flatten_code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    in_word = (code_points - ord("a") < 26) | (code_points >= FIRST_ACCENTED_LETTER)
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = in_word[1:] | in_word[:-1] | (text_indices[1:] != text_indices[:-1])
    code_points = np.where(in_word, code_points, SPACE)[keep_mask]
    text_indices = text_indices[keep_mask]

    key_type = np.uint32 if len(texts) << bits <= 1 << 32 else np.uint64
    row_keys = (row_indices.astype(key_type) << bits)[text_indices]
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(max_ngram_length):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[offset:]
        ) * GOLDEN_RATIO
        within_text = text_indices[offset:] == text_indices[: len(hashes)]
        keys.append((row_keys[offset:] | (hashes >> (32 - bits)))[within_text])
    cells, counts = np.unique(np.concatenate(keys), return_counts=True)
    cells = cells.astype(np.int64)
    return cells >> bits, cells & ((1 << bits) - 1), counts


def _prediction(
    spark: SparkSession, model: LanguageModel, text_col: str, fields: Collection[str]
) -> Column:
    """Build a prediction struct column with the requested fields of ``PREDICTION_SCHEMA``."""
    broadcast_matrix = spark.sparkContext.broadcast(model.log_probabilities)
    languages = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    log_unseen = model.log_unseen
    max_ngram_length = model.longest_ngram
    bits = model.bucket_bits

    def predict(texts: pa.Array) -> pa.Array:
        rows, buckets, counts = count_ngrams(
            texts, np.arange(len(texts)), max_ngram_length, bits
        )

        def sum_per_text(weights: np.ndarray | int) -> np.ndarray:
            return np.bincount(rows, weights * counts, len(texts))

        log_likelihoods = np.column_stack(
            [sum_per_text(log_probs[buckets]) for log_probs in broadcast_matrix.value]
        )
        log_joint = log_likelihoods + log_priors
        best_index = log_joint.argmax(axis=1)
        ngram_totals = sum_per_text(1)
        unseen_ratio = (
            sum_per_text(broadcast_matrix.value[0][buckets] == 0) / ngram_totals
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = {
            "lang_pred": pa.array(languages).take(
                np.where(has_letter, best_index, len(languages) - 1)
            ),
            "score": has_letter
            / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1),
            "fit": log_likelihoods[np.arange(len(texts)), best_index] / ngram_totals
            + unseen_ratio * log_unseen[best_index],
            "unseen": unseen_ratio,
        }
        return pa.StructArray.from_arrays(
            [predictions[field] for field in fields], list(fields)
        )

    return apply_in_batches(
        predict,
        text_or_empty(text_col),
        ", ".join(f"{field} {PREDICTION_SCHEMA[field]}" for field in fields),
    )
