"""Hard negatives for contrastive training: rows of another label that score almost as high as an anchor's positives.

Vectors are quantized to integers so that scores and ties are exact. The positive and negative searches both use an
inverted multi-index and stop only once the result is provably exact, so they match a brute-force comparison of every
anchor with every row. Pruning depends on the data: if the embeddings are not clustered, the bounds prune little.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    collect_set,
    expr,
    floor,
    isnotnull,
    lit,
    transform,
)

from claimgauge.llm.expressions import build_struct
from claimgauge.llm.multi_index import IndexConfig, build_multi_index
from claimgauge.llm.window_search import SearchCriteria, search_top_k_per_window
from claimgauge.session import SHUFFLE_CLEANUP_CONF, configured
from claimgauge.sources.scratch import materialize, materialize_with_cleanup

# Inner products fit in a long if both vectors have a squared norm below this limit.
SCORE_LIMIT = 1 << 62


@dataclass(frozen=True)
class MiningConfig:
    """Each anchor gets its top ``positives`` with the same label, and each positive its top ``negatives`` with another.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score: lower is too easy, and
    higher is likely to be a mislabelled positive. Each component ``x`` is quantized to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    layout: IndexConfig = IndexConfig()


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return training triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the two inner products.

    Reads only ``vec_id``, ``embedding``, the integer ``label`` and the columns that ``is_anchor`` references. Results
    are ranked by descending score, with ties broken by the smaller id. A row is excluded if its id, label or vector is
    null, if a component is null or not finite, or if its scores could overflow a long. Shorter vectors are zero-padded.
    Rows that share an id are deduplicated, keeping the smallest (label, vector) pair. A positive that scores below
    zero gets no negatives, and empty input returns no rows.
    """

    def mine_triplets() -> DataFrame:
        quantized = materialize(
            _quantize_embeddings(embeddings, is_anchor, config.scale)
        )
        index = build_multi_index(
            materialize(_drop_excess_duplicates(quantized.drop("is_anchor"), config)),
            config.layout,
        )
        anchors = quantized.filter("is_anchor").drop("is_anchor")
        full_range = array(
            _build_score_range(lit(0), lit(-SCORE_LIMIT), lit(SCORE_LIMIT))
        )
        positives = search_top_k_per_window(
            index,
            anchors.withColumn("windows", full_range),
            SearchCriteria(config.positives, True),
        )
        negative_queries = anchors.join(
            _build_negative_score_ranges(positives, config), "vec_id"
        )
        negatives = search_top_k_per_window(
            index, negative_queries, SearchCriteria(config.negatives, False)
        )
        pairs = positives.select("request_id", "score", "vec_id").toDF(
            "anchor_id", "positive_score", "positive_id"
        )
        negatives = negatives.toDF(
            "anchor_id", "positive_score", "negative_id", "negative_score", "rank"
        )
        triplets = pairs.join(negatives, ["anchor_id", "positive_score"])
        return triplets.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )

    with configured(embeddings.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_with_cleanup(embeddings.sparkSession, mine_triplets)


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # Null, infinite and NaN components propagate to the norm, so the filter below drops those rows.
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid = embeddings.filter(
        isnotnull("vec_id") & isnotnull("label") & (squared_norm < SCORE_LIMIT)
    )
    row = build_struct(
        label=col("label").cast("long"), vector=transform(scaled, lambda x: floor(x))
    )
    quantized = valid.select(
        col("vec_id").cast("long").alias("vec_id"),
        row.alias("row"),
        is_anchor.alias("is_anchor"),
    )
    deduplicated = quantized.groupBy("vec_id").agg(
        F.min("row").alias("row"), bool_or("is_anchor").alias("is_anchor")
    )
    return deduplicated.select("vec_id", "row.*", "is_anchor")


def _drop_excess_duplicates(df: DataFrame, config: MiningConfig) -> DataFrame:
    """Keep only the smallest few ids per label and vector. Duplicates always tie, so the rest cannot reach the top k.

    Each task applies the limit before the shuffle, so a large group of duplicates never lands in one partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy("label", "vector").orderBy("vec_id")
    )
    max_copies = max(config.positives + 1, config.negatives)
    return (
        df.withColumn("place", row_number)
        .filter(col("place") <= max_copies)
        .drop("place")
    )


def _build_negative_score_ranges(
    positives: DataFrame, config: MiningConfig
) -> DataFrame:
    """Return each anchor's score ranges for negatives (``windows``), one per distinct score of its positives."""
    decimal_score = "CAST(score AS decimal(19))"
    low = expr(f"({decimal_score} * {config.low_percent} + 99) DIV 100")
    high = expr(f"{decimal_score} * {config.high_percent} DIV 100")
    by_anchor = positives.filter((col("score") >= 0) & (low <= high)).groupBy(
        col("request_id").alias("vec_id")
    )
    return by_anchor.agg(
        collect_set(_build_score_range(col("score"), low, high)).alias("windows")
    )


def _build_score_range(key: Column, low: Column, high: Column) -> Column:
    return build_struct(key=key.cast("long"), low=low, high=high)
