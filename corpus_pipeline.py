"""Prepare training data from raw documents: language ID, deduplication, PII redaction, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus tables.
All but the last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from claimgauge.llm.bpe import round_trip
from claimgauge.llm.expressions import word_count
from claimgauge.llm.language import (
    AcceptanceThresholds,
    fit_language_model,
    filter_by_language_confidence,
)
from claimgauge.llm.mixing import mix
from claimgauge.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from claimgauge.llm.pii import redact_pii
from claimgauge.llm.queries import (
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
    compute_production_rates,
    load_production_vocabulary,
    read_table,
    resolve_tokenizer_path,
)
from claimgauge.llm.stages import Stage, run_stages
from claimgauge.session import build_session
from claimgauge.sources.scratch import materialize_with_cleanup

ACCEPTANCE_CONFIG = AcceptanceThresholds()
SIMILARITY_CONFIG = SimilarityConfig()


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on ``lang`` and drop texts that are null, have no letters or match no known language.

    Unlabeled documents that pass the filter get the predicted label. If no document is labeled, no model can be
    trained, so the input is returned unchanged with a warning.
    """
    return filter_by_language_confidence(
        docs, fit_language_model(docs), ACCEPTANCE_CONFIG, label="lang"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest ID in each group.

    Documents with no words or a null ID are all retained. Duplicate rows collapse to a single row.
    """
    return drop_near_duplicates(docs, SIMILARITY_CONFIG)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    Null is treated as a separate source. Upsampled copies keep the original document ID.
    """
    return mix(docs, compute_production_rates(docs, word_count("text")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, token IDs and decoded text. Null or empty text produces no tokens."""
    tokenized_df = round_trip(docs, load_production_vocabulary())
    return tokenized_df.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("pii", redact),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized in the shared checkpoint directory and deleted once the next is written.
    """

    def apply_stages(stages: Sequence[tuple[str, Stage]]) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, apply_stages(upstream_stages), sf_dir)
        )

    return apply_stages(STAGES)


def get_stage_settings() -> dict[str, object]:
    """Return the settings that affect each stage's output, keyed by stage name."""
    vocabulary_hash = hashlib.sha256(
        resolve_tokenizer_path(VOCABULARY_FILE).read_bytes()
    ).hexdigest()
    return {
        "language_id": ACCEPTANCE_CONFIG,
        "near_dedup": SIMILARITY_CONFIG,
        "source_mix": SOURCE_WEIGHTS,
        "bpe": vocabulary_hash,
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Store every stage in a target folder, resuming an earlier run, and print each one's row count and folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a shared folder for the results of the stages")
    args = parser.parse_args(arguments)
    for result in run_stages(
        build_session(), STAGES, args.source, args.target, get_stage_settings()
    ):
        print(result.stage, result.rows, result.location, sep="\t")


if __name__ == "__main__":
    main()
