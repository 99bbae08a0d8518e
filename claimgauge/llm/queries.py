"""Jobs that run the operators with production settings over a directory of corpus tables.

Each job processes its full input table and returns one row per document or neighbour. For large outputs,
such as tokens or spans, the job returns counts and digests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
    xxhash64,
)

from claimgauge.llm import bpe, byte_bpe, mixing
from claimgauge.llm.chat import format_messages, build_transcripts
from claimgauge.llm.expressions import word_count
from claimgauge.llm.language import fit_language_model, identify_languages
from claimgauge.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from claimgauge.llm.negatives import mine_hard_negatives
from claimgauge.llm.neighbours import build_index, find_nearest_neighbours
from claimgauge.llm.pii import BASE_PII_TYPES, detect_pii
from claimgauge.llm.quality import fit_quality_model, score_quality
from claimgauge.llm.repair import repair_conversations
from claimgauge.llm.sharding import assign_shards
from claimgauge.llm.vocabulary import Vocabulary, load_vocabulary
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.scratch import materialize

VOCABULARY_FILE = "word_bpe_49k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
# Storage overhead per document in bytes, excluding its text.
RECORD_OVERHEAD = 16


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the file's path under ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def load_production_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return load_vocabulary(resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))


def compute_production_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute sampling rates with round-robin source weights of 1, 2 and 3.

    The total budget equals the corpus size, and no source is repeated more than three times.
    """
    return mixing.compute_sampling_rates(
        mixing.with_round_robin_weights(
            mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
        )
    )


def mine_production_negatives(
    embeddings: DataFrame, anchor_every: int = 50
) -> DataFrame:
    """Mine three hard negatives for each of five positives per anchor (ids divisible by ``anchor_every``)."""
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training for evaluation."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of its email, IP, card and phone spans."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*type_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_types = [pii_type.name for pii_type in BASE_PII_TYPES]
    return detect_pii(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ),
        sha2(format_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max(col("spans")["score"]).alias("top_score"),
    )


def embedding_neighbours(
    spark: SparkSession, source_dir: str, query_every: int = 100
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by ``query_every``."""
    vectors = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0)
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, source_dir, "documents"),
        load_production_vocabulary(tokenizer_dir),
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serialize each conversation as canonical JSON. Tool calls are validated against the ``tools`` table if it exists."""
    tools_path = HadoopPath(spark, source_dir) / "tools.parquet"
    tool_schemas = spark.read.schema("name string, parameters string").parquet(
        *[str(tools_path)] * tools_path.exists()
    )
    return build_transcripts(
        format_messages(read_table(spark, source_dir, "conversations"), tool_schemas)
    )


def duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near duplicates into connected components, using 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, source_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def shard_manifest(
    spark: SparkSession, source_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts adjacent.

    Boundaries depend on byte sizes, so assignments are not stable when a shard is added and ``grown_shard`` is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        xxhash64(text_bytes).alias("text_hash"),
    )
    assignments = assign_shards(
        materialize(doc_metadata),
        num_shards,
        col("size"),
        col("text_hash"),
        col("doc_id"),
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality. A quarter of the labels are held out from training for evaluation."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target size."""
    docs = read_table(spark, source_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    mixed_df = mixing.with_copy_counts(
        doc_sizes, compute_production_rates(doc_sizes, col("size"))
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from all embeddings."""
    return mine_production_negatives(read_table(spark, source_dir, "embeddings"))


def byte_token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and the digests of its packed ids and decoded bytes."""
    ranks = byte_bpe.load_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return byte_bpe.round_trip(
        read_table(spark, source_dir, "documents"), ranks
    ).select(
        "doc_id",
        (length("packed_ids") / byte_bpe.PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repaired_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each conversation with its validation errors and the turns remaining after a minimum-cost repair."""
    return repair_conversations(read_table(spark, source_dir, "conversations"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
