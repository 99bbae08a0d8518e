"""Region group classification from address text, covering spellings and towns that fixed substring rules miss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    upper,
)

from claimgauge.functions.classify import region_code
from claimgauge.operators.joins import join_lookup
from claimgauge.operators.lookups import select_unambiguous_values
from claimgauge.rules import Rules
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources

HOLDOUT_MODULUS = 5

# Map Latin homoglyphs of Cyrillic letters, and letters with often-omitted diacritics, to their canonical forms.
HOMOGLYPHS = "abcehkmoptxyёй"
HOMOGLYPH_REPLACEMENTS = "авсенкмортхуеи"

# A word's confidence is its count in the region / (its total count + smoothing), which down-weights rare words.
CONFIDENCE_SMOOTHING = 1.0


def tokenize_address(address_col: str) -> Column:
    """Split a full address into distinct lowercase words with homoglyphs normalized."""
    normalized = translate(
        regexp_replace(lower(upper(address_col)), r"\p{M}", ""),
        HOMOGLYPHS,
        HOMOGLYPH_REPLACEMENTS,
    )
    return array_distinct(regexp_extract_all(normalized, lit(r"\p{L}+"), 0))


def derive_region_labels(
    claims: DataFrame, regions: DataFrame, rules: Rules
) -> DataFrame:
    """Return ``known_region`` for patients whose insurance programmes all map to the same region group."""
    region_codes = regions.select(
        col("title").alias("program_region"),
        region_code(col("group_title"), rules).alias("known_region"),
    )
    return select_unambiguous_values(
        claims.join(region_codes, "program_region"), "patient_id", "known_region"
    )


def fit_word_votes(training: DataFrame) -> DataFrame:
    """Compute a ``vote`` (most frequent region and its confidence) for each word in the labelled addresses."""
    counts = (
        training.select(explode("words").alias("word"), "known_region")
        .groupBy("word", "known_region")
        .count()
    )
    top_region = F.max(struct("count", "known_region"))
    confidence = top_region["count"] / (F.sum("count") + CONFIDENCE_SMOOTHING)
    vote = struct(
        confidence.alias("confidence"), top_region["known_region"].alias("region")
    )
    return counts.groupBy("word").agg(vote.alias("vote"))


def predict_regions(
    patients: DataFrame,
    word_votes: DataFrame,
    keep_cols: Sequence[str],
    default_region: int,
) -> DataFrame:
    """Predict each address's region from its highest-confidence word, as in a decision list (Yarowsky, 1994).

    A single town or region name is decisive, whereas summing over all words would let street names
    outweigh it. Falls back to ``default_region`` if no word has a confidence above 0.5.
    """
    confident_votes = word_votes.filter(col("vote.confidence") > 0.5)
    patient_words = patients.select(*keep_cols, explode_outer("words").alias("word"))
    predicted = coalesce(F.max("vote")["region"], lit(default_region))
    return (
        join_lookup(patient_words, confident_votes, ["word"])
        .groupBy(*keep_cols)
        .agg(predicted.alias("predicted_region"))
    )


def address_region_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each patient's region group from their address text.

    Labels are derived from insurance programmes. Every fifth patient is excluded from training and
    flagged ``held_out``, so that accuracy can be evaluated from the output.
    """
    sources = Sources(spark, source_dir)
    rules = settings.rules
    patients = materialize(
        sources.patients.filter(col("address") != "")
        .join(
            derive_region_labels(sources.claims, sources.regions, rules),
            "patient_id",
            "left",
        )
        .select(
            "patient_id",
            "known_region",
            (col("patient_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            tokenize_address("address").alias("words"),
        )
    )
    word_votes = fit_word_votes(
        patients.filter(col("known_region").isNotNull() & ~col("held_out"))
    )
    return predict_regions(
        patients,
        word_votes,
        ["patient_id", "known_region", "held_out"],
        rules.region_groups[-1].code,
    )
