"""Enrich eligible claims with the dimensions of the monthly fact table.

Three lookups can fan out a claim: its programme's region, its price tier and its laboratory links.
The published figures count the claim once per combination of matches. Matches that would produce
identical rows are applied as a multiplier on the amounts instead of duplicating the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, greatest, lit, when

from claimgauge.columns import (
    MEASURE_COLUMNS,
    PATIENT_CLINIC_KEYS,
    SEGMENT_LABELS,
    SLICE_DIMENSIONS,
)
from claimgauge.functions.measures import cast_money
from claimgauge.operators.eligibility import (
    filter_by_claim_conditions,
    select_eligible,
    with_active_holding,
    with_finalization,
    with_service_month,
)
from claimgauge.operators.geography import with_region
from claimgauge.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    shuffle_hash_if_small,
    join_null_safe,
    join_lookup,
)
from claimgauge.operators.patients import with_patient
from claimgauge.operators.pricing import with_price_category, with_tier_rows
from claimgauge.operators.services import with_laboratory
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources

# Outer-joined lookup tables that grow with the business, mapped to their join key in the claims.
LARGE_LOOKUPS = {
    "record_services": "record_id",
    "patients": "patient_id",
    "companies": "company_id",
}

INSURED_KEYS = ("holding_id", "company_id", "patient_id")


def multiply_amount(amount_col: str, multiplier: Column) -> Column:
    """Multiply an amount, skipping the slow wide-decimal multiplication for the usual multiplier of 1."""
    return when(multiplier == 1, cast_money(amount_col)).otherwise(
        cast_money(col(amount_col) * multiplier)
    )


def prefilter_sources(claim_keys: DataFrame, sources: Sources) -> Sources:
    """Filter the large lookups to the keys of a small subset of claims. ``claim_keys`` is read several times.

    The lookups are filtered at scan time instead of being classified and shuffled in full. Each key's
    min/max range is pushed down to the scan, which skips the row groups of older records.
    """
    ranges = claim_keys.agg(
        *[array(F.min(key), F.max(key)).alias(key) for key in LARGE_LOOKUPS.values()]
    ).first()
    lookups = {}
    for name, key in LARGE_LOOKUPS.items():
        pruned_lookup = sources.table(name).filter(col(key).between(*ranges[key]))
        lookups[name] = join_lookup(
            pruned_lookup, claim_keys.select(key).distinct(), [key], "left_semi"
        )
    return sources.using(**lookups)


def sliced_claims(
    sources: Sources,
    settings: Settings,
    *,
    unique_lookups: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Return eligible claims with all six slice dimensions and their amounts scaled as in the fact table.

    With ``unique_lookups``, ambiguous lookups are deduplicated to one match, so each claim counts once.
    Set ``wide`` when using most columns but only ``finalized_month`` from the batch. It avoids one
    shuffle of the full claim rows at the cost of an extra scan of two id columns.
    """
    rules = settings.rules
    claims = with_region(
        _with_large_lookups(sources, settings, wide=wide),
        sources,
        rules,
        unique=unique_lookups,
    )
    claims = with_price_category(claims, sources, rules, unique=unique_lookups)
    if unique_lookups:
        return claims
    return _multiply_measures(
        claims, col("region_rows") * greatest("lab_links", lit(1))
    )


def count_lookup_matches(sources: Sources, settings: Settings) -> DataFrame:
    """Return eligible claims with ``region_rows``, ``tier_rows``, ``lab_rows`` and their product ``matches``."""
    title_counts = sources.regions.groupBy(col("title").alias("program_region")).count()
    claims = with_laboratory(
        select_eligible(sources, settings), sources, settings.rules
    )
    claims = with_tier_rows(
        join_lookup(claims, title_counts, ["program_region"]), sources, settings.rules
    )
    match_counts = {
        "region_rows": coalesce("count", lit(1)),
        "lab_rows": greatest("lab_links", lit(1)),
    }
    matches = col("region_rows") * col("tier_rows") * col("lab_rows")
    return claims.withColumns(match_counts).withColumn("matches", matches).drop("count")


def unsliced_claims(sources: Sources, settings: Settings) -> DataFrame:
    """Return claims with the same totals as :func:`sliced_claims`, skipping the patient, address and clinic slices."""
    return _multiply_measures(count_lookup_matches(sources, settings), col("matches"))


def _with_large_lookups(
    sources: Sources, settings: Settings, *, wide: bool
) -> DataFrame:
    """Return eligible claims enriched with batch, service, holding, employer and patient attributes.

    Holdings, companies and patients grow with the business, so joining each directly would shuffle the claims.
    They are joined to the distinct key combinations instead, and the result is joined to the claims once.
    """
    filtered_claims = filter_by_claim_conditions(sources.claims, settings)
    registries = sources.registries
    insured_ids = filtered_claims.select(*INSURED_KEYS)
    insured_lookup = with_patient(
        with_active_holding(insured_ids.distinct(), sources.holdings), sources, settings
    )
    dated_claims = with_finalization(
        filtered_claims, shuffle_hash_if_small(registries, registries, filtered_claims)
    )
    if wide and not fits_broadcast(registries) and not fits_broadcast(filtered_claims):
        claims = with_laboratory(
            with_service_month(filtered_claims), sources, settings.rules, dated_claims
        )
    else:
        claims = with_laboratory(dated_claims, sources, settings.rules)
    # A sort-merge join pays off for wide rows: sorted by client, they compress better in the next shuffle.
    insured_lookup = (
        insured_lookup
        if wide
        else shuffle_hash_if_small(insured_lookup, insured_ids, filtered_claims)
    )
    return join_null_safe(
        claims, broadcast_if_small(insured_lookup, insured_ids), INSURED_KEYS
    )


def _multiply_measures(claims: DataFrame, multiplier: Column) -> DataFrame:
    return claims.withColumns(
        {measure: multiply_amount(measure, multiplier) for measure in MEASURE_COLUMNS}
    )


def enriched_claims(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the claims that feed the fact table, with all their keys and lookup match counts.

    A claim has one row per price tier, ``tier_rows`` in total. Its amounts are multiplied by ``region_rows``, and by
    ``lab_links`` if it has any.
    """
    sources = Sources(spark, source_dir)
    return with_tier_rows(
        sliced_claims(sources, settings), sources, settings.rules
    ).select(
        "record_id",
        "holding_id",
        "holding_name",
        *PATIENT_CLINIC_KEYS,
        *SEGMENT_LABELS,
        "service_month",
        "finalized_month",
        *SLICE_DIMENSIONS,
        "region_source",
        "region_rows",
        "tier_rows",
        "lab_links",
        *MEASURE_COLUMNS,
    )
