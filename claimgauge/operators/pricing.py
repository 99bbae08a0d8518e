"""Price categories per clinic, or per price list for chains that are rated at that level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from claimgauge.functions.classify import first_match, price_tier
from claimgauge.operators.joins import broadcast_if_small, join_lookup
from claimgauge.rules import Rules
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources


def _is_chain(rules: Rules) -> Column:
    return col("clinic_id").isin([chain.clinic_id for chain in rules.chains])


def _fallback_tier(rules: Rules) -> Column:
    """Return the default tier for a missing rating, or null for a chain that defines no default."""
    chain_tier = first_match(
        (col("clinic_id") == chain.clinic_id, chain.unrated_tier)
        for chain in rules.chains
    )
    return chain_tier.otherwise(rules.unrated_tier)


def with_rated_list(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the ``rated_list`` join key: the price list ID for chains and 0 for other clinics, so one join covers both."""
    return df.withColumn(
        "rated_list", when(_is_chain(rules), col("pricelist_id")).otherwise(0)
    )


def _with_rating(
    claims: DataFrame, ratings: DataFrame, sources: Sources, rules: Rules
) -> DataFrame:
    lookup = broadcast_if_small(
        with_rated_list(ratings, rules).drop("pricelist_id"), sources.pricelist_groups
    )
    return join_lookup(
        with_rated_list(claims, rules), lookup, ["clinic_id", "rated_list"]
    ).drop("rated_list")


def pricelist_ratings(sources: Sources, rules: Rules) -> DataFrame:
    """Return each clinic's price lists with the ``tier`` of every cluster they belong to (null if unknown)."""
    pricelists = sources.pricelist_groups.filter(col("clinic_id").isNotNull())
    clustered = pricelists.join(sources.group_clusters, "group_id", "left")
    return clustered.select(
        "clinic_id",
        "pricelist_id",
        price_tier(col("cluster_title"), rules).alias("tier"),
    )


def price_tiers(sources: Sources, rules: Rules) -> DataFrame:
    """Return the distinct tiers per clinic, or per price list for chains. Either may have multiple tiers."""
    return (
        pricelist_ratings(sources, rules)
        .select(
            "clinic_id",
            when(_is_chain(rules), col("pricelist_id")).alias("pricelist_id"),
            coalesce("tier", _fallback_tier(rules)).alias("tier"),
        )
        .distinct()
    )


def with_price_category(
    claims: DataFrame, sources: Sources, rules: Rules, *, unique: bool = False
) -> DataFrame:
    """Add ``price_category``. Claims fan out to one row per tier, unless ``unique`` selects the minimum tier."""
    tiers = price_tiers(sources, rules)
    if unique:
        tiers = tiers.groupBy("clinic_id", "pricelist_id").agg(
            F.min("tier").alias("tier")
        )
    category = coalesce("tier", _fallback_tier(rules), lit(rules.unrated_tier))
    return (
        _with_rating(claims, tiers, sources, rules)
        .withColumn("price_category", category)
        .drop("tier")
    )


def with_tier_rows(claims: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Add ``tier_rows``, the number of rows :func:`with_price_category` would produce for each claim."""
    counts = (
        price_tiers(sources, rules)
        .groupBy("clinic_id", "pricelist_id")
        .agg(count("*").alias("tier_rows"))
    )
    return _with_rating(claims, counts, sources, rules).withColumn(
        "tier_rows", coalesce("tier_rows", lit(1))
    )


def clinic_price_tiers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive the price tiers of each clinic, and of each price list for the chains rated per list."""
    return price_tiers(Sources(spark, source_dir), settings.rules)


def claim_price_category(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each claim the price category of its price list or clinic, with one row per tier.

    No claims are dropped: those at unrated clinics get the default category.
    """
    sources = Sources(spark, source_dir)
    categorized = with_price_category(sources.claims, sources, settings.rules)
    return categorized.select(
        "record_id", "clinic_id", "pricelist_id", "price_category"
    )
