"""Low-cost approximations for exploratory analysis: mergeable sketches, quantiles and pair sampling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.functions.groups import SLICE_KEYS, explode_slices
from claimgauge.functions.measures import MONEY_TYPE, safe_divide, total, sum_or_zero
from claimgauge.months import MonthRange
from claimgauge.operators.eligibility import with_service_month, with_service_year
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.rolling import with_report_months
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.schemas import SOURCE_SCHEMAS
from claimgauge.sources.stored import TableSpec, get_target_folder
from claimgauge.sources.tables import Sources

# A HyperLogLog sketch of 2**14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
SUMMARY_SLICES = ("clinic_id", "service_type_id")

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
FIRST_ROUNDED_AMOUNT = Decimal(10**13)
PRICE_PERCENTILES = (10, 50, 90, 99)

SAMPLE_RESOLUTION = 1 << 32

MONTHLY_SUMMARIES = TableSpec(
    "monthly_pair_sketches",
    {
        "service_month": "date",
        "clinic_id": "bigint",
        "service_type_id": "int",
        "loss": MONEY_TYPE,
        "sketch": "binary",
    },
)
SAMPLED_CLAIMS = TableSpec("sampled_claims", SOURCE_SCHEMAS["claims"])


def pair_hash(seed: int = 0) -> Column:
    """Hash the patient-clinic pair. The null flags are needed because ``xxhash64`` skips null arguments."""
    return xxhash64(
        lit(seed).cast("bigint"),
        *PATIENT_CLINIC_KEYS,
        *[isnull(column) for column in PATIENT_CLINIC_KEYS],
    )


def build_monthly_summaries(claims: DataFrame) -> DataFrame:
    """Compute the exact loss and an HLL sketch of pairs per service month, clinic and service type."""
    return (
        with_service_month(claims.filter(col("service_date").isNotNull()))
        .groupBy("service_month", *SUMMARY_SLICES)
        .agg(
            sum_or_zero("loss").alias("loss"),
            hll_sketch_agg(pair_hash(), SKETCH_LOG_SIZE).alias("sketch"),
        )
    )


def estimate_rolling_bills(
    summaries: DataFrame, report_months: MonthRange
) -> DataFrame:
    """Estimate rolling-year average bills, pre-aggregating summaries by slice to limit row explosion."""
    merge_aggs = [total("loss").alias("loss"), hll_union_agg("sketch").alias("sketch")]
    slices = summaries.select("*", inline(explode_slices(SUMMARY_SLICES)))
    monthly = slices.groupBy("service_month", *SLICE_KEYS).agg(*merge_aggs)
    return (
        with_report_months(monthly, report_months)
        .groupBy("report_month", *SLICE_KEYS)
        .agg(*merge_aggs)
        .withColumn("approx_pairs", hll_sketch_estimate("sketch"))
        .withColumn("approx_avg_bill", safe_divide("loss", "approx_pairs"))
        .drop("sketch")
    )


def estimate_price_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate quantiles of positive losses per year and service type, at clinic and network grain.

    Each estimate is an actual billed amount. The quantile sketch uses doubles with 15 digits of precision, so
    larger estimates are joined back to the group's few large losses to recover the exact value.
    """
    network_keys = ["service_year", "service_type_id"]
    group_keys = [*network_keys, "grain", "clinic_id"]
    probabilities = [percent / 100 for percent in PRICE_PERCENTILES]
    positive_claims = with_service_year(claims.filter(col("loss") > 0)).withColumn(
        "rough", col("loss").cast("double")
    )

    def aggregate_by_grain(
        df: DataFrame, keys: list[str], *aggregates: Column
    ) -> DataFrame:
        grain = (
            when(grouping("clinic_id") == 1, "network")
            .otherwise("clinic")
            .alias("grain")
        )
        return df.groupingSets([[*keys, "clinic_id"], keys], *keys, "clinic_id").agg(
            grain, *aggregates
        )

    quantiles = percentile_approx("rough", probabilities, QUANTILE_ACCURACY).alias(
        "quantiles"
    )
    estimates = aggregate_by_grain(
        positive_claims, network_keys, count("*").alias("claim_rows"), quantiles
    )
    estimates = estimates.select(
        *group_keys, "claim_rows", posexplode("quantiles").alias("place", "rough")
    )
    large_losses = positive_claims.filter(col("loss") >= FIRST_ROUNDED_AMOUNT)
    large_losses = aggregate_by_grain(
        large_losses, [*network_keys, "rough"], F.min("loss").alias("loss")
    )
    amount = coalesce("loss", col("rough").try_cast(SOURCE_SCHEMAS["claims"]["loss"]))
    pivot_aggs = [
        F.max(when(col("place") == i, amount)).alias(f"p{percent}")
        for i, percent in enumerate(PRICE_PERCENTILES)
    ]
    return (
        join_null_safe(estimates, large_losses, [*group_keys, "rough"], "left")
        .groupBy(*group_keys, "claim_rows")
        .agg(*pivot_aggs)
    )


def sample_pairs(claims: DataFrame, rate: float, seed: int) -> DataFrame:
    """Sample pairs deterministically by hash at the given ``rate`` and return all their claims."""
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, not {rate}")
    return claims.filter(
        pmod(pair_hash(seed), SAMPLE_RESOLUTION) < int(rate * SAMPLE_RESOLUTION)
    )


def approx_rolling_avg_bill(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write compact, mergeable monthly summaries and estimate rolling average bills from them alone."""
    summaries = build_monthly_summaries(Sources(spark, source_dir).claims)
    target_table = MONTHLY_SUMMARIES.at(get_target_folder(spark, settings)).overwrite(
        summaries
    )
    return estimate_rolling_bills(target_table.read(), settings.report_months)


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate yearly service price quantiles for each clinic and the whole network."""
    return estimate_price_quantiles(Sources(spark, source_dir).claims)


def pair_sample(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write the claims for a reproducible sample of pairs and return totals for each sampled pair.

    Sampled pairs keep all their claims, so average bills from the sample estimate those of the full dataset.
    """
    claims = sample_pairs(Sources(spark, source_dir).claims, rate, seed)
    target_table = SAMPLED_CLAIMS.at(get_target_folder(spark, settings)).overwrite(
        claims
    )
    return (
        target_table.read()
        .groupBy(*PATIENT_CLINIC_KEYS)
        .agg(count("*").alias("claim_rows"), sum_or_zero("loss").alias("loss"))
    )
