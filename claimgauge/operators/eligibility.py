"""Claim eligibility rules for the average bill, and billing batch finalization dates."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from claimgauge.columns import MEASURE_COLUMNS
from claimgauge.functions.dates import finalized_at, is_on_time, trunc_to_month
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources


def claim_conditions(settings: Settings) -> dict[str, Column]:
    """Return the eligibility predicates on claim columns, keyed by rule name. A null value fails its rule."""
    return {
        "date": col("service_date") >= lit(settings.history_start),
        "accounting": col("accounting_type").isin(*settings.rules.accounting_types),
        "contract": col("contract_type").isin(*settings.rules.contract_types),
    }


def finalization(registries: DataFrame) -> DataFrame:
    """Add ``finalized_date`` and ``finalized_month`` to each billing batch."""
    finalized_date = finalized_at().cast("date")
    return registries.withColumns(
        {
            "finalized_date": finalized_date,
            "finalized_month": trunc_to_month(finalized_date),
        }
    )


def with_service_month(claims: DataFrame) -> DataFrame:
    return claims.withColumn("service_month", trunc_to_month("service_date"))


def with_service_year(claims: DataFrame) -> DataFrame:
    """Add ``service_year``, dropping claims with a null service date."""
    return claims.filter(col("service_date").isNotNull()).withColumn(
        "service_year", year("service_date")
    )


def with_finalization(claims: DataFrame, registries: DataFrame) -> DataFrame:
    """Add ``service_month`` and the batch's timestamps and finalization, dropping claims with no matching batch."""
    return with_service_month(claims).join(finalization(registries), "registry_id")


def filter_by_claim_conditions(claims: DataFrame, settings: Settings) -> DataFrame:
    """Keep the claims that satisfy every predicate in :func:`claim_conditions`."""
    return claims.filter(reduce(and_, claim_conditions(settings).values()))


def select_active_holdings(holdings: DataFrame) -> DataFrame:
    """Return holding ids and sizes, excluding test clients, partner holdings and rows where either flag is null."""
    return holdings.filter(~col("exclude_from_all") & ~col("partnership")).select(
        "holding_id", "holding_size"
    )


def with_active_holding(df: DataFrame, holdings: DataFrame) -> DataFrame:
    """Keep the rows that belong to active holdings and add ``holding_size``."""
    return df.join(select_active_holdings(holdings), "holding_id")


def select_eligible(sources: Sources, settings: Settings) -> DataFrame:
    """Return eligible claims with their service month, finalization and holding size. Duplicates are preserved."""
    claims = with_finalization(
        filter_by_claim_conditions(sources.claims, settings), sources.registries
    )
    return with_active_holding(claims, sources.holdings)


def eligible_claims(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the claims eligible for the average bill, with their service and finalization months.

    A claim is eligible if it is recent enough, belongs to business whose risk the insurer carries, and has a
    known billing batch and an active holding.
    """
    return select_eligible(Sources(spark, source_dir), settings).select(
        "record_id",
        "registry_id",
        "holding_id",
        "patient_id",
        "clinic_id",
        "service_month",
        "finalized_month",
        is_on_time(settings.grace_months).alias("on_time"),
        *MEASURE_COLUMNS,
    )
