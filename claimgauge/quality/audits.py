"""Audits of how fact table logic affects the metrics: join fan-out, region fallbacks and age band drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, when

from claimgauge.functions.classify import age_band, age_years, region_code
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.groups import explode_scenarios
from claimgauge.functions.measures import (
    count_distinct_pairs,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from claimgauge.operators.eligibility import with_service_year
from claimgauge.operators.enrichment import count_lookup_matches, multiply_amount
from claimgauge.operators.geography import clinic_groups, program_groups
from claimgauge.operators.joins import join_lookup
from claimgauge.operators.lookups import select_unambiguous_values
from claimgauge.operators.patients import with_patient
from claimgauge.operators.periods import aggregate_by_period, rolling_year_periods
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources


def fanout_by_clinic(sources: Sources, settings: Settings) -> DataFrame:
    """Return billed and counted loss for each clinic and month where lookup fan-out duplicates a claim."""
    lookups = ("region", "tier", "lab")
    return (
        count_lookup_matches(sources, settings)
        .groupBy("service_month", "clinic_id")
        .agg(
            count("*").alias("claim_rows"),
            *[
                count_if(col(f"{name}_rows") > 1).alias(f"{name}_repeats")
                for name in lookups
            ],
            sum_or_zero("loss").alias("billed_loss"),
            sum_or_zero(multiply_amount("loss", col("matches"))).alias("counted_loss"),
        )
        .filter(greatest(*[f"{name}_repeats" for name in lookups]) > 0)
    )


def fanout_in_series(sources: Sources, settings: Settings) -> DataFrame:
    """Compute the rolling series for both scenarios, with fan-out (counted) and without it (billed)."""
    claims = count_lookup_matches(sources, settings).withColumns(
        {
            "on_time": is_on_time(settings.grace_months),
            "counted_loss": multiply_amount("loss", col("matches")),
            "billed_loss": col("loss"),
        }
    )
    periods = rolling_year_periods(settings.report_months)
    scenarios = explode_scenarios(col("on_time"))
    totals = aggregate_by_period(
        claims,
        periods,
        ["on_time"],
        measures=["counted_loss", "billed_loss"],
        regroup=[scenarios],
    )
    return totals.withColumns(
        {
            "counted_avg_bill": safe_divide("counted_loss", "pairs"),
            "billed_avg_bill": safe_divide("billed_loss", "pairs"),
            "bill_ratio": safe_divide("counted_loss", "billed_loss"),
        }
    )


def region_agreement(sources: Sources, settings: Settings) -> DataFrame:
    """Aggregate claim count, pairs and loss by combination of program, clinic and address region codes."""
    programs = select_unambiguous_values(
        program_groups(sources.regions), "program_region", "program_group"
    )

    def to_region_code(group_column: str) -> Column:
        return when(
            col(group_column).isNotNull(),
            coalesce_zero(region_code(col(group_column), settings.rules)),
        )

    claims = join_lookup(
        with_patient(sources.claims, sources, settings), programs, ["program_region"]
    )
    return (
        join_lookup(claims, clinic_groups(sources), ["clinic_id"])
        .withColumns(
            {
                "program_code": to_region_code("program_group"),
                "clinic_code": to_region_code("clinic_group"),
            }
        )
        .groupBy("program_code", "clinic_code", "address_code")
        .agg(
            count("*").alias("claim_rows"),
            count_distinct_pairs().alias("pairs"),
            sum_or_zero("loss").alias("loss"),
        )
    )


def age_band_transitions(
    claims: DataFrame, patients: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate pairs and loss by year, age band on the service date and age band on the run date."""
    as_of_dates = {
        "band_at_service": col("service_date"),
        "band_at_run": settings.run_date,
    }
    return (
        with_service_year(claims.filter(settings.closed_months.cover("service_date")))
        .join(patients, "patient_id", "left")
        .withColumns(
            {
                name: age_band(age_years("birth_date", as_of), settings.rules)
                for name, as_of in as_of_dates.items()
            }
        )
        .groupBy("service_year", *as_of_dates)
        .agg(count_distinct_pairs().alias("pairs"), sum_or_zero("loss").alias("loss"))
        .withColumn("avg_bill", safe_divide("loss", "pairs"))
    )


def lookup_fanout_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report where lookup fan-out double-counts loss in the fact table, and by how much."""
    return fanout_by_clinic(Sources(spark, source_dir), settings)


def avg_bill_fanout_impact(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much lookup fan-out inflates the headline series in each month."""
    return fanout_in_series(Sources(spark, source_dir), settings)


def region_source_agreement(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often program, clinic and address disagree on the region, to assess the fallback rules.

    The code is null if a source maps to no group or to multiple groups, and 0 if it maps to an unknown group.
    """
    return region_agreement(Sources(spark, source_dir), settings)


def age_band_drift(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the historical cost that changes age band because age uses the run date, not the service date."""
    sources = Sources(spark, source_dir)
    return age_band_transitions(sources.claims, sources.patients, settings)
