"""Drivers of change in the rolling average bill: prices, clinic mix, utilization and patient-clinic pair turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, when

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.measures import (
    cast_money_or_zero,
    coalesce_zero,
    safe_divide,
    total,
)
from claimgauge.months import MONTHS_IN_YEAR, MonthRange, shift_month
from claimgauge.operators.eligibility import with_service_month, with_service_year
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.periods import (
    Period,
    aggregate_by_period,
    rolling_year_periods,
)
from claimgauge.operators.rolling import covered_months
from claimgauge.operators.services import select_single_service_claims
from claimgauge.plans.method import inflation_factor
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources


def decompose_mix_and_rate(
    on_time_losses: DataFrame, report_months: MonthRange
) -> DataFrame:
    """Decompose the year-over-year change in the average bill into additive rate, mix, entry and exit effects."""
    periods = [
        Period(
            {"report_month": month},
            {
                "": MonthRange.year_ending(month),
                "prior_": MonthRange.year_ending(shift_month(month, -MONTHS_IN_YEAR)),
            },
        )
        for month in report_months
    ]
    clinic_totals = aggregate_by_period(
        on_time_losses, periods, ["clinic_id"], pair=["patient_id"]
    )
    is_active = col("pairs") > 0
    was_active = col("prior_pairs") > 0
    loss = coalesce_zero("loss")
    prior_loss = coalesce_zero("prior_loss")
    repriced_loss = col("prior_pairs") * safe_divide(loss, "pairs")

    def avg_per_pair(
        amount: Column, clinic_filter: Column, pairs_column: str
    ) -> Column:
        return safe_divide(
            coalesce_zero(F.sum(when(clinic_filter, amount))), F.sum(pairs_column)
        )

    avg_bill_at_prior_mix = avg_per_pair(
        repriced_loss, is_active & was_active, "prior_pairs"
    )
    effects = clinic_totals.groupBy("report_month").agg(
        avg_per_pair(loss, is_active, "pairs").alias("avg_bill"),
        avg_per_pair(prior_loss, was_active, "prior_pairs").alias("prior_avg_bill"),
        (
            avg_bill_at_prior_mix
            - avg_per_pair(prior_loss, is_active & was_active, "prior_pairs")
        ).alias("rate_effect"),
        (
            avg_per_pair(loss, is_active & was_active, "pairs") - avg_bill_at_prior_mix
        ).alias("mix_effect"),
        avg_per_pair(loss, ~was_active, "pairs").alias("entry_effect"),
        avg_per_pair(-prior_loss, ~is_active, "prior_pairs").alias("exit_effect"),
    )
    has_prior_report = col("report_month") >= lit(
        shift_month(report_months.first, MONTHS_IN_YEAR)
    )
    return effects.filter(has_prior_report).dropna(
        subset=["avg_bill", "prior_avg_bill"]
    )


def compute_utilization_factors(
    claims: DataFrame, report_months: MonthRange
) -> DataFrame:
    """Compute exact rolling pair, visit and service counts per service type, with frequency and severity ratios."""
    group_keys = ["service_type_id"]
    periods = rolling_year_periods(report_months)
    claims_in_range = claims.filter(covered_months(report_months).cover("service_date"))
    # Each visit falls in a single month, so visit counts are additive across months, like loss.
    visits = claims_in_range.groupBy(
        *group_keys, *PATIENT_CLINIC_KEYS, "service_date"
    ).agg(total("loss").alias("loss"), lit(1).alias("visits"))
    visit_totals = aggregate_by_period(
        with_service_month(visits), periods, group_keys, measures=["loss", "visits"]
    )
    record_counts = aggregate_by_period(
        with_service_month(claims_in_range),
        periods,
        group_keys,
        measures=[],
        pair=["record_id"],
    )
    return (
        join_null_safe(
            visit_totals,
            record_counts.withColumnRenamed("pairs", "services"),
            ["report_month", *group_keys],
        )
        .withColumns(
            {"visits": col("visits").cast("bigint"), "loss": cast_money_or_zero("loss")}
        )
        .select(
            "report_month",
            *group_keys,
            "pairs",
            "visits",
            "services",
            "loss",
            safe_divide("visits", "pairs").alias("visits_per_pair"),
            safe_divide("services", "visits").alias("services_per_visit"),
            safe_divide("loss", "services").alias("loss_per_service"),
        )
    )


def compute_pair_turnover(claims: DataFrame, settings: Settings) -> DataFrame:
    """Count new, returned and lapsed pairs per clinic and rolling year, using differences of distinct counts."""
    start = settings.history_start
    periods = [
        Period(
            {"report_month": month},
            {
                "active_": MonthRange.year_ending(month),
                "previous_": MonthRange.year_before(month),
                "either_": MonthRange(MonthRange.year_before(month).first, month),
                "ever_": MonthRange(start, month),
                "ever_before_": MonthRange(start, shift_month(month, -1)),
            },
        )
        for month in settings.report_months
    ]
    claims_in_range = with_service_month(
        claims.filter(col("service_date") >= lit(start))
    )
    active_pairs, previous_pairs, union_pairs = (
        col(f"{span}_pairs") for span in ("active", "previous", "either")
    )
    new_pairs = col("ever_pairs") - col("ever_before_pairs")
    return (
        aggregate_by_period(
            claims_in_range, periods, ["clinic_id"], measures=[], pair=["patient_id"]
        )
        .filter(union_pairs > 0)
        .select(
            "report_month",
            "clinic_id",
            "active_pairs",
            new_pairs.alias("new_pairs"),
            (union_pairs - previous_pairs - new_pairs).alias("returned_pairs"),
            (union_pairs - active_pairs).alias("lapsed_pairs"),
        )
    )


def price_index(
    claims: DataFrame, record_services: DataFrame, settings: Settings
) -> DataFrame:
    """Compute a year-over-year Laspeyres price index per service type, weighted by prior-year quantities."""
    item_keys = ["service_type_id", "clinic_id", "service_id"]
    closed_month_claims = with_service_year(
        claims.filter(settings.closed_months.cover("service_date"))
    )
    prior_year_window = (
        Window.partitionBy(*item_keys).orderBy("service_year").rangeBetween(-1, -1)
    )
    return (
        select_single_service_claims(closed_month_claims, record_services)
        .groupBy(*item_keys, "service_year")
        .agg(count("*").alias("quantity"), total("loss").alias("loss"))
        .withColumns(
            {
                f"prior_{name}": first(name).over(prior_year_window)
                for name in ("quantity", "loss")
            }
        )
        .filter(col("prior_quantity").isNotNull())
        .groupBy("service_year", "service_type_id")
        .agg(
            count("*").alias("matched_items"),
            F.sum(safe_divide("loss", "quantity") * col("prior_quantity")).alias(
                "repriced"
            ),
            total("prior_loss").alias("prior_loss"),
        )
        .withColumn("price_index", safe_divide("repriced", "prior_loss"))
        .withColumn(
            "assumed_index", inflation_factor(settings.inflation).cast("double")
        )
        .drop("repriced", "prior_loss")
    )


def avg_bill_mix_and_rate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute the year-over-year change in the on-time average bill to within-clinic rates and clinic mix.

    Clinics that join or leave the network are reported separately, as the entry and exit effects.
    """
    losses = load_loss_rows(spark, source_dir, settings, sliced=False)
    return decompose_mix_and_rate(
        losses.filter(is_on_time(settings.grace_months)), settings.report_months
    )


def frequency_and_severity(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose the rolling average bill into visits per pair, services per visit and cost per service."""
    return compute_utilization_factors(
        Sources(spark, source_dir).claims, settings.report_months
    )


def rolling_pair_turnover(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down changes in the rolling average's denominator into new, returned and lapsed pairs."""
    return compute_pair_turnover(Sources(spark, source_dir).claims, settings)


def observed_inflation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure like-for-like price growth per service type, to check the inflation that plans assume."""
    sources = Sources(spark, source_dir)
    return price_index(sources.claims, sources.record_services, settings)
