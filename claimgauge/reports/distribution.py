"""Bill distribution reports: exact quantiles, outliers and cost concentration."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.functions.measures import (
    cast_money,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from claimgauge.months import MONTHS_IN_YEAR, MonthRange
from claimgauge.operators.eligibility import with_service_month, with_service_year
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.ranks import value_at_percentile, order_statistics
from claimgauge.operators.rolling import covered_months, with_report_months
from claimgauge.operators.spread import spread
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources

BILL_PERCENTILES = (25, 50, 90, 99)
CAP_PERCENTILE = 99

# Tukey's upper fence lies this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = Decimal("1.5")
MIN_GROUP_BILLS = 8


def rolling_bills(claims: DataFrame, report_months: MonthRange) -> DataFrame:
    """Compute each patient-clinic pair's ``bill`` per service type and rolling year."""
    group_keys = ["service_type_id", *PATIENT_CLINIC_KEYS]
    claims_in_range = with_service_month(
        claims.filter(covered_months(report_months).cover("service_date"))
    )
    monthly_totals = claims_in_range.groupBy(*group_keys, "service_month").agg(
        total("loss").alias("loss")
    )
    # Partition by pair before exploding each month into twelve rows, so they are aggregated without a shuffle.
    exploded = with_report_months(
        spread(monthly_totals, group_keys, MONTHS_IN_YEAR), report_months
    )
    return exploded.groupBy(*group_keys, "report_month").agg(
        sum_or_zero("loss").alias("bill")
    )


def bill_quantiles(claims: DataFrame, report_months: MonthRange) -> DataFrame:
    """Compute exact quantiles of the rolling bills, their mean, and their mean with the top 1% winsorized."""
    group_keys = ["report_month", "service_type_id"]
    statistics = order_statistics(
        rolling_bills(claims, report_months), group_keys, "bill", BILL_PERCENTILES
    )
    capped_sum = col("sum_through") + cast_money(
        col("value") * (col("group_rows") - col("rank"))
    )
    return statistics.groupBy(*group_keys).agg(
        F.max("group_rows").alias("pairs"),
        *[
            value_at_percentile(percentile).alias(f"p{percentile}")
            for percentile in BILL_PERCENTILES
        ],
        F.max(safe_divide("group_sum", "group_rows")).alias("avg_bill"),
        value_at_percentile(
            CAP_PERCENTILE, safe_divide(capped_sum, "group_rows")
        ).alias("capped_avg_bill"),
    )


def find_bill_outliers(claims: DataFrame) -> DataFrame:
    """Return annual bills above Tukey's upper fence for their year, clinic and service type."""
    group_keys = ["service_year", "clinic_id", "service_type_id"]
    bills = materialize(
        with_service_year(claims.dropna(subset=list(PATIENT_CLINIC_KEYS)))
        .groupBy(*group_keys, "patient_id")
        .agg(
            sum_or_zero("loss").alias("bill"),
            count_distinct("record_id").alias("services"),
        )
    )
    quartiles = (
        order_statistics(bills, group_keys, "bill", (25, 75))
        .filter(col("group_rows") >= MIN_GROUP_BILLS)
        .groupBy(*group_keys)
        .agg(
            F.max("group_rows").alias("group_pairs"),
            value_at_percentile(25).alias("q1"),
            value_at_percentile(75).alias("q3"),
        )
    )
    upper_fence = col("q3") + (col("q3") - col("q1")) * IQR_MULTIPLIER
    return join_null_safe(bills, quartiles, group_keys).filter(
        col("bill") > upper_fence
    )


def cost_concentration(claims: DataFrame) -> DataFrame:
    """Summarize each year's patients in 100 equal-count buckets by descending cost, using percentile boundaries."""
    negated_costs = (
        with_service_year(claims.filter(col("patient_id").isNotNull()))
        .groupBy("service_year", "patient_id")
        .agg((-sum_or_zero("loss")).alias("negated_cost"))
    )
    boundaries = order_statistics(
        negated_costs, ["service_year"], "negated_cost", range(1, 101)
    )
    year_window = Window.partitionBy("service_year").orderBy("percent")
    buckets = boundaries.select(
        "service_year",
        col("percent").alias("bucket"),
        (col("rank") - coalesce_zero(lag("rank").over(year_window))).alias(
            "patient_count"
        ),
        cast_money(
            coalesce_zero(lag("sum_through").over(year_window)) - col("sum_through")
        ).alias("loss"),
        (-col("value")).alias("min_cost"),
        safe_divide("sum_through", "group_sum").alias("cum_share"),
    )
    return buckets.filter(col("patient_count") > 0)


def pair_bill_quantiles(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report exact quantiles of the rolling bills, and the average with and without extreme bills capped."""
    return bill_quantiles(Sources(spark, source_dir).claims, settings.report_months)


def pair_bill_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List patients whose annual bill is a high outlier for the clinic, for expert review."""
    return find_bill_outliers(Sources(spark, source_dir).claims)


def patient_cost_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each year's cost concentration by patient percentile, highest cost first."""
    return cost_concentration(Sources(spark, source_dir).claims)
