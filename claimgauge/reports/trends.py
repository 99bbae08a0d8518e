"""Per-clinic average bill time series: growth ratios and anomaly detection.

These reports use all billed claims. Their window functions run over one row per series and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, stddev_samp

from claimgauge.functions.dates import month_number
from claimgauge.functions.measures import (
    count_distinct_with_nulls,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from claimgauge.months import MONTHS_IN_YEAR, MonthRange
from claimgauge.operators.eligibility import with_service_month
from claimgauge.operators.periods import Period, aggregate_by_period
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources

# Minimum history length and standard deviation for a meaningful anomaly baseline.
MIN_HISTORY_MONTHS = 4
MIN_HISTORY_SD = 0.01


def _filter_clinic_claims(claims: DataFrame, months: MonthRange) -> DataFrame:
    return with_service_month(
        claims.filter(months.cover("service_date") & col("clinic_id").isNotNull())
    )


def clinic_growth(claims: DataFrame, months: MonthRange) -> DataFrame:
    """Compute monthly and YTD average bills, year-over-year ratios for both, and the month-over-month ratio."""
    periods = [
        Period(
            {"service_month": month},
            {"": [month], "ytd_": MonthRange(date(month.year, 1, 1), month)},
        )
        for month in months
    ]
    clinic_window = Window.partitionBy("clinic_id").orderBy("month_number")

    def growth_ratio(column: str, lag_months: int) -> Column:
        return safe_divide(
            column,
            first(column).over(clinic_window.rangeBetween(-lag_months, -lag_months)),
        )

    return (
        aggregate_by_period(
            _filter_clinic_claims(claims, months),
            periods,
            ["clinic_id"],
            pair=["patient_id"],
        )
        .filter(col("pairs") > 0)
        .withColumns(
            {
                "month_number": month_number("service_month"),
                "avg_bill": safe_divide(coalesce_zero("loss"), "pairs"),
                "ytd_avg_bill": safe_divide(coalesce_zero("ytd_loss"), "ytd_pairs"),
            }
        )
        .select(
            "clinic_id",
            "service_month",
            "avg_bill",
            "ytd_avg_bill",
            growth_ratio("avg_bill", 1).alias("month_ratio"),
            growth_ratio("avg_bill", MONTHS_IN_YEAR).alias("year_ratio"),
            growth_ratio("ytd_avg_bill", MONTHS_IN_YEAR).alias("ytd_ratio"),
        )
    )


def flag_anomalies(
    claims: DataFrame, months: MonthRange, deviations: float
) -> DataFrame:
    """Flag outlier months per clinic and service type using the prior 12 months' mean and standard deviation."""
    series_keys = ["clinic_id", "service_type_id"]
    history_window = (
        Window.partitionBy(*series_keys)
        .orderBy("month_number")
        .rangeBetween(-MONTHS_IN_YEAR, -1)
    )
    history_stats = {
        "history_months": count("*").over(history_window).cast("int"),
        "history_mean": avg("avg_bill").over(history_window),
        "history_sd": stddev_samp("avg_bill").over(history_window),
    }
    is_anomaly = F.abs(col("avg_bill") - col("history_mean")) > deviations * col(
        "history_sd"
    )
    return (
        _filter_clinic_claims(claims, months)
        .groupBy(*series_keys, "service_month")
        .agg(
            count_distinct_with_nulls("patient_id").alias("pairs"),
            sum_or_zero("loss").alias("loss"),
        )
        .withColumns(
            {
                "avg_bill": safe_divide("loss", "pairs"),
                "month_number": month_number("service_month"),
            }
        )
        .withColumns(history_stats)
        .filter(
            (col("history_months") >= MIN_HISTORY_MONTHS)
            & (col("history_sd") > MIN_HISTORY_SD)
        )
        .select(
            *series_keys,
            "service_month",
            "pairs",
            "avg_bill",
            *history_stats,
            is_anomaly.alias("is_anomaly"),
        )
    )


def avg_bill_growth(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each clinic's monthly and year-to-date average bill against the previous month and year."""
    return clinic_growth(Sources(spark, source_dir).claims, settings.closed_months)


def avg_bill_anomalies(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag months in which a clinic's average bill for a service type is an outlier against the prior 12 months."""
    return flag_anomalies(
        Sources(spark, source_dir).claims, settings.closed_months, deviations
    )
