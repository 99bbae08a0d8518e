"""Forecast monthly average bills from fitted trend and seasonality instead of fixed inflation rates."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from claimgauge.functions.dates import month_number
from claimgauge.functions.measures import count_distinct_pairs, safe_divide, sum_or_zero
from claimgauge.months import MONTHS_IN_YEAR, MonthRange, month_ordinal
from claimgauge.operators.eligibility import with_service_month
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources

# At least two full yearly cycles are needed to distinguish seasonality from noise.
MIN_TRAINING_MONTHS = 24

# Months whose absolute residual exceeds this multiple of the median are down-weighted in the next pass.
OUTLIER_RESIDUAL_THRESHOLD = 2.0
ROBUST_PASSES = 10

FORECAST_SCHEMA = (
    "service_type_id int, forecast_month date, forecast_bill double, flat_bill double, "
    "actual_pairs bigint, actual_bill double"
)


def forecast_bills(
    claims: DataFrame, history_start: date, forecast_months: MonthRange
) -> DataFrame:
    """Forecast each service type's bills by fitting a trend and an annual harmonic to its history.

    Claims are first aggregated to one bill per service type and month, so each fit uses a few dozen points. The fit
    is on the log scale if all bills are positive, and uses iteratively reweighted least squares to resist outliers.
    """
    months = MonthRange(history_start, forecast_months.last)
    forecast_dates = list(forecast_months)
    bills = (
        with_service_month(claims.where(months.cover("service_date")))
        .groupBy("service_type_id", "service_month")
        .agg(count_distinct_pairs().alias("pairs"), sum_or_zero("loss").alias("loss"))
        .select(
            "service_type_id",
            (
                month_number("service_month") - month_ordinal(forecast_months.first)
            ).alias("step"),
            "pairs",
            safe_divide("loss", "pairs").alias("bill"),
        )
    )

    def build_design_matrix(steps: np.ndarray) -> np.ndarray:
        years = steps / MONTHS_IN_YEAR
        return np.column_stack(
            [
                np.ones(len(steps)),
                years,
                np.sin(2 * np.pi * years),
                np.cos(2 * np.pi * years),
            ]
        )

    def forecast_series(series: pd.DataFrame) -> pd.DataFrame:
        history = series[series["step"] < 0].sort_values("step")
        if len(history) < MIN_TRAINING_MONTHS:
            return pd.DataFrame()
        use_log_scale = (history["bill"] > 0).all()
        design_matrix = build_design_matrix(history["step"].to_numpy())
        target = (
            np.log(history["bill"]) if use_log_scale else history["bill"]
        ).to_numpy()
        weights = np.ones(len(history))
        for _ in range(ROBUST_PASSES):
            coefficients = np.linalg.lstsq(
                design_matrix * weights[:, None], target * weights, rcond=None
            )[0]
            abs_residuals = (
                np.abs(target - design_matrix @ coefficients) + np.finfo(float).eps
            )
            weights = np.sqrt(
                np.minimum(
                    1,
                    OUTLIER_RESIDUAL_THRESHOLD
                    * np.median(abs_residuals)
                    / abs_residuals,
                )
            )
        steps = np.arange(len(forecast_dates))
        predicted = build_design_matrix(steps) @ coefficients
        actual = series.set_index("step").reindex(steps)
        return pd.DataFrame(
            {
                "service_type_id": series["service_type_id"].iloc[0],
                "forecast_month": forecast_dates,
                "forecast_bill": np.exp(predicted) if use_log_scale else predicted,
                "flat_bill": history["bill"].mean(),
                "actual_pairs": actual["pairs"].fillna(0).astype("int64"),
                "actual_bill": actual["bill"],
            }
        )

    return bills.groupBy("service_type_id").applyInPandas(
        forecast_series, FORECAST_SCHEMA
    )


def avg_bill_learned_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    start: date | None = None,
) -> DataFrame:
    """Forecast each service type's monthly average bill for the year from ``start`` (default: the July plan start).

    The model is trained on earlier months only. For comparison, the output includes the mean of those
    months as a flat baseline, and the actual bills where available.
    """
    forecast_months = MonthRange.year_starting(start or settings.july_start)
    return forecast_bills(
        Sources(spark, source_dir).claims, settings.history_start, forecast_months
    )
