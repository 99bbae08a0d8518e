"""Coherent hierarchical forecasts of the rolling average bill at clinic, slice and total level.

1. Each series' pair count and average bill are extrapolated at their growth rates over the past year.
   The fewer pairs a series has, the more its growth is shrunk towards the total's.
2. The forecasts for a slice's values are scaled to sum to the total forecast (top-down reconciliation by
   forecast proportions; Athanasopoulos, Ahmed and Hyndman, 2009).
3. The method is backtested from every earlier month, and the errors determine the prediction intervals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    exp,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    sequence,
    sqrt,
    when,
)

from claimgauge.columns import SLICE_DIMENSIONS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.dates import is_on_time, month_number
from claimgauge.functions.groups import SLICE_KEYS, TOTAL, explode_slices
from claimgauge.functions.measures import coalesce_zero, safe_divide
from claimgauge.months import MONTHS_IN_YEAR, MonthRange, shift_month
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.periods import (
    aggregate_by_period,
    rolling_year_periods,
    with_avg_bill,
)
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize

LEVELS = (*SLICE_DIMENSIONS, "clinic_id")

# Pair count at which a series' own growth and the total's growth are weighted equally.
CREDIBLE_PAIRS = 500

# Errors scale with 1 / sqrt(pairs) up to about this pair count, beyond which systematic risk dominates.
SHARED_RISK_PAIRS = 5000


def _log(value: Column) -> Column:
    return when(value > 0, log(value))


def _error_scale() -> Column:
    return sqrt(1 / col("origin_pairs") + 1 / SHARED_RISK_PAIRS)


def base_forecasts(history: DataFrame, max_horizon: int) -> DataFrame:
    """Compute unreconciled ``pairs`` and ``loss`` forecasts for each series from every ``origin`` month."""
    metrics = ("pairs", "avg_bill")
    past_year_window = (
        Window.partitionBy(*SLICE_KEYS)
        .orderBy("month")
        .rangeBetween(-MONTHS_IN_YEAR, -1)
    )
    elapsed_months = col("month") - first("month").over(past_year_window)
    history_with_growth = history.withColumn(
        "month", month_number("report_month")
    ).withColumns(
        {
            f"{metric}_growth": _log(
                safe_divide(metric, first(metric).over(past_year_window))
            )
            / elapsed_months
            for metric in metrics
        }
    )
    overall = history_with_growth.filter(col("slice_name") == TOTAL).select(
        "report_month",
        *[
            coalesce_zero(f"{metric}_growth").alias(f"overall_{metric}_growth")
            for metric in metrics
        ],
    )
    credibility = col("pairs") / (col("pairs") + CREDIBLE_PAIRS)

    def extrapolate(metric: str) -> Column:
        overall_growth = col(f"overall_{metric}_growth")
        growth = overall_growth + coalesce_zero(
            credibility * (col(f"{metric}_growth") - overall_growth)
        )
        return col(metric) * exp(growth * col("horizon"))

    return (
        history_with_growth.join(overall, "report_month")
        .withColumn("horizon", explode(sequence(lit(1), lit(max_horizon))))
        .select(
            *SLICE_KEYS,
            col("report_month").alias("origin"),
            "horizon",
            col("pairs").alias("origin_pairs"),
            extrapolate("pairs").alias("pairs"),
            (extrapolate("pairs") * extrapolate("avg_bill")).alias("loss"),
        )
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Scale each slice's losses to sum to the total loss, and its pairs to keep their current ratio to the total.

    The ratio is 1 for clinics and patient attributes, and higher where a pair can have multiple values.
    """
    keys = ["origin", "horizon", "slice_name"]
    slice_totals = forecasts.groupBy(*keys).agg(
        F.sum("loss").alias("loss"),
        (F.sum("pairs") / F.sum("origin_pairs")).alias("pairs"),
    )

    def compute_scale(metric: str) -> Column:
        total_value = F.max(when(col("slice_name") == TOTAL, col(metric)))
        return coalesce(
            safe_divide(
                total_value.over(Window.partitionBy("origin", "horizon")), metric
            ),
            lit(1.0),
        )

    scales = slice_totals.select(
        *keys,
        compute_scale("loss").alias("loss_scale"),
        compute_scale("pairs").alias("pairs_scale"),
    )
    return (
        forecasts.join(scales, keys)
        .withColumns(
            {
                metric: col(metric) * col(f"{metric}_scale")
                for metric in ("loss", "pairs")
            }
        )
        .withColumns(
            {
                "avg_bill": safe_divide("loss", "pairs"),
                "report_month": add_months("origin", "horizon"),
            }
        )
        .drop("loss_scale", "pairs_scale")
    )


def compute_error_quantiles(
    forecasts: DataFrame, history: DataFrame, coverage: float
) -> DataFrame:
    """Compute the ``quantile`` of scaled absolute log errors and their ``independent`` count per level and horizon.

    Signs are dropped because they mostly reflect a single historical trend. Forecasts from adjacent origins overlap,
    so there is about one independent error per ``horizon`` origins. The slice and total levels have so few errors
    that their quantiles are forced to be non-decreasing with the horizon.
    """
    actuals = history.select(
        "report_month", *SLICE_KEYS, col("avg_bill").alias("actual")
    )
    error = F.abs(_log(safe_divide("actual", "avg_bill"))) / _error_scale()
    effective_sample_size = 1 + (count_distinct("origin") - 1) / col("horizon")
    quantiles = (
        join_null_safe(forecasts, actuals, ["report_month", *SLICE_KEYS])
        .groupBy("level", "horizon")
        .agg(
            percentile_approx(error, coverage).alias("quantile"),
            effective_sample_size.alias("independent"),
        )
    )
    running_max = F.max("quantile").over(Window.partitionBy("level").orderBy("horizon"))
    return quantiles.withColumn(
        "quantile",
        when(col("level") == "clinic_id", col("quantile")).otherwise(running_max),
    )


def _interval_half_width() -> Column:
    """Return the log-scale interval half-width, inflating the systematic risk term for its small sample size."""
    return col("quantile") * sqrt(
        _error_scale() ** 2 + 1 / (SHARED_RISK_PAIRS * col("independent"))
    )


def forecast_with_intervals(
    history: DataFrame, origin: date, months: MonthRange, coverage: float
) -> DataFrame:
    """Return reconciled forecasts and intervals from ``origin`` for ``months``. ``history`` should be materialized."""
    max_horizon = len(MonthRange(origin, months.last)) - 1
    level = when(col("slice_name").isin(*SLICE_DIMENSIONS), "slice").otherwise(
        col("slice_name")
    )
    forecasts = materialize(
        reconcile(base_forecasts(history, max_horizon)).withColumn("level", level)
    )
    bounds = [col("avg_bill") * exp(sign * _interval_half_width()) for sign in (-1, 1)]
    return (
        forecasts.filter((col("origin") == origin) & months.cover("report_month"))
        .join(
            compute_error_quantiles(forecasts, history, coverage),
            ["level", "horizon"],
            "left",
        )
        .select(
            "report_month",
            *SLICE_KEYS,
            col("pairs").alias("forecast_pairs"),
            col("loss").alias("forecast_loss"),
            col("avg_bill").alias("forecast_avg_bill"),
            least(*bounds).alias("low_avg_bill"),
            greatest(*bounds).alias("high_avg_bill"),
        )
    )


def coherent_forecast_intervals(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast the on-time rolling average bill at every level for the next twelve months, with prediction intervals.

    Losses across each slice's values, and both losses and pairs across clinics, sum to the total.
    Intervals target the given ``coverage`` and are null where the history is too short to estimate them.
    The forecast origin is the last month whose grace period has ended, since later months are incomplete.
    """
    report_months = settings.report_months
    complete_months = MonthRange(
        report_months.first,
        max(
            report_months.first, shift_month(report_months.last, -settings.grace_months)
        ),
    )
    on_time_losses = load_loss_rows(spark, source_dir, settings).filter(
        is_on_time(settings.grace_months)
    )
    history = with_avg_bill(
        aggregate_by_period(
            on_time_losses,
            rolling_year_periods(complete_months),
            LEVELS,
            regroup=[explode_slices(LEVELS)],
        )
    )
    return forecast_with_intervals(
        materialize(history),
        complete_months.last,
        MonthRange.year_starting(settings.run_date),
        coverage,
    )
