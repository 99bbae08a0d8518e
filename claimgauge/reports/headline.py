"""Monthly and rolling-year average bills for the all-data and on-time scenarios, overall and by slice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimgauge.columns import MEASURE_COLUMNS, SLICE_DIMENSIONS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.groups import (
    ALL_DATA,
    ON_TIME,
    SLICE_KEYS,
    own_group,
    explode_scenarios,
    explode_slices,
)
from claimgauge.functions.measures import cast_money, coalesce_zero, safe_divide, total
from claimgauge.months import MonthRange
from claimgauge.operators.periods import (
    Period,
    aggregate_by_period,
    rolling_year_periods,
)
from claimgauge.operators.rolling import with_report_months
from claimgauge.settings import DEFAULTS, Settings

SERIES_KEYS = ("scenario", "report_month", *SLICE_KEYS)


def _with_avg_bill_per_measure(totals: DataFrame) -> DataFrame:
    """Add an average bill for each of the four measures."""
    return totals.withColumns(
        {
            name.replace("loss", "avg_bill"): safe_divide(name, "pairs")
            for name in MEASURE_COLUMNS
        }
    )


def rolling_series(losses: DataFrame, settings: Settings) -> DataFrame:
    """Compute rolling pair counts, losses and average bills, using one bitmask per scenario on each pair's row."""
    scenarios = (ALL_DATA, ON_TIME)
    metrics = ("pairs", *MEASURE_COLUMNS)
    periods = [
        Period(
            {"report_month": month},
            {f"{scenario}_": MonthRange.year_ending(month) for scenario in scenarios},
        )
        for month in settings.report_months
    ]
    totals = aggregate_by_period(
        losses,
        periods,
        measures=MEASURE_COLUMNS,
        only={f"{ON_TIME}_": is_on_time(settings.grace_months)},
    )
    scenario_structs = [
        struct(
            lit(scenario).alias("scenario"),
            *[col(f"{scenario}_{name}").alias(name) for name in metrics],
        )
        for scenario in scenarios
    ]
    series = totals.select("report_month", inline(array(*scenario_structs))).filter(
        col("pairs") > 0
    )
    return _with_avg_bill_per_measure(
        series.select("scenario", "report_month", *metrics)
    )


def monthly_series(losses: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly pair counts, losses and average bills per scenario, for every month of the rolling series.

    Monthly pair counts follow ``current_pair_key``: a null patient ID is treated as 0, and claims with a null
    clinic ID are excluded.
    """
    has_clinic = col("clinic_id").isNotNull()
    monthly_totals = (
        losses.filter(settings.closed_months.cover("service_month"))
        .select("*", inline(explode_scenarios(is_on_time(settings.grace_months))))
        .groupBy("scenario", "service_month")
        .agg(
            count_distinct(coalesce_zero("patient_id"), "clinic_id").alias("pairs"),
            *[
                total(when(has_clinic, col(name))).alias(name)
                for name in MEASURE_COLUMNS
            ],
        )
    )
    is_report_month = col("service_month") == col("report_month")
    return _with_avg_bill_per_measure(
        with_report_months(monthly_totals, settings.report_months)
        .groupBy("scenario", "report_month")
        .agg(
            coalesce_zero(F.sum(when(is_report_month, col("pairs")))).alias("pairs"),
            *[
                total(when(is_report_month, col(name))).alias(name)
                for name in MEASURE_COLUMNS
            ],
        )
    )


def _aggregate_by_slice(
    losses: DataFrame,
    periods: Sequence[Period],
    settings: Settings,
    extra_keys: Sequence[str] = (),
    only: Mapping[str, Column] | None = None,
) -> DataFrame:
    flagged = losses.withColumn("on_time", is_on_time(settings.grace_months))
    groups = [
        explode_scenarios(col("on_time")),
        explode_slices(SLICE_DIMENSIONS),
        *map(own_group, extra_keys),
    ]
    return aggregate_by_period(
        flagged,
        periods,
        ["on_time", *SLICE_DIMENSIONS, *extra_keys],
        regroup=groups,
        only=only,
    )


def rolling_by_slice(
    losses: DataFrame, settings: Settings, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute rolling pair count, loss and average bill by scenario, report month, slice value and ``extra_keys``."""
    totals = _aggregate_by_slice(
        losses, rolling_year_periods(settings.report_months), settings, extra_keys
    )
    return totals.select(
        *SERIES_KEYS,
        *extra_keys,
        "pairs",
        "loss",
        safe_divide("loss", "pairs").alias("avg_bill"),
    )


def slice_series(losses: DataFrame, settings: Settings) -> DataFrame:
    """Compute rolling and monthly metrics for every slice value in a single pass.

    Monthly pairs are counted as in :func:`monthly_series`, so a row with a null patient ID is duplicated: one copy
    keeps the null for the rolling metrics, and the other uses patient ID 0 for the monthly metrics.
    """
    periods = [
        Period(
            {"report_month": month},
            {"rolling_": MonthRange.year_ending(month), "monthly_": [month]},
        )
        for month in settings.report_months
    ]
    as_zero_flags = when(isnull("patient_id"), lit([False, True])).otherwise(
        lit([False])
    )
    exploded = losses.withColumn("as_zero", explode(as_zero_flags))
    exploded = exploded.withColumn(
        "patient_id", when(col("as_zero"), 0).otherwise(col("patient_id"))
    )
    span_filters = {
        "rolling_": ~col("as_zero"),
        "monthly_": isnotnull("patient_id") & isnotnull("clinic_id"),
    }
    metrics = [
        column
        for prefix in span_filters
        for column in (
            f"{prefix}pairs",
            f"{prefix}loss",
            safe_divide(f"{prefix}loss", f"{prefix}pairs").alias(f"{prefix}avg_bill"),
        )
    ]
    return _aggregate_by_slice(exploded, periods, settings, only=span_filters).select(
        *SERIES_KEYS, *metrics
    )


def compare_methods(losses: DataFrame, settings: Settings) -> DataFrame:
    """Pivot the rolling metrics by scenario and compute the differences between the two."""

    def scenario_value(scenario: str, column: str) -> Column:
        return F.max(when(col("scenario") == scenario, col(column)))

    return (
        rolling_by_slice(losses, settings)
        .groupBy("report_month", *SLICE_KEYS)
        .agg(
            scenario_value(ALL_DATA, "pairs").alias("all_pairs"),
            scenario_value(ALL_DATA, "avg_bill").alias("all_avg_bill"),
            coalesce_zero(scenario_value(ON_TIME, "pairs")).alias("on_time_pairs"),
            scenario_value(ON_TIME, "avg_bill").alias("on_time_avg_bill"),
            cast_money(
                coalesce_zero(scenario_value(ALL_DATA, "loss"))
                - coalesce_zero(scenario_value(ON_TIME, "loss"))
            ).alias("late_loss"),
        )
        .withColumn("late_only_pairs", col("all_pairs") - col("on_time_pairs"))
        .withColumn("bill_ratio", safe_divide("all_avg_bill", "on_time_avg_bill"))
    )


def avg_bill_rolling(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the headline series: rolling 12-month cost per patient-clinic pair, with and without late claims."""
    return rolling_series(
        load_loss_rows(spark, source_dir, settings, sliced=False), settings
    )


def avg_bill_monthly(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the monthly average bill, with and without late claims."""
    return monthly_series(
        load_loss_rows(spark, source_dir, settings, sliced=False), settings
    )


def avg_bill_by_slice(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the rolling and monthly average bill by each of the six slice dimensions.

    Losses within a dimension sum to the overall total. Pair counts may sum to more than the total, since a pair
    is counted once for each dimension value it appears under.
    """
    return slice_series(load_loss_rows(spark, source_dir, settings), settings)


def late_data_comparison(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the all-data and on-time scenarios to show the impact of late-arriving claims by month and slice."""
    return compare_methods(load_loss_rows(spark, source_dir, settings), settings)
