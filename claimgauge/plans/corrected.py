"""The corrected planning method, recommended for new plans, and its historical backtest."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimgauge.columns import MEASURE_COLUMNS, PATIENT_SEGMENT_KEYS, SEGMENT_KEYS
from claimgauge.datasets.fact import FACT, load_loss_rows, load_reusable_loss_rows
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.measures import coalesce_zero, safe_divide
from claimgauge.months import MONTHS_IN_YEAR, MonthRange, shift_month
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.periods import (
    aggregate_by_period,
    rolling_year_periods,
    with_avg_bill,
)
from claimgauge.plans.method import inflation_factor, plan_periods, project_plan
from claimgauge.settings import DEFAULTS, Inflation, Settings
from claimgauge.sources.stored import TableSpec, get_target_folder

CORRECTED_PLANS = TableSpec(
    "plan_true_rolling_year",
    {
        "report_month": "date",
        **{column: FACT.schema[column] for column in SEGMENT_KEYS},
        **dict.fromkeys(("planned_pairs", *MEASURE_COLUMNS), "double"),
    },
)


def build_corrected_plans(
    on_time_df: DataFrame,
    starts: Iterable[date],
    inflation: Inflation,
    by: Sequence[str] = SEGMENT_KEYS,
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Build true rolling-year plans for any number of start months in one pass.

    ``by`` may be any subset of the segment keys that includes the service type. The result then equals the
    sum of the segment-level plans without computing each one, because a pair is counted once per segment.
    """
    pair_keys = [column for column in PATIENT_SEGMENT_KEYS if column not in by]
    components = aggregate_by_period(
        on_time_df, plan_periods(starts), by, measures=measures, pair=pair_keys
    )
    zero_filled = components.withColumns(
        {f"base_{name}": coalesce_zero(f"base_{name}") for name in measures}
    )
    return project_plan(zero_filled, inflation_factor(inflation), measures)


def backtest_plans(on_time_df: DataFrame, settings: Settings) -> DataFrame:
    """Compare planned and actual average bills per service type, for each start with a full base and plan year."""
    by = ["service_type_id"]
    closed_months = settings.closed_months
    starts = MonthRange(
        shift_month(closed_months.first, MONTHS_IN_YEAR),
        MonthRange.year_ending(closed_months.last).first,
    )
    planned = build_corrected_plans(
        on_time_df, starts, settings.inflation, by, ["loss"]
    ).select(
        "plan_start",
        "report_month",
        *by,
        "horizon",
        safe_divide("loss", "planned_pairs").alias("planned_avg_bill"),
    )
    actual = with_avg_bill(
        aggregate_by_period(
            on_time_df, rolling_year_periods(settings.report_months), by
        )
    )
    actual = actual.select(
        "report_month", *by, actual.avg_bill.alias("actual_avg_bill")
    )
    comparison = join_null_safe(planned, actual, ["report_month", *by], "left")
    return comparison.withColumn(
        "plan_to_actual", safe_divide("planned_avg_bill", "actual_avg_bill")
    )


def plan_true_rolling_year(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    start: date | None = None,
) -> DataFrame:
    """Build and store the corrected plan for any start month, by default July of the plan year.

    The plan spans a true rolling year, treats segments with null keys like any other, and ignores labels.
    Only the partition for its start month is overwritten.
    """
    start = shift_month(start or settings.july_start, 0)
    on_time_df = load_loss_rows(spark, source_dir, settings).filter(
        is_on_time(settings.grace_months)
    )
    plans = CORRECTED_PLANS.parts_at(
        get_target_folder(spark, settings), "plan_start", "date"
    )
    return (
        plans.part(start)
        .overwrite(build_corrected_plans(on_time_df, [start], settings.inflation))
        .read()
    )


def plan_backtest(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the corrected method from every past start month, comparing each horizon with actuals."""
    predicate = is_on_time(settings.grace_months) & settings.closed_months.cover(
        "service_month"
    )
    on_time_df = load_reusable_loss_rows(
        spark, source_dir, settings, [*PATIENT_SEGMENT_KEYS, "service_month"], predicate
    )
    return backtest_plans(on_time_df, settings)
