"""Average bill analysis of the published plans: slice totals, plan versus actuals, and what-if scenarios."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, inline, isnull, lit, when

from claimgauge.columns import (
    PATIENT_CLINIC_KEYS,
    PATIENT_SEGMENT_KEYS,
    PLAN_DIMENSIONS,
    SEGMENT_KEYS,
    SEGMENT_LABELS,
)
from claimgauge.datasets.fact import load_loss_rows, load_reusable_loss_rows
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.groups import SLICE_KEYS, plan_scenario, explode_slices
from claimgauge.functions.measures import cast_money_or_zero, coalesce_zero, safe_divide
from claimgauge.months import MonthRange
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.periods import (
    Period,
    aggregate_by_period,
    rolling_year_periods,
)
from claimgauge.plans.corrected import build_corrected_plans
from claimgauge.plans.method import inflation_factor, project_plan
from claimgauge.plans.published import build_plan_components
from claimgauge.settings import DEFAULTS, Settings

DENTAL_TYPE_ID = 2
COMPONENT_COLUMNS = ("retained_pairs", "retained_loss", "base_pairs", "base_loss")


def load_planning_losses(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    starts: Sequence[date],
    *,
    outcomes: bool = False,
) -> DataFrame:
    """Load reusable on-time losses for the base years, and also for the plan years if ``outcomes`` is set."""
    last_year = (
        MonthRange.year_starting(max(starts))
        if outcomes
        else MonthRange.year_before(max(starts))
    )
    months = MonthRange(MonthRange.year_before(min(starts)).first, last_year.last)
    predicate = is_on_time(settings.grace_months) & months.cover("service_month")
    keys = [*PATIENT_SEGMENT_KEYS, *SEGMENT_LABELS, "service_month"]
    return load_reusable_loss_rows(spark, source_dir, settings, keys, predicate)


def aggregate_plans_by_slice(on_time_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate both plans by slice. Planned pair counts are additive, unlike actual ones."""
    components = build_plan_components(on_time_df, settings.plan_starts, ["loss"])
    return (
        project_plan(components, inflation_factor(settings.inflation), ["loss"])
        .select(
            "plan_start",
            "report_month",
            "planned_pairs",
            "loss",
            inline(explode_slices(PLAN_DIMENSIONS)),
        )
        .groupBy("plan_start", "report_month", *SLICE_KEYS)
        .agg(
            F.sum("planned_pairs").alias("planned_pairs"),
            F.sum("loss").alias("planned_loss"),
        )
        .select(
            plan_scenario(col("plan_start")).alias("scenario"),
            "report_month",
            *SLICE_KEYS,
            "planned_pairs",
            "planned_loss",
            safe_divide("planned_loss", "planned_pairs").alias("planned_avg_bill"),
        )
    )


def compare_with_actuals(
    on_time_df: DataFrame,
    settings: Settings,
    pair_keys: Sequence[str] = PATIENT_CLINIC_KEYS,
) -> DataFrame:
    """Join each planned slice value to its rolling actuals, which include unplanned segments."""
    keys = ["report_month", *SLICE_KEYS]
    periods = rolling_year_periods(settings.report_months)
    actual = aggregate_by_period(
        on_time_df,
        periods,
        PLAN_DIMENSIONS,
        pair=pair_keys,
        regroup=[explode_slices(PLAN_DIMENSIONS)],
    ).select(
        *keys,
        col("pairs").alias("actual_pairs"),
        safe_divide("loss", "pairs").alias("actual_avg_bill"),
    )
    planned = aggregate_plans_by_slice(on_time_df, settings).drop("planned_loss")
    return join_null_safe(planned, actual, keys, "left").withColumns(
        {
            "actual_pairs": coalesce_zero("actual_pairs"),
            "actual_to_plan": safe_divide("actual_avg_bill", "planned_avg_bill"),
        }
    )


def compare_with_corrected(on_time_df: DataFrame, settings: Settings) -> DataFrame:
    """Compare the published and corrected plans' loss and average bill for each plan month."""
    starts = settings.plan_starts
    keys = ["plan_start", "report_month"]
    plans = {
        "published": project_plan(
            build_plan_components(on_time_df, starts, ["loss"]),
            inflation_factor(settings.inflation),
            ["loss"],
        ),
        "corrected": build_corrected_plans(
            on_time_df, starts, settings.inflation, ["service_type_id"], ["loss"]
        ),
    }
    loss = F.sum("loss")
    avg_bill = safe_divide(F.sum("loss"), F.sum("planned_pairs"))
    published, corrected = (
        plan.groupBy(*keys).agg(
            loss.alias(f"{name}_loss"), avg_bill.alias(f"{name}_avg_bill")
        )
        for name, plan in plans.items()
    )
    return published.join(corrected, keys).withColumn(
        "bill_ratio", safe_divide("published_avg_bill", "corrected_avg_bill")
    )


def project_inflation_scenarios(
    components: DataFrame, dental_percents: Sequence[int], other_percents: Sequence[int]
) -> DataFrame:
    """Project a plan by region for every combination of dental and non-dental inflation rates.

    A plan is linear in its components, so they are pre-aggregated before being exploded across scenarios.
    """
    has_base = col("base_pairs").isNotNull()
    scenarios = (
        components.groupBy("report_month", "horizon", "region", "service_type_id")
        .agg(
            *[
                F.sum(when(has_base, col(name))).alias(name)
                for name in COMPONENT_COLUMNS
            ]
        )
        .withColumn("type2_percent", explode(lit(list(dental_percents))))
        .withColumn("other_percent", explode(lit(list(other_percents))))
    )
    is_dental = col("service_type_id") == DENTAL_TYPE_ID
    percent = when(is_dental, col("type2_percent")).otherwise(col("other_percent"))
    return (
        project_plan(scenarios, (100 + percent) / 100, ["loss"])
        .groupBy("type2_percent", "other_percent", "report_month", "region")
        .agg(
            F.sum("planned_pairs").alias("planned_pairs"),
            F.sum("loss").alias("planned_loss"),
        )
        .withColumn("planned_avg_bill", safe_divide("planned_loss", "planned_pairs"))
    )


def find_coverage_gaps(on_time_df: DataFrame, settings: Settings) -> DataFrame:
    """Return segments with no base-year data, a null key or no plan-year data, along with both years' totals."""
    start = settings.january_start
    years = {
        "base_": MonthRange.year_before(start),
        "actual_": MonthRange.year_starting(start),
    }
    gap_type = (
        when(col("base_pairs") == 0, "new")
        .when(greatest(*[isnull(column) for column in SEGMENT_KEYS]), "null_key")
        .when(col("actual_pairs") == 0, "lapsed")
    )
    return (
        aggregate_by_period(on_time_df, [Period({}, years)], SEGMENT_KEYS)
        .select(
            *SEGMENT_KEYS,
            gap_type.alias("gap"),
            "base_pairs",
            "actual_pairs",
            cast_money_or_zero("base_loss").alias("base_loss"),
            cast_money_or_zero("actual_loss").alias("actual_loss"),
        )
        .filter(col("gap").isNotNull())
    )


def avg_bill_plan(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the planned rolling average bill for both plans, overall and by each plan dimension."""
    return aggregate_plans_by_slice(
        load_planning_losses(spark, source_dir, settings, settings.plan_starts),
        settings,
    )


def plan_vs_actual(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each plan with the actual average bill, using the same on-time basis as the plan."""
    on_time_df = load_planning_losses(
        spark, source_dir, settings, settings.plan_starts, outcomes=True
    )
    return compare_with_actuals(on_time_df, settings)


def plan_vs_actual_like_for_like(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each plan with actuals that count a pair once per segment, as the plan itself does.

    In :func:`plan_vs_actual`, a patient with two service types at one clinic counts as two planned pairs but one
    actual pair, so its totals show an overrun even when every segment matches the plan.
    """
    on_time_df = load_planning_losses(
        spark, source_dir, settings, settings.plan_starts, outcomes=True
    )
    return compare_with_actuals(on_time_df, settings, PATIENT_SEGMENT_KEYS)


def plan_components(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each published plan row into its retained totals, base totals and inflation factor."""
    on_time_df = load_planning_losses(spark, source_dir, settings, settings.plan_starts)
    components = build_plan_components(on_time_df, settings.plan_starts, ["loss"])
    return components.withColumn(
        "retained_loss", cast_money_or_zero("retained_loss")
    ).select(
        "plan_start",
        "report_month",
        "horizon",
        *SEGMENT_KEYS,
        *SEGMENT_LABELS,
        *COMPONENT_COLUMNS,
        inflation_factor(settings.inflation).cast("double").alias("inflation"),
    )


def plan_correction_impact(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quantify each published plan's flaws by comparing it with the corrected plan for the same start month."""
    return compare_with_corrected(
        load_planning_losses(spark, source_dir, settings, settings.plan_starts),
        settings,
    )


def plan_inflation_scenarios(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    dental_percents: Sequence[int] = (10, 20, 30),
    other_percents: Sequence[int] = (0, 4, 8, 12),
) -> DataFrame:
    """Project the January plan's average bill by region under alternative inflation rates."""
    start = settings.january_start
    on_time_df = load_planning_losses(spark, source_dir, settings, [start])
    return project_inflation_scenarios(
        build_plan_components(on_time_df, [start], ["loss"]),
        dental_percents,
        other_percents,
    )


def plan_coverage_gaps(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the segments that lack January plan values or actuals, with their loss totals.

    A segment is ``new`` if it has no base-year data, ``null_key`` if a null key makes its planned values null,
    and ``lapsed`` if it was planned but has no plan-year actuals.
    """
    return find_coverage_gaps(
        load_loss_rows(spark, source_dir, settings).filter(
            is_on_time(settings.grace_months)
        ),
        settings,
    )
