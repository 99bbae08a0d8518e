"""The January and July plans shown on the dashboards, built with their published conventions.

These conventions have three flaws, which :mod:`claimgauge.plans.corrected` fixes: months are retained
by calendar month number, a segment with a null key gets null values, and a segment billed under
multiple labels has its full baseline duplicated under each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    month,
    sequence,
    struct,
    when,
)

from claimgauge.columns import (
    MEASURE_COLUMNS,
    PATIENT_SEGMENT_KEYS,
    SEGMENT_KEYS,
    SEGMENT_LABELS,
)
from claimgauge.datasets.fact import load_loss_rows, write_derived_table
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.measures import cast_money, coalesce_zero, safe_divide, total
from claimgauge.months import MONTHS_IN_YEAR, MonthRange
from claimgauge.operators.periods import Period, aggregate_by_period
from claimgauge.plans.method import inflation_factor, project_plan
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.stored import TableSpec
from claimgauge.sources.tables import Sources

JANUARY_PLAN = TableSpec(
    "plan_january",
    {
        "report_month": "date",
        "holding_size": "string",
        "region": "int",
        "price_category": "string",
        "service_type_id": "int",
        "service_type": "string",
        "clinic_title": "string",
        "planned_pairs": "double",
        "clinic_id": "bigint",
        **dict.fromkeys(MEASURE_COLUMNS, "double"),
    },
    partition_by=("report_month",),
    key=("report_month", *SEGMENT_KEYS, *SEGMENT_LABELS),
)
JULY_PLAN = replace(JANUARY_PLAN, name="plan_july")


def compute_baselines(on_time_df: DataFrame, starts: Sequence[date]) -> DataFrame:
    """Compute base-year pair counts and monetary totals per segment and ``plan_start``."""
    base_years = [
        Period({"plan_start": start}, {"": MonthRange.year_before(start)})
        for start in starts
    ]
    return aggregate_by_period(
        on_time_df, base_years, SEGMENT_KEYS, measures=MEASURE_COLUMNS
    )


def aggregate_base_months(
    on_time_df: DataFrame, starts: Sequence[date], measures: Sequence[str]
) -> DataFrame:
    """Aggregate measures and two additive pair counts by ``plan_start``, segment, labels and calendar ``month``.

    ``last_pairs`` counts a pair in its highest-numbered month per label combination, and ``segment_pairs`` counts it
    once per segment. The input is scanned once and shuffled once, by pair. It should be at fact table grain or
    coarser, so that each pair has few rows regardless of its claim count.
    """
    base_years = [MonthRange.year_before(start) for start in starts]
    start_exprs = [
        when(year.cover("service_month"), lit(start))
        for year, start in zip(base_years, starts, strict=True)
    ]
    base_months = MonthRange(
        min(year.first for year in base_years), max(year.last for year in base_years)
    )
    df = on_time_df.filter(base_months.cover("service_month")).repartition(
        *PATIENT_SEGMENT_KEYS
    )
    df = df.withColumn("plan_start", explode(array(*start_exprs))).filter(
        isnotnull("plan_start")
    )

    labels = struct(*SEGMENT_LABELS)
    pair_window = Window.partitionBy(*PATIENT_SEGMENT_KEYS, "plan_start").orderBy(
        *SEGMENT_LABELS, desc("month")
    )
    df = df.withColumn("month", month("service_month")).withColumn(
        "labels_before", lag(labels).over(pair_window)
    )
    return df.groupBy("plan_start", *SEGMENT_KEYS, *SEGMENT_LABELS, "month").agg(
        count_if(~equal_null("labels_before", labels)).alias("last_pairs"),
        count_if(isnull("labels_before")).alias("segment_pairs"),
        *(total(name).alias(name) for name in measures),
    )


def build_plan_components(
    on_time_df: DataFrame, starts: Sequence[date], measures: Sequence[str]
) -> DataFrame:
    """Compute retained totals per plan month, segment and labels, along with segment-level base totals.

    A base month is retained if its calendar number is higher than the plan month's. For a January start this is the
    rolling year. For a July start the planned "year" is six months long until December and eighteen afterwards.
    """
    plan_segment_keys = ["plan_start", *SEGMENT_KEYS]
    monthly_totals = aggregate_base_months(on_time_df, starts, measures).repartition(
        *plan_segment_keys
    )
    exploded = monthly_totals.withColumn(
        "horizon", explode(sequence(lit(1), lit(MONTHS_IN_YEAR)))
    )
    exploded = exploded.withColumn(
        "report_month", add_months("plan_start", col("horizon") - 1)
    )
    is_retained = col("month") > month("report_month")
    label_totals = exploded.groupBy(
        *plan_segment_keys, *SEGMENT_LABELS, "report_month", "horizon"
    ).agg(
        coalesce_zero(F.sum(when(is_retained, col("last_pairs")))).alias(
            "retained_pairs"
        ),
        *(
            total(when(is_retained, col(name))).alias(f"retained_{name}")
            for name in measures
        ),
        F.sum("segment_pairs").alias("base_pairs"),
        *(total(name).alias(f"base_{name}") for name in measures),
    )
    segment_window = Window.partitionBy(*plan_segment_keys, "report_month")
    base_columns = {"base_pairs": F.sum("base_pairs").over(segment_window)}
    base_columns |= {
        f"base_{name}": cast_money(F.sum(f"base_{name}").over(segment_window))
        for name in measures
    }
    has_keys = expr(" AND ".join(f"{column} IS NOT NULL" for column in SEGMENT_KEYS))
    return label_totals.withColumns(
        {name: when(has_keys, value) for name, value in base_columns.items()}
    )


def published_plan(fact: DataFrame, start: date, settings: Settings) -> DataFrame:
    """Build twelve monthly plan rows for each segment and label combination in the on-time base-year data."""
    components = build_plan_components(
        fact.filter(is_on_time(settings.grace_months)), [start], MEASURE_COLUMNS
    )
    return JANUARY_PLAN.conform(
        project_plan(components, inflation_factor(settings.inflation), MEASURE_COLUMNS)
    )


def _store_plan(
    sources: Sources, settings: Settings, table: TableSpec, start: date
) -> DataFrame:
    build_plan = partial(published_plan, start=start, settings=settings)
    return write_derived_table(table, build_plan, sources, settings).orderBy(*table.key)


def plan_january(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and store the plan of rolling-year loss and pairs for the plan year, and return it sorted by month."""
    return _store_plan(
        Sources(spark, source_dir), settings, JANUARY_PLAN, settings.january_start
    )


def plan_july(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and store the mid-year plan (July of the plan year to the next June), and return it sorted by month."""
    return _store_plan(
        Sources(spark, source_dir), settings, JULY_PLAN, settings.july_start
    )


def plan_baseline(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the base-year average bill of every planning segment for both plans."""
    on_time_df = load_loss_rows(spark, source_dir, settings).filter(
        is_on_time(settings.grace_months)
    )
    return compute_baselines(on_time_df, settings.plan_starts).select(
        "plan_start",
        *SEGMENT_KEYS,
        "pairs",
        *MEASURE_COLUMNS,
        safe_divide("loss", "pairs").alias("avg_bill"),
    )
