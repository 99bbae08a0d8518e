"""Reports that compare claims with patients' insurance cover periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    date_sub,
    datediff,
    exists,
    explode,
    greatest,
    inline,
    isnull,
    last_day,
    least,
    lit,
    struct,
    when,
)

from claimgauge.columns import PATIENT_DIMENSIONS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.groups import ALL, SLICE_KEYS, TOTAL, explode_slices
from claimgauge.functions.measures import cast_money_or_zero, coalesce_zero, safe_divide
from claimgauge.months import MonthRange
from claimgauge.operators.cover import (
    merge_cover_periods,
    split_tenure_phases,
    with_tenure,
)
from claimgauge.operators.eligibility import (
    claim_conditions,
    select_eligible,
    with_active_holding,
)
from claimgauge.operators.joins import join_null_safe, join_lookup
from claimgauge.operators.patients import with_age
from claimgauge.operators.periods import Period, aggregate_by_period
from claimgauge.operators.rolling import covered_months, with_report_months
from claimgauge.reports.headline import SERIES_KEYS, rolling_by_slice
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources

# Slices that segment the insured population. All other slices use total insured months as the denominator.
COVER_SLICES = ("holding_size", *PATIENT_DIMENSIONS)


def select_eligible_periods(sources: Sources, settings: Settings) -> DataFrame:
    """Return cover periods where the insurer bears the risk for an active holding, with ``holding_size``."""
    conditions = claim_conditions(settings)
    underwritten_periods = sources.table("cover_periods").filter(
        conditions["accounting"] & conditions["contract"]
    )
    return with_active_holding(underwritten_periods, sources.holdings)


def cover_spells_by_slice(sources: Sources, settings: Settings) -> DataFrame:
    """Return merged intervals of eligible cover for the total and for each of the ``COVER_SLICES``."""
    periods = select_eligible_periods(sources, settings)
    by_patient = merge_cover_periods(periods).join(
        with_age(sources.patients, settings), "patient_id", "left"
    )
    by_patient = by_patient.select(
        "first_day", "last_day", inline(explode_slices(PATIENT_DIMENSIONS))
    )
    by_size = merge_cover_periods(periods, ["holding_size"]).withColumn(
        "slice_name", lit("holding_size")
    )
    return by_patient.union(
        by_size.select("first_day", "last_day", "slice_name", "holding_size")
    )


def insured_months(intervals: DataFrame, report_months: MonthRange) -> DataFrame:
    """Sum insured months per slice value and rolling year, prorating partial calendar months.

    To avoid exploding intervals by month, each becomes a +1 delta on the day before it starts and a -1 delta
    on its last day. Deltas take effect the next day, and only their daily sums are exploded across months.
    """
    months = covered_months(report_months)
    in_range = intervals.filter(
        (col("first_day") <= months.last_day) & (col("last_day") >= months.first)
    )
    start_delta = struct(
        date_sub(greatest("first_day", lit(months.first)), 1).alias("day"),
        lit(1).alias("step"),
    )
    end_delta = struct(
        least("last_day", lit(months.last_day)).alias("day"), lit(-1).alias("step")
    )
    deltas = in_range.select(
        *SLICE_KEYS, inline(array(start_delta, end_delta))
    ).groupBy(*SLICE_KEYS, "day")
    deltas = deltas.agg(F.sum("step").alias("step")).withColumn(
        "service_month", explode(lit(list(months)))
    )

    month_end = last_day("service_month")
    days_after = least(greatest(datediff(month_end, "day"), lit(0)), F.day(month_end))
    monthly = deltas.groupBy(*SLICE_KEYS, "service_month").agg(
        F.sum(col("step") * days_after).alias("days")
    )
    rolling_years = with_report_months(monthly, report_months).groupBy(
        "report_month", *SLICE_KEYS
    )
    return rolling_years.agg(
        F.sum(col("days") / F.day(month_end)).alias("insured_months")
    )


def find_uncovered_claims(claims: DataFrame, periods: DataFrame) -> DataFrame:
    """Return claims with no cover on the service date, adding ``last_covered``, ``next_covered`` and ``reason``.

    Claims with a null patient or service date are dropped. A patient's merged intervals are disjoint, so the
    date range bounds the collected array. The lookup has one row per patient, so the join cannot fan out.
    """
    intervals_agg = collect_list(struct("first_day", "last_day")).alias("spells")
    cover_by_patient = (
        merge_cover_periods(periods).groupBy("patient_id").agg(intervals_agg)
    )
    service_date = col("service_date")
    intervals = col("spells")
    is_covered = exists(
        intervals,
        lambda interval: service_date.between(
            interval["first_day"], interval["last_day"]
        ),
    )
    nearest_dates = {
        "last_covered": array_max(
            F.filter(intervals["last_day"], lambda day: day < service_date)
        ),
        "next_covered": array_min(
            F.filter(intervals["first_day"], lambda day: day > service_date)
        ),
    }
    reason = (
        when(intervals.isNull(), "never_covered")
        .when(isnull("last_covered"), "before_cover")
        .when(isnull("next_covered"), "after_cover")
        .otherwise("in_gap")
    )
    joined = join_lookup(
        claims.dropna(subset=["patient_id", "service_date"]),
        cover_by_patient,
        ["patient_id"],
    )
    return (
        joined.filter(intervals.isNull() | ~is_covered)
        .withColumns(nearest_dates)
        .withColumn("reason", reason)
        .drop("spells")
    )


def cost_per_insured_month(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling cost and pairs per insured month, to separate price increases from higher utilization.

    Insured months include patients without claims, and cost includes claims outside cover. Days in a
    patient's overlapping cover periods count once.
    """
    exposure = insured_months(
        cover_spells_by_slice(Sources(spark, source_dir), settings),
        settings.report_months,
    )
    exposure = exposure.withColumnsRenamed(
        {"slice_name": "cover_name", "slice_value": "cover_value"}
    )
    is_cover_slice = col("slice_name").isin(*COVER_SLICES)
    exposure_keys = {
        "cover_name": when(is_cover_slice, col("slice_name")).otherwise(TOTAL),
        "cover_value": when(is_cover_slice, col("slice_value")).otherwise(ALL),
    }
    series = rolling_by_slice(
        load_loss_rows(spark, source_dir, settings), settings
    ).withColumns(exposure_keys)
    return join_null_safe(
        series, exposure, ["report_month", *exposure_keys], "left"
    ).select(
        *SERIES_KEYS,
        coalesce_zero("insured_months").alias("insured_months"),
        "pairs",
        "loss",
        "avg_bill",
        *[
            safe_divide(name, "insured_months").alias(f"{name}_per_insured_month")
            for name in ("loss", "pairs")
        ],
    )


def cost_by_cover_tenure(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare rolling cost per insured month across new, renewed and returning patients, for first-year pricing.

    Each eligible claim, including late ones, counts once under the patient's tenure on the service date. Claims
    without eligible cover on that date are labelled ``uncovered``, with no insured months, so loss totals reconcile.
    """
    sources = Sources(spark, source_dir)
    months = settings.report_months
    phases = materialize(
        split_tenure_phases(
            merge_cover_periods(select_eligible_periods(sources, settings))
        )
    )
    tenure_slices = phases.withColumns(
        {"slice_name": lit("tenure"), "slice_value": col("tenure")}
    )
    exposure = (
        insured_months(tenure_slices, months)
        .filter(col("insured_months") > 0)
        .withColumnRenamed("slice_value", "tenure")
    )
    claims = with_tenure(
        select_eligible(sources, settings).filter(
            covered_months(months).cover("service_date")
        ),
        phases,
    )
    rolling_years = [
        Period({"report_month": month}, {"": MonthRange.year_ending(month)})
        for month in months
    ]
    costs = aggregate_by_period(
        claims, rolling_years, ["tenure"], measures=["loss"]
    ).join(exposure, ["report_month", "tenure"], "full")
    zero_filled = {
        "insured_months": coalesce_zero("insured_months"),
        "pairs": coalesce_zero("pairs"),
        "loss": cast_money_or_zero("loss"),
    }
    return costs.withColumns(zero_filled).select(
        "report_month",
        "tenure",
        *zero_filled,
        safe_divide("loss", "pairs").alias("avg_bill"),
        *[
            safe_divide(name, "insured_months").alias(f"{name}_per_insured_month")
            for name in ("loss", "pairs")
        ],
    )


def claims_outside_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """List claims whose patient had no cover on the service date, with the nearest covered dates, for review."""
    sources = Sources(spark, source_dir)
    claim_columns = (
        "record_id",
        "patient_id",
        "holding_id",
        "clinic_id",
        "service_date",
        "loss",
    )
    uncovered = find_uncovered_claims(sources.claims, sources.table("cover_periods"))
    return uncovered.select(*claim_columns, "reason", "last_covered", "next_covered")
