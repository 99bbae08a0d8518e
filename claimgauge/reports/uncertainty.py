"""Standard errors of the rolling average bill and its year-over-year change.

The average bill is a ratio of two sums over patients, and a patient's patient-clinic pairs are not independent.
Its standard error is therefore that of a ratio estimator clustered by patient, where a patient's *influence* is
``(patient loss - average bill * patient pairs) / total pairs``. Many patients appear in both years, so the standard
error of the change accounts for the covariance by differencing each patient's influences before squaring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from claimgauge.columns import PATIENT_CLINIC_KEYS, SLICE_DIMENSIONS
from claimgauge.datasets.fact import load_reusable_loss_rows
from claimgauge.functions.dates import is_on_time, month_number
from claimgauge.functions.groups import SLICE_KEYS, explode_scenarios, explode_slices
from claimgauge.functions.measures import coalesce_zero
from claimgauge.months import MONTHS_IN_YEAR, MonthRange, month_ordinal
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.periods import BLOCK_SIZE, GROUPS_PER_ROW, with_avg_bill
from claimgauge.operators.rolling import covered_months
from claimgauge.operators.spread import spread
from claimgauge.reports.headline import SERIES_KEYS, rolling_by_slice
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize

GROUP_KEYS = ("scenario", *SLICE_KEYS)
# Number of monthly sums that use as much memory as one narrow aggregate row.
MONTHS_PER_ROW = 8


def patient_series(
    losses: DataFrame, months: MonthRange, grace_months: int
) -> DataFrame:
    """Return one row per patient and ``GROUP_KEYS``, with rolling ``clinics`` and ``losses`` arrays indexed by month.

    Rows are pre-aggregated and repartitioned by patient before being exploded into groups, and all months are computed
    in one pass, so exploded rows are never shuffled. Rows per patient are bounded by the clinic and month counts.
    """
    offsets = range(len(months))
    service_offset = (
        month_number("service_month") - month_ordinal(months.first)
    ).alias("served")
    grouped = losses.groupBy(
        *PATIENT_CLINIC_KEYS,
        *SLICE_DIMENSIONS,
        is_on_time(grace_months).alias("on_time"),
        service_offset,
    )
    df = grouped.agg(coalesce_zero(F.sum("loss")).cast("double").alias("loss"))
    df = spread(
        df, ["patient_id"], GROUPS_PER_ROW * (1 + len(months) // MONTHS_PER_ROW)
    )

    def in_window_sql(offset: int) -> str:
        return f"served > {offset - MONTHS_IN_YEAR} AND served <= {offset}"

    mask_exprs = {
        f"mask_{block}": " | ".join(
            f"IF({in_window_sql(offset)}, {1 << bit}L, 0L)"
            for bit, offset in enumerate(offsets[start : start + BLOCK_SIZE])
        )
        for block, start in enumerate(offsets[::BLOCK_SIZE])
    }
    df = df.withColumns({name: expr(mask_sql) for name, mask_sql in mask_exprs.items()})
    df = df.select("*", inline(explode_scenarios(col("on_time")))).select(
        "*", inline(explode_slices(SLICE_DIMENSIONS))
    )
    pairs_df = df.groupBy(*PATIENT_CLINIC_KEYS, *GROUP_KEYS).agg(
        *(bit_or(name).alias(name) for name in mask_exprs),
        *(
            expr(f"sum(IF({in_window_sql(offset)}, loss, 0D)) AS loss_{offset}")
            for offset in offsets
        ),
    )
    clinic_counts_sql = ", ".join(
        f"sum(bit_get(mask_{offset // BLOCK_SIZE}, {offset % BLOCK_SIZE}))"
        for offset in offsets
    )
    loss_sums_sql = ", ".join(f"sum(loss_{offset})" for offset in offsets)
    by_patient = pairs_df.groupBy("patient_id", *GROUP_KEYS)
    return by_patient.agg(
        expr(f"array({clinic_counts_sql}) AS clinics"),
        expr(f"array({loss_sums_sql}) AS losses"),
    )


def standard_errors(losses: DataFrame, settings: Settings) -> DataFrame:
    """Compute the rolling average bill and its year-over-year change per slice value, with standard errors.

    ``losses`` is read twice: computing the averages first avoids the precision loss of subtracting large sums.
    """
    months = settings.report_months
    offset = col("step")
    prior_year_offset = offset - MONTHS_IN_YEAR

    def get_metric(name: str, index: Column) -> Column:
        return get("figures", index)[name]

    def influence(index: Column) -> Column:
        return (
            get("losses", index) - get_metric("avg_bill", index) * get("clinics", index)
        ) / get_metric("pairs", index)

    def count_patients(index: Column) -> Column:
        return count_if(get("clinics", index) > 0)

    def root_sum_of_squares(value: Column) -> Column:
        return sqrt(F.sum(value * value))

    series_df = join_null_safe(
        patient_series(losses, months, settings.grace_months),
        _build_metric_arrays(losses, settings),
        GROUP_KEYS,
    )
    patient_months_df = series_df.withColumn(
        "step", explode(sequence(lit(0), lit(len(months) - 1)))
    )
    influence_diff = influence(offset) - influence(prior_year_offset)
    stats_df = patient_months_df.groupBy(*GROUP_KEYS, "step").agg(
        count_patients(offset).alias("patient_count"),
        F.max(get_metric("pairs", offset)).alias("pairs"),
        F.max(get_metric("avg_bill", offset)).alias("avg_bill"),
        when(count_patients(offset) > 1, root_sum_of_squares(influence(offset))).alias(
            "bill_se"
        ),
        F.max(
            get_metric("avg_bill", offset) - get_metric("avg_bill", prior_year_offset)
        ).alias("yearly_change"),
        when(
            (count_patients(offset) > 1) & (count_patients(prior_year_offset) > 1),
            root_sum_of_squares(influence_diff),
        ).alias("change_se"),
    )
    report_df = stats_df.filter(col("patient_count") > 0).withColumn(
        "report_month", add_months(lit(months.first), offset)
    )
    return report_df.select(
        *SERIES_KEYS,
        "patient_count",
        "pairs",
        "avg_bill",
        "bill_se",
        "yearly_change",
        "change_se",
    )


def _build_metric_arrays(losses: DataFrame, settings: Settings) -> DataFrame:
    """Build a ``figures`` array per ``GROUP_KEYS``, indexed by report month, with nulls for months without data."""
    months = settings.report_months
    metrics_by_month = map_from_entries(
        collect_list(struct("report_month", struct("pairs", "avg_bill")))
    )
    metrics_df = (
        with_avg_bill(rolling_by_slice(losses, settings))
        .groupBy(*GROUP_KEYS)
        .agg(metrics_by_month.alias("by_month"))
    )
    metrics_array = transform(months.as_array(), lambda month: col("by_month")[month])
    return materialize(metrics_df.select(*GROUP_KEYS, metrics_array.alias("figures")))


def avg_bill_standard_errors(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report standard errors of the rolling average bill and its change, for both scenarios and every slice value.

    A year-over-year change of more than about twice ``change_se`` is statistically significant. A standard error
    requires at least two patients, and a change requires a row 12 months earlier. Null patient IDs count as a single
    patient, and a null loss counts as 0.
    """
    keys = [*PATIENT_CLINIC_KEYS, *SLICE_DIMENSIONS, "service_month", "finalized_month"]
    month_filter = covered_months(settings.report_months).cover("service_month")
    return standard_errors(
        load_reusable_loss_rows(spark, source_dir, settings, keys, month_filter),
        settings,
    )
