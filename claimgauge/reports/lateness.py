"""Late-arriving claim reports: loss development, outstanding backlog and lateness by clinic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    grouping,
    inline,
    lead,
    least,
    lit,
    max_by,
    product,
    sequence,
    struct,
    transform,
    when,
)

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.dates import is_on_time, calendar_months_between
from claimgauge.functions.measures import (
    cast_money,
    coalesce_zero,
    safe_divide,
    total,
    sum_or_zero,
)
from claimgauge.months import MonthRange
from claimgauge.operators.eligibility import with_finalization, with_service_year
from claimgauge.operators.periods import (
    aggregate_by_period,
    rolling_year_periods,
    with_avg_bill,
)
from claimgauge.operators.ranks import percentile_position
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources


def development_triangle(
    claims: DataFrame, registries: DataFrame, months: MonthRange
) -> DataFrame:
    """Compute incremental loss, cumulative loss and cumulative pair count by service month and finalization lag."""
    lag = greatest(calendar_months_between("service_month", "finalized_month"), lit(0))
    finalized_claims = (
        with_finalization(claims.filter(months.cover("service_date")), registries)
        .filter(col("finalized_month").isNotNull())
        .select("service_month", *PATIENT_CLINIC_KEYS, lag.alias("lag"), "loss")
    )
    # Use grouping sets to get each pair's earliest lag and each lag's total loss in a single pass.
    is_pair = col("is_pair")
    incremental_totals = (
        finalized_claims.groupingSets(
            [["service_month", *PATIENT_CLINIC_KEYS], ["service_month", "lag"]],
            "service_month",
            *PATIENT_CLINIC_KEYS,
            "lag",
        )
        .agg(
            (grouping("lag") == 1).alias("is_pair"),
            F.min("lag").alias("arrival"),
            total("loss").alias("loss"),
        )
        .groupBy("service_month", "arrival")
        .agg(
            count_if(is_pair).alias("pairs"),
            total(when(~is_pair, col("loss"))).alias("loss"),
        )
    )
    observed_lags = sequence(
        lit(0), calendar_months_between("service_month", lit(months.last))
    )
    has_arrived = col("arrival") <= col("lag_months")
    return (
        incremental_totals.withColumn("lag_months", explode(observed_lags))
        .groupBy("service_month", "lag_months")
        .agg(
            sum_or_zero(when(col("arrival") == col("lag_months"), col("loss"))).alias(
                "loss"
            ),
            sum_or_zero(when(has_arrived, col("loss"))).alias("cum_loss"),
            coalesce_zero(F.sum(when(has_arrived, col("pairs")))).alias("cum_pairs"),
        )
        .withColumn("cum_avg_bill", safe_divide("cum_loss", "cum_pairs"))
    )


def complete_triangle(triangle: DataFrame) -> DataFrame:
    """Project each month's latest loss and pair count to ultimate values using the chain-ladder method."""
    month_window = Window.partitionBy("service_month").orderBy("lag_months")
    metrics = ("loss", "pairs")
    with_next_lag = triangle.withColumns(
        {f"next_{name}": lead(f"cum_{name}").over(month_window) for name in metrics}
    )
    is_latest_lag = col("next_pairs").isNull()
    link_ratios = [
        coalesce(safe_divide(F.sum(f"next_{name}"), F.sum(f"cum_{name}")), lit(1.0))
        for name in metrics
    ]
    cumulative_factors = (
        with_next_lag.filter(~is_latest_lag)
        .groupBy("lag_months")
        .agg(
            *[
                factor.alias(name)
                for factor, name in zip(link_ratios, metrics, strict=True)
            ]
        )
        .withColumn("last_lag", explode(sequence(lit(0), "lag_months")))
        .groupBy("last_lag")
        .agg(*[product(name).alias(f"{name}_factor") for name in metrics])
    )
    latest_diagonal = with_next_lag.filter(is_latest_lag).select(
        "service_month",
        col("lag_months").alias("last_lag"),
        *[col(f"cum_{name}").alias(f"known_{name}") for name in metrics],
    )
    ultimate_values = [
        (col(f"known_{name}") * coalesce(f"{name}_factor", lit(1.0))).alias(
            f"final_{name}"
        )
        for name in metrics
    ]
    projected = latest_diagonal.join(cumulative_factors, "last_lag", "left").select(
        *latest_diagonal.columns, *ultimate_values
    )
    return projected.withColumn(
        "final_avg_bill", safe_divide("final_loss", "final_pairs")
    )


def sweep_grace_periods(
    losses: DataFrame, report_months: MonthRange, longest_grace: int
) -> DataFrame:
    """Compute rolling metrics and share of total loss for each grace period from 0 to ``longest_grace`` months."""
    unlimited_grace = longest_grace + 1
    # ``least`` skips nulls, so a batch that was never finalized falls in the unlimited grace bucket.
    required_grace = greatest(
        least(
            calendar_months_between("service_month", "finalized_month"),
            lit(unlimited_grace),
        ),
        lit(0),
    )
    grace_groups = transform(
        sequence("needed", lit(unlimited_grace)),
        lambda months: struct(months.alias("grace_months")),
    )
    totals = aggregate_by_period(
        losses.withColumn("needed", required_grace),
        rolling_year_periods(report_months),
        ["needed"],
        regroup=[grace_groups],
    )
    total_loss = max_by("loss", "grace_months").over(Window.partitionBy("report_month"))
    with_loss_share = with_avg_bill(totals).withColumn(
        "loss_share", safe_divide("loss", total_loss)
    )
    return with_loss_share.filter(col("grace_months") < unlimited_grace)


def score_lateness(
    claims: DataFrame, registries: DataFrame, grace_months: int
) -> DataFrame:
    """Compute late claim totals and exact delay percentiles per clinic and year from a days-to-finalize histogram."""
    group_keys = ["clinic_id", "service_year"]
    delay_days = col("days")
    claim_count = col("claim_rows")
    is_late = col("finalized_month").isNotNull() & ~is_on_time(grace_months)
    delay_histogram = (
        with_finalization(with_service_year(claims), registries)
        .groupBy(*group_keys, datediff("finalized_date", "service_date").alias("days"))
        .agg(
            count("*").alias("claim_rows"),
            count_if(is_late).alias("late_rows"),
            total(when(is_late, col("loss"))).alias("late_loss"),
        )
    )
    clinic_year_window = Window.partitionBy(*group_keys)
    finalized_count = F.sum(when(delay_days.isNotNull(), claim_count))
    cumulative_counts = delay_histogram.withColumns(
        {
            "through": finalized_count.over(clinic_year_window.orderBy("days")),
            "finalized": finalized_count.over(clinic_year_window),
        }
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum(claim_count).alias("claim_rows"),
        F.sum("late_rows").alias("late_rows"),
        coalesce_zero(F.sum(when(delay_days.isNull(), claim_count))).alias(
            "unfinalized_rows"
        ),
        safe_divide(F.sum("late_rows"), F.sum(claim_count)).alias("late_share"),
        sum_or_zero("late_loss").alias("late_loss"),
        F.min(
            when(col("through") >= percentile_position(50, "finalized"), delay_days)
        ).alias("median_days"),
        F.min(
            when(col("through") >= percentile_position(90, "finalized"), delay_days)
        ).alias("p90_days"),
    )


def daily_backlog(
    claims: DataFrame, registries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily backlog as a running sum of open and close events, avoiding a row per claim per open day."""
    service_date = col("service_date")
    finalized_date = col("finalized_date")
    daily_batch_totals = (
        claims.filter(service_date.isNotNull())
        .groupBy("registry_id", "service_type_id", "service_date")
        .agg(count("*").alias("open_rows"), sum_or_zero("loss").alias("open_loss"))
    )
    # All claims in a batch are finalized on the same day, so it is open from its earliest service date until then.
    is_batch_start = service_date == F.min(service_date).over(
        Window.partitionBy("registry_id", "service_type_id")
    )
    ever_open = (finalized_date.isNull() | (finalized_date > service_date)).cast("int")
    end_exclusive = lit(end_date + timedelta(days=1))
    events = array(
        *[
            struct(
                greatest(least(day, end_exclusive), lit(start_date)).alias("day"),
                sign.alias("sign"),
            )
            for day, sign in (
                (service_date, ever_open),
                (finalized_date, -ever_open),
                (lit(start_date), lit(0)),
            )
        ]
    )
    metrics = ("open_rows", "open_loss", "open_registries")
    daily_deltas = (
        with_finalization(daily_batch_totals, registries)
        .withColumn("open_registries", is_batch_start.cast("int"))
        .select("service_type_id", *metrics, inline(events))
        .groupBy("service_type_id", "day")
        .agg(*[F.sum(col(name) * col("sign")).alias(name) for name in metrics])
        .filter(col("day") <= lit(end_date))
    )
    service_type_window = Window.partitionBy("service_type_id").orderBy("day")
    valid_until = date_sub(
        coalesce(lead("day").over(service_type_window), end_exclusive), 1
    )
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(service_type_window) for name in metrics}
        | {"until": valid_until}
    )
    backlog = running_totals.select(
        explode(sequence("day", "until")).alias("backlog_date"),
        "service_type_id",
        *metrics,
    )
    return backlog.withColumn("open_loss", cast_money("open_loss"))


def late_data_triangle(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how each service month's loss, pair count and average bill develop as its batches are finalized."""
    sources = Sources(spark, source_dir)
    return development_triangle(
        sources.claims, sources.registries, settings.closed_months
    )


def late_loss_completion(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the ultimate loss and average bill of incomplete months from historical development patterns."""
    return complete_triangle(
        materialize(late_data_triangle(spark, source_dir, settings))
    )


def grace_period_sweep(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    longest_grace: int = 6,
) -> DataFrame:
    """Report the sensitivity of the rolling average bill to the grace period for late batches."""
    losses = load_loss_rows(spark, source_dir, settings, sliced=False)
    return sweep_grace_periods(losses, settings.report_months, longest_grace)


def clinic_lateness_scorecard(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each clinic's share of late claims and days to finalization.

    A claim whose batch has no timestamps is counted as unfinalized, not as late.
    """
    sources = Sources(spark, source_dir)
    return score_lateness(sources.claims, sources.registries, settings.grace_months)


def unfinalized_backlog(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the count and amount of claims incurred but not yet finalized, per day and service type."""
    sources = Sources(spark, source_dir)
    yesterday = settings.run_date - timedelta(days=1)
    return daily_backlog(
        sources.claims, sources.registries, settings.history_start, yesterday
    )
