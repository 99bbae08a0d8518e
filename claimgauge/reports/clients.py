"""Reports for holdings (client groups) and their companies (employers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import grouping, when

from claimgauge.columns import MEASURE_COLUMNS, PATIENT_CLINIC_KEYS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.measures import (
    count_distinct_pairs,
    cast_money,
    safe_divide,
    total,
)
from claimgauge.operators.eligibility import with_service_year
from claimgauge.operators.peers import with_peer_bill
from claimgauge.operators.periods import (
    aggregate_by_period,
    rolling_year_periods,
    with_avg_bill,
)
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources


def holding_series(losses: DataFrame, settings: Settings) -> DataFrame:
    """Compute on-time rolling metrics per holding, with the average bill of other holdings of the same size."""
    on_time_losses = losses.filter(is_on_time(settings.grace_months))
    totals = aggregate_by_period(
        on_time_losses,
        rolling_year_periods(settings.report_months),
        ["holding_id", "holding_size"],
    )
    return with_peer_bill(
        with_avg_bill(totals), ["report_month", "holding_size"]
    ).select(
        "report_month",
        "holding_id",
        "holding_size",
        "pairs",
        "loss",
        "avg_bill",
        "peer_avg_bill",
        safe_divide("avg_bill", "peer_avg_bill").alias("peer_ratio"),
    )


def savings_by_client(claims: DataFrame) -> DataFrame:
    """Roll up yearly gross cost, deductible and review savings, and net cost to company, holding and total grain."""
    rollup_keys = ["service_year", "holding_id", "company_id"]
    amount_columns = ["loss", "loss_fr", "loss_fr_exp"]
    gross, after_deductible, net = (total(name) for name in amount_columns)
    grain = (
        when(grouping("holding_id") == 1, "total")
        .when(grouping("company_id") == 1, "holding")
        .otherwise("company")
    )
    totals = {
        "gross_loss": gross,
        "deductible_saving": cast_money(gross - after_deductible),
        "review_saving": cast_money(after_deductible - net),
        "net_loss": net,
        "pairs": count_distinct_pairs(),
    }
    return (
        with_service_year(claims.dropna(subset=list(MEASURE_COLUMNS)))
        .groupBy(*rollup_keys, *PATIENT_CLINIC_KEYS)
        .agg(*[total(name).alias(name) for name in amount_columns])
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(grain.alias("grain"), *[expr.alias(name) for name, expr in totals.items()])
        .select("service_year", "grain", "holding_id", "company_id", *totals)
        .withColumn("net_avg_bill", safe_divide("net_loss", "pairs"))
    )


def avg_bill_by_holding(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Benchmark each holding's rolling average bill against other holdings of the same size."""
    return holding_series(
        load_loss_rows(spark, source_dir, settings, sliced=False), settings
    )


def deductible_and_review_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report savings from deductibles and expert review by company, holding and year.

    Only claims with all four amounts are included, so gross cost minus both savings equals net cost.
    """
    return savings_by_client(Sources(spark, source_dir).claims)
