"""Alert when a clinic's year-to-date loss exceeds last year's, prorated and adjusted by the plan's inflation rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimgauge.functions.measures import MONEY_TYPE, sum_or_zero
from claimgauge.months import MONTHS_IN_YEAR, MonthRange
from claimgauge.plans.method import inflation_factor
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.stored import TableSpec, id_bucket
from claimgauge.streaming.runner import cached, start

ALERTS = TableSpec(
    "plan_overrun_alerts",
    {
        "clinic_id": "bigint",
        "service_type_id": "int",
        "alert_month": "date",
        "base_loss": MONEY_TYPE,
        "ytd_loss": MONEY_TYPE,
        "ytd_budget": "double",
        "overrun_months": "int",
        "bucket": "int",
    },
    partition_by=("bucket",),
    key=("clinic_id", "service_type_id"),
)


def detect_budget_overruns(claims: DataFrame, settings: Settings) -> DataFrame:
    """Return the plan year's first overrun per clinic and service type; ``alert_month`` is null if there is none.

    The streaming state is thirteen sums per key, regardless of claim volume. Loss and budget are scaled by
    twelve and compared as decimals, so rounding never flags a month that is exactly on budget.
    """
    base_year = MonthRange.year_before(settings.january_start)
    plan_year = MonthRange.calendar_year(settings.plan_year)

    def sum_loss(months: MonthRange) -> Column:
        return sum_or_zero(when(months.cover("service_date"), col("loss")))

    def scaled_ytd_budget(month: Column) -> Column:
        return (
            col("base_loss")
            * month["number"].cast("decimal(2)")
            * inflation_factor(settings.inflation)
        )

    def is_over_budget(month: Column) -> Column:
        return (col("base_loss") > 0) & (
            month["ytd_loss"] * MONTHS_IN_YEAR > scaled_ytd_budget(month)
        )

    ytd_losses = [
        struct(
            lit(month.month).alias("number"),
            sum_loss(MonthRange(plan_year.first, month)).alias("ytd_loss"),
        )
        for month in plan_year
    ]
    both_years = MonthRange(base_year.first, plan_year.last)
    first_overrun = get("overruns", 0)
    return (
        claims.filter(col("clinic_id").isNotNull() & both_years.cover("service_date"))
        .groupBy(*ALERTS.key)
        .agg(sum_loss(base_year).alias("base_loss"), array(*ytd_losses).alias("months"))
        .withColumn("overruns", F.filter("months", is_over_budget))
        .select(
            *ALERTS.key,
            add_months(lit(base_year.last), first_overrun["number"]).alias(
                "alert_month"
            ),
            "base_loss",
            first_overrun["ytd_loss"].alias("ytd_loss"),
            (scaled_ytd_budget(first_overrun).cast("double") / MONTHS_IN_YEAR).alias(
                "ytd_budget"
            ),
            size("overruns").alias("overrun_months"),
            id_bucket("clinic_id").alias("bucket"),
        )
    )


def start_overrun_alert_stream(
    claims: DataFrame,
    folder: HadoopPath,
    settings: Settings = DEFAULTS,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that inserts, updates and deletes stored alerts as claims and refunds arrive."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            ALERTS.at(folder).upsert(batch_df, deleted=isnull("alert_month"))

    writer = (
        detect_budget_overruns(claims, settings)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, ALERTS.name, folder, every)


def read_active_alerts(folder: HadoopPath) -> DataFrame:
    """Read the active alerts as of the last committed micro-batch."""
    return ALERTS.at(folder).read().drop("bucket")
