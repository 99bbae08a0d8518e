"""Point-in-time snapshots of the headline series at each past refresh, showing how late batches restated it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    lit,
    max_by,
    transform,
    when,
)

from claimgauge.functions.dates import is_on_time, month_number, trunc_to_month
from claimgauge.functions.groups import explode_scenarios
from claimgauge.functions.measures import MONEY_TYPE, cast_money, safe_divide
from claimgauge.months import MonthRange, shift_month
from claimgauge.operators.enrichment import unsliced_claims
from claimgauge.operators.periods import aggregate_by_period, rolling_year_periods
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.stored import TableSpec, get_target_folder
from claimgauge.sources.tables import Sources

HISTORY = TableSpec(
    "refresh_history",
    {
        "scenario": "string",
        "report_month": "date",
        "pairs": "bigint",
        "loss": MONEY_TYPE,
        "avg_bill": "double",
    },
)


def monthly_run_dates(start: date, end: date) -> list[date]:
    """Return one date per month from ``start`` to ``end``, on ``end``'s day of month, clamped to month end."""
    months = MonthRange(shift_month(start, 0), shift_month(end, 0))
    return [
        min(month + timedelta(days=end.day - 1), MonthRange(month, month).last_day)
        for month in months
    ]


def _is_on_time_as_of(run_date: date, grace_months: int) -> Column:
    """Return whether a claim's batch was on time as of the start of ``run_date``; null if not yet loaded."""
    cutoff = lit(run_date)
    received, created, finished = (
        col(name).cast("date")
        for name in ("received_date", "created_at", "finished_at")
    )
    finalized = greatest(
        when(received < cutoff, received), created, when(finished < cutoff, finished)
    )
    return when(
        created.isNull() | (created < cutoff),
        is_on_time(grace_months, trunc_to_month(finalized)),
    )


def replay_series(
    sources: Sources, run_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Compute the rolling series for both scenarios as of each run date, in a single pass over the claims."""
    flag_columns = {run_date: f"on_time_{run_date:%Y%m%d}" for run_date in run_dates}
    claims_df = unsliced_claims(sources, settings).withColumns(
        {
            name: _is_on_time_as_of(run_date, settings.grace_months)
            for run_date, name in flag_columns.items()
        }
    )

    def scenarios_as_of(run_date: date) -> Column:
        on_time = col(flag_columns[run_date])
        scenarios = transform(
            explode_scenarios(on_time), lambda x: x.withField("run_date", lit(run_date))
        )
        return when(on_time.isNotNull(), scenarios).otherwise(array())

    periods = rolling_year_periods(
        replace(settings, run_date=max(run_dates)).report_months
    )
    series_keys = concat(*[scenarios_as_of(run_date) for run_date in run_dates])
    return (
        aggregate_by_period(
            claims_df, periods, list(flag_columns.values()), regroup=[series_keys]
        )
        .filter(col("report_month") < trunc_to_month("run_date"))
        .withColumn("avg_bill", safe_divide("loss", "pairs"))
    )


def with_restatement(history_df: DataFrame) -> DataFrame:
    """Add ``restated_loss``: the change in loss since the previous month's latest run, or null if there was none."""
    window = Window.partitionBy("scenario", "report_month").orderBy(
        month_number("run_date")
    )
    previous_loss = max_by("loss", "run_date").over(window.rangeBetween(-1, -1))
    return history_df.withColumn(
        "restated_loss", cast_money(col("loss") - previous_loss)
    )


def refresh_history_backfill(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    first_run_date: date | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Backfill the history table with the series published by each monthly refresh up to the run date.

    The range starts in the month of ``first_run_date``, which defaults to January of the run date's year.
    Run dates that are already stored are skipped, unless ``rerun`` is set to overwrite them.
    """
    run_dates = monthly_run_dates(
        first_run_date or date(settings.run_date.year, 1, 1), settings.run_date
    )
    history_table = HISTORY.parts_at(
        get_target_folder(spark, settings), "run_date", "date"
    )
    pending_dates = [
        run_date
        for run_date in run_dates
        if rerun or not history_table.part(run_date).is_finished()
    ]
    if pending_dates:
        series_df = materialize(
            replay_series(Sources(spark, source_dir), pending_dates, settings)
        )
        for run_date in pending_dates:
            history_table.part(run_date).overwrite(
                series_df.filter(col("run_date") == run_date)
            )
    return with_restatement(history_table.read()).filter(
        col("run_date").isin(run_dates)
    )
