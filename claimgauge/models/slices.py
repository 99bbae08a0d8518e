"""Estimate relativities for overlapping slices and adjust the average bill for changes in portfolio mix."""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimgauge.columns import SLICE_DIMENSIONS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.dates import is_on_time
from claimgauge.functions.groups import ALL, TOTAL
from claimgauge.functions.measures import count_distinct_pairs, sum_or_zero
from claimgauge.models.factors import Factor, FactorFit, fit_factors
from claimgauge.months import MonthRange, shift_month
from claimgauge.operators.periods import Period, aggregate_by_period, with_avg_bill
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.stored import TableSpec, get_target_folder

log = logging.getLogger(__name__)

# The total row stores the base bill in the factor column.
SLICE_FACTORS = TableSpec(
    "slice_factors",
    {
        "slice_name": "string",
        "slice_value": "string",
        "factor": "double",
        "converged": "boolean",
        "iterations": "int",
        "largest_error": "double",
    },
)

MIX_SLICES = ("region", "holding_size", "price_category", "age_band")
RAKING_SWEEPS = 20


def factors_to_dataframe(spark: SparkSession, fit: FactorFit) -> DataFrame:
    """Convert a factor fit to a DataFrame with the ``slice_factors`` schema."""
    arrow_table = pa.Table.from_pylist(
        [vars(factor) for factor in (Factor(TOTAL, ALL, fit.base), *fit.factors)]
    )
    convergence_cols = [lit(fit.converged), lit(fit.iterations), lit(fit.largest_error)]
    return (
        spark.createDataFrame(arrow_table)
        .select("*", *convergence_cols)
        .toDF(*SLICE_FACTORS.schema)
    )


def rake_to_base_mix(
    on_time_claims: DataFrame, report_months: MonthRange, base_month: date
) -> DataFrame:
    """Rake each month's cells to the base month's slice marginals and return raw and adjusted average bills.

    Each month is raked in a single task, but its claims are first aggregated to one row per combination of
    the four slices, which is a few hundred rows at any scale.
    """
    periods = [
        Period(
            {"report_month": month},
            {
                "": MonthRange.year_ending(month),
                "base_": MonthRange.year_ending(base_month),
            },
        )
        for month in report_months
    ]
    cells = with_avg_bill(
        aggregate_by_period(on_time_claims, periods, MIX_SLICES)
    ).drop("loss", "base_loss")

    def rake_month(pdf: pd.DataFrame) -> pd.DataFrame:
        slice_codes = [
            pd.factorize(pdf[name], use_na_sentinel=False)[0] for name in MIX_SLICES
        ]
        targets = [
            np.bincount(codes, pdf["base_pairs"])[codes] for codes in slice_codes
        ]
        is_valid = (pdf["pairs"].to_numpy() > 0) & np.all(targets, axis=0)
        if not is_valid.any():
            return pd.DataFrame()
        bills = pdf["avg_bill"][is_valid]
        pairs = pdf["pairs"][is_valid].to_numpy(dtype=float)
        weights = pairs.copy()
        for _ in range(RAKING_SWEEPS):
            for codes, target in zip(slice_codes, targets, strict=True):
                weights *= (
                    target[is_valid]
                    / np.bincount(codes[is_valid], weights)[codes[is_valid]]
                )
        raw_avg = np.average(bills, weights=pairs)
        adjusted_avg = np.average(bills, weights=weights)
        return pd.DataFrame(
            [(pdf["report_month"].iloc[0], len(bills), raw_avg, adjusted_avg)]
        )

    schema = "report_month date, cell_count bigint, raw_avg_bill double, adjusted_avg_bill double"
    return cells.groupBy("report_month").applyInPandas(rake_month, schema)


def slice_relativities(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit one factor per slice value to separate the effects of the six overlapping slices on plan-year bills.

    Returns each combination of slice values that has a positive loss, with its fitted bill. The factors
    are written to ``slice_factors`` along with the convergence status.
    """
    cells = materialize(
        load_loss_rows(spark, source_dir, settings)
        .where(MonthRange.calendar_year(settings.plan_year).cover("service_month"))
        .groupBy(*SLICE_DIMENSIONS)
        .agg(count_distinct_pairs().alias("pairs"), sum_or_zero("loss").alias("loss"))
        .where(col("loss") > 0)
    )
    fit = fit_factors(cells, SLICE_DIMENSIONS)
    level, status = (
        (logging.INFO, "converged")
        if fit.converged
        else (logging.WARNING, "did not converge")
    )
    log.log(
        level,
        "slice factors %s in %d steps, largest error %.1e",
        status,
        fit.iterations,
        fit.largest_error,
    )
    SLICE_FACTORS.at(get_target_folder(spark, settings)).overwrite(
        factors_to_dataframe(spark, fit)
    )
    return fit.with_bill(cells, SLICE_DIMENSIONS, "fitted_bill")


def mix_adjusted_avg_bill(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    base_month: date | None = None,
) -> DataFrame:
    """Compute the on-time rolling average bill with the portfolio mix held constant as of ``base_month``.

    ``base_month`` defaults to the December before the plan year.
    """
    on_time_claims = load_loss_rows(spark, source_dir, settings).where(
        is_on_time(settings.grace_months)
    )
    return rake_to_base_mix(
        on_time_claims,
        settings.report_months,
        base_month or shift_month(settings.january_start, -1),
    )
