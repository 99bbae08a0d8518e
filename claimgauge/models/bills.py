"""Slice-based model of yearly bills per patient-clinic pair, so segments without a base year can also be planned."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from claimgauge.columns import PATIENT_CLINIC_KEYS, SLICE_DIMENSIONS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.measures import safe_divide, total, sum_or_zero
from claimgauge.models.factors import FactorFit, fit_factors
from claimgauge.months import MonthRange
from claimgauge.operators.joins import join_null_safe
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize

# Credibility constant: above this many cases, a clinic's own experience outweighs the slice-based prediction.
CLINIC_CREDIBILITY = 20


def aggregate_yearly_cases(losses: DataFrame) -> DataFrame:
    """Sum losses into one ``bill`` per patient-clinic pair, slice combination and ``year``."""
    return losses.groupBy(
        F.year("service_month").alias("year"), *PATIENT_CLINIC_KEYS, *SLICE_DIMENSIONS
    ).agg(sum_or_zero("loss").alias("bill"))


def _extrapolated_year_factor(fit: FactorFit, year: int) -> float:
    """Extrapolate the fitted year factors to ``year`` using a log-linear trend."""
    year_factors = {
        int(factor.value): factor.factor
        for factor in fit.factors
        if factor.column == "year"
    }
    if len(year_factors) < 2:
        return 1.0
    _, intercept = np.polyfit(
        [past_year - year for past_year in year_factors],
        np.log(list(year_factors.values())),
        1,
    )
    return float(np.exp(intercept))


def predict_bills(cases: DataFrame, year: int) -> DataFrame:
    """Return the cases for ``year`` with a ``predicted_bill`` from a model trained on earlier years only.

    The prediction is the product of slice factors, a trend, and the clinic's actual-to-expected ratio,
    which is shrunk towards 1 for clinics with few cases. ``cases`` should be materialized.
    """
    features = ["year", *SLICE_DIMENSIONS]
    training = cases.filter(col("year") < year).withColumn(
        "bill", greatest("bill", lit(0))
    )
    cells = training.groupBy(*features).agg(
        count("*").alias("pairs"), total("bill").alias("loss")
    )
    fit = fit_factors(
        materialize(cells.filter(col("loss") > 0)), features, tolerance=1e-3
    )

    training = fit.with_bill(training, features, "expected")
    actual_to_expected = safe_divide("bill", "expected")
    clinic_factor = (F.sum(actual_to_expected) + CLINIC_CREDIBILITY) / (
        count("*") + CLINIC_CREDIBILITY
    )
    clinic_factors = training.groupBy("clinic_id").agg(
        clinic_factor.alias("clinic_factor")
    )
    predicted = (
        col("expected")
        * _extrapolated_year_factor(fit, year)
        * coalesce("clinic_factor", lit(1.0))
    )
    scored = fit.with_bill(
        cases.filter(col("year") == year), SLICE_DIMENSIONS, "expected"
    )
    scored = join_null_safe(scored, clinic_factors, ["clinic_id"], "left")
    return scored.select(
        *PATIENT_CLINIC_KEYS,
        *SLICE_DIMENSIONS,
        "bill",
        predicted.alias("predicted_bill"),
    )


def pair_bill_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the plan-year bill for each patient-clinic pair and slice combination from prior years."""
    months = MonthRange(
        settings.history_start, MonthRange.calendar_year(settings.plan_year).last
    )
    losses = load_loss_rows(spark, source_dir, settings).filter(
        months.cover("service_month")
    )
    return predict_bills(
        materialize(aggregate_yearly_cases(losses)), settings.plan_year
    )
