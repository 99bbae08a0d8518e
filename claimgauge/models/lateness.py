"""Predict which claims will miss the on-time cut-off, using features available on the service date."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, dayofmonth, lit, month, sqrt

from claimgauge.functions.dates import is_on_time
from claimgauge.months import MonthRange, shift_month
from claimgauge.operators.eligibility import with_finalization
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources

PREDICTORS = ["clinic_id", "service_type_id", "month_of_year", "week_of_month"]
NUM_HASH_FEATURES = 1 << 16

# Precision of the Gaussian prior on each coefficient, which shrinks small clinics towards the overall rate.
PRIOR_PRECISION = 5.0


def _build_weighted_training_rows(claims: DataFrame) -> DataFrame:
    """Aggregate claims into one weighted row per service month, predictor combination and label.

    Claims from the same clinic and month mostly arrive in a few batches, so their labels are correlated. Their
    total weight is the square root of their count, to avoid overfitting to a single large batch.
    """
    clinic_month_window = Window.partitionBy("clinic_id", "service_month")
    counts = claims.groupBy(
        "service_month", *PREDICTORS, col("is_late").cast("double").alias("label")
    ).count()
    return counts.withColumn(
        "weight", col("count") / sqrt(F.sum("count").over(clinic_month_window))
    )


def predict_lateness(
    training_claims: DataFrame, scoring_claims: DataFrame
) -> DataFrame:
    """Fit a logistic regression on ``training_claims`` and add ``late_probability`` to ``scoring_claims``."""
    weighted_rows = materialize(_build_weighted_training_rows(training_claims))
    weight_by_label = dict(weighted_rows.groupBy("label").sum("weight").collect())
    if len(weight_by_label) < 2:
        return scoring_claims.withColumn(
            "late_probability", lit(next(iter(weight_by_label), 0.5))
        )
    hasher = FeatureHasher(
        inputCols=PREDICTORS,
        categoricalCols=PREDICTORS,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / sum(weight_by_label.values()),
        standardization=False,
        tol=1e-4,
    )
    model = PipelineModel([hasher, regression.fit(hasher.transform(weighted_rows))])
    probability = vector_to_array("probability")[1]

    # The weights favour small clinics, so recalibrate the odds to the late rate across all claims.
    totals = [
        F.sum(col("count") * multiplier)
        for multiplier in (lit(1), col("label"), probability)
    ]
    claim_count, actual_late, expected_late = (
        model.transform(weighted_rows).agg(*totals).first()
    )
    odds_ratio = (actual_late / (claim_count - actual_late)) / (
        expected_late / (claim_count - expected_late)
    )
    calibrated = (
        probability * odds_ratio / (probability * odds_ratio + (1 - probability))
    )
    return model.transform(scoring_claims).select(
        *scoring_claims.columns, calibrated.alias("late_probability")
    )


def late_claim_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each plan-year claim is late, using a model trained on prior years."""
    sources = Sources(spark, source_dir)
    claims = with_finalization(sources.claims, sources.registries).withColumns(
        {
            "is_late": ~is_on_time(settings.grace_months),
            "month_of_year": month("service_date"),
            "week_of_month": ceil(dayofmonth("service_date") / 7),
        }
    )
    training_months = MonthRange(
        settings.history_start, shift_month(settings.january_start, -1)
    )
    plan_year = MonthRange.calendar_year(settings.plan_year)
    scored = predict_lateness(
        *[
            claims.filter(months.cover("service_date"))
            for months in (training_months, plan_year)
        ]
    )
    return scored.select(
        "record_id", "clinic_id", "service_date", "is_late", "late_probability"
    )
