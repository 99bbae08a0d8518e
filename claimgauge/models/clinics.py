"""Clinic price models fitted to billing data, used to validate the maintained price categories."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    struct,
    var_pop,
    year,
)

from claimgauge.functions.classify import first_match
from claimgauge.functions.measures import count_distinct_with_nulls, safe_divide
from claimgauge.operators.eligibility import with_service_year
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.lookups import select_unambiguous_values
from claimgauge.operators.pricing import pricelist_ratings
from claimgauge.operators.services import select_single_service_claims
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources

# Minimum number of positive claims needed for a reliable estimate of a clinic's prices.
MIN_CLAIMS = 10
NUM_FOLDS = 10
MIN_VARIANCE = 1e-6


def _aggregate_log_prices(claims: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the claim count and sum of log losses, the sufficient statistics for mean log prices."""
    return claims.groupBy(*group_cols).agg(
        count("*").alias("claim_rows"), F.sum(log("loss")).alias("log_sum")
    )


def _mean_residuals(
    cells: DataFrame, effects: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Compute each group's ``effect`` as the mean log price of its claims after subtracting ``effects``."""
    join_keys = [column for column in effects.columns if column != "effect"]
    residual = expr("sum(log_sum - claim_rows * effect) / sum(claim_rows) AS effect")
    return join_null_safe(cells, effects, join_keys).groupBy(*group_cols).agg(residual)


def _mean_effects(cells: DataFrame, group_cols: list[str]) -> DataFrame:
    return cells.groupBy(*group_cols).agg(
        (F.sum("log_sum") / F.sum("claim_rows")).alias("effect")
    )


def _filter_positive_claims(claims: DataFrame) -> DataFrame:
    return claims.filter(col("clinic_id").isNotNull() & (col("loss") > 0))


def fit_price_levels(
    claims: DataFrame, record_services: DataFrame, sweeps: int
) -> DataFrame:
    """Fit log price as a clinic effect plus a service-year effect, using alternating group means.

    Claims are scanned once. Each sweep runs on a materialized aggregate per clinic, service and year.
    """
    service_keys = ["service_id", "service_year"]
    clinic_keys = ["clinic_id"]
    cells = materialize(
        _aggregate_log_prices(
            select_single_service_claims(with_service_year(claims), record_services),
            *clinic_keys,
            *service_keys,
        )
    )
    clinic_effects = _mean_residuals(
        cells, _mean_effects(cells, service_keys), clinic_keys
    )
    for _ in range(sweeps - 1):
        clinic_effects = materialize(
            _mean_residuals(
                cells, _mean_residuals(cells, clinic_effects, service_keys), clinic_keys
            )
        )
    counts = cells.groupBy(*clinic_keys).agg(
        F.sum("claim_rows").alias("claim_rows"), count("*").alias("item_count")
    )
    return counts.join(
        clinic_effects.select(*clinic_keys, exp("effect").alias("price_level")),
        clinic_keys,
    )


def compute_relative_prices(claims: DataFrame) -> DataFrame:
    """Compute ``effect``, the mean log price net of service type and year, for each clinic with enough claims."""
    service_type_keys = ["service_type_id", "service_year"]
    clinic_keys = ["clinic_id"]
    positive_claims = _filter_positive_claims(claims).withColumn(
        "service_year", year("service_date")
    )
    cells = _aggregate_log_prices(positive_claims, *clinic_keys, *service_type_keys)
    counts = cells.groupBy(*clinic_keys).agg(F.sum("claim_rows").alias("claim_rows"))
    effects = _mean_residuals(
        cells, _mean_effects(cells, service_type_keys), clinic_keys
    )
    return counts.filter(col("claim_rows") >= MIN_CLAIMS).join(effects, clinic_keys)


def predict_tiers(clinics: DataFrame, default_tier: str) -> DataFrame:
    """Make out-of-fold tier predictions from each clinic's ``effect`` using linear discriminant analysis."""
    clinics_with_fold = clinics.withColumn("fold", pmod(F.hash("clinic_id"), NUM_FOLDS))
    other_folds = array_except(lit(list(range(NUM_FOLDS))), array("fold"))
    fold_window = Window.partitionBy("fold")
    pooled_variance = F.sum(col("members") * col("spread")).over(fold_window) / F.sum(
        "members"
    ).over(fold_window)
    tier_stats = (
        clinics_with_fold.filter(col("known_tier").isNotNull())
        .select(
            explode(other_folds).alias("fold"),
            col("known_tier").alias("tier"),
            "effect",
        )
        .groupBy("fold", "tier")
        .agg(
            count("*").alias("members"),
            avg("effect").alias("centre"),
            var_pop("effect").alias("spread"),
        )
        .withColumn("variance", greatest(pooled_variance, lit(MIN_VARIANCE)))
    )
    score = log("members") - (col("effect") - col("centre")) ** 2 / (
        2 * col("variance")
    )
    best_tier = F.max(struct(score, "tier"))["tier"]
    return (
        clinics_with_fold.join(tier_stats, "fold", "left")
        .groupBy("clinic_id", "claim_rows", "known_tier")
        .agg(coalesce(best_tier, lit(default_tier)).alias("predicted_tier"))
    )


def cluster_clinics(claims: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Run k-means on standardized log price and log service intensity, numbering clusters by ascending price."""
    clinics = materialize(
        _filter_positive_claims(claims)
        .groupBy("clinic_id")
        .agg(
            count("*").alias("rows"),
            F.sum("loss").alias("loss"),
            count_distinct_with_nulls("patient_id").alias("pairs"),
        )
        .filter(col("rows") >= MIN_CLAIMS)
        .select(
            "clinic_id",
            safe_divide("loss", "rows").alias("mean_price"),
            safe_divide("rows", "pairs").alias("claims_per_pair"),
        )
        .sortWithinPartitions("clinic_id")
    )
    if clinics.isEmpty():
        return clinics.withColumn("cluster_id", lit(1))
    features = clinics.withColumn(
        "logs", array_to_vector(array(log("mean_price"), log("claims_per_pair")))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[scaler, KMeans(k=clusters, seed=seed, maxIter=100, tol=0.01)]
    ).fit(features)
    assignments = model.transform(features)
    cluster_prices = dict(
        assignments.groupBy("prediction").agg(avg(log("mean_price"))).collect()
    )
    ranked = enumerate(sorted(cluster_prices, key=cluster_prices.get), 1)
    cluster_id = first_match(
        (col("prediction") == cluster, rank) for rank, cluster in ranked
    )
    return assignments.select(*clinics.columns, cluster_id.alias("cluster_id"))


def clinic_price_levels(
    spark: SparkSession, source_dir: str, *, sweeps: int = 10
) -> DataFrame:
    """Estimate each clinic's price level from its bills, controlling for service mix."""
    sources = Sources(spark, source_dir)
    return fit_price_levels(sources.claims, sources.record_services, sweeps)


def clinic_tier_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each clinic's price tier from its bills instead of defaulting to the cheapest tier.

    Rated clinics also get an out-of-fold prediction, which can be used to evaluate accuracy.
    """
    sources = Sources(spark, source_dir)
    rules = settings.rules
    ratings = pricelist_ratings(sources, rules).withColumnRenamed("tier", "known_tier")
    clinics = compute_relative_prices(sources.claims).join(
        select_unambiguous_values(ratings, "clinic_id", "known_tier"),
        "clinic_id",
        "left",
    )
    return predict_tiers(materialize(clinics), rules.unrated_tier)


def clinic_price_clusters(
    spark: SparkSession, source_dir: str, *, clusters: int = 7, seed: int = 0
) -> DataFrame:
    """Cluster clinics by price and service intensity, for comparison with the maintained price clusters."""
    return cluster_clinics(Sources(spark, source_dir).claims, clusters, seed)
