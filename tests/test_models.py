"""Tests for fitted models: brute-force comparisons, holdout accuracy and target leakage."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from claimgauge import Settings
from claimgauge.columns import SLICE_DIMENSIONS
from claimgauge.models.addresses import address_region_model
from claimgauge.models.bills import pair_bill_model
from claimgauge.models.clinics import (
    clinic_price_clusters,
    clinic_price_levels,
    clinic_tier_model,
    predict_tiers,
)
from claimgauge.models.coherent import coherent_forecast_intervals
from claimgauge.models.factors import fit_factors
from claimgauge.models.lateness import late_claim_model
from claimgauge.models.seasonal import avg_bill_learned_forecast
from claimgauge.models.slices import (
    SLICE_FACTORS,
    mix_adjusted_avg_bill,
    slice_relativities,
)
from claimgauge.months import MonthRange
from claimgauge.plans.root_causes import plan_miss_root_causes
from tests.support.compare import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_tuples,
    fetch_sql_dataframe,
)
from tests.support.odd import generate_edge_case_tables
from tests.support.tables import claim, month, make_registry, write_sources

MIX_CELLS_SQL = """
-- uses: rolling_on_time
SELECT
    report_month::TEXT AS report_month, [COLUMNS('region|holding_size|price_category|age_band')]::TEXT,
    count(DISTINCT (patient_id, clinic_id))::DOUBLE AS pairs, coalesce(sum(loss), 0)::DOUBLE AS loss
FROM rolling_on_time
GROUP BY ALL
"""

LOG_PRICES_SQL = """
-- uses: service_prices
SELECT clinic_id, service_id || '/' || service_year AS item, ln(loss) AS y FROM service_prices
"""

SLICE_OUTCOMES_SQL = """
-- uses: avg_bill_by_slice
SELECT report_month::TEXT AS report_month, slice_name, slice_value, rolling_avg_bill AS actual
FROM avg_bill_by_slice
WHERE scenario = 'on_time' AND slice_name <> 'total'
"""

CLINIC_OUTCOMES_SQL = """
-- uses: rolling_on_time
SELECT
    report_month::TEXT AS report_month, clinic_id::TEXT AS slice_value,
    sum(loss)::DOUBLE / count(DISTINCT [patient_id]) AS actual
FROM rolling_on_time
GROUP BY ALL
"""


@pytest.fixture(scope="module")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


def write_sources_with_altered_future(directory, cutoff_date: date) -> str:
    """Write the edge-case tables with altered losses and registry assignments from the cutoff date onward."""
    tables = generate_edge_case_tables(seed=1)
    for row in tables["claims"]:
        if row["service_date"] and row["service_date"] >= cutoff_date:
            row["loss"] = Decimal(7)
            row["registry_id"] = (
                0 if row["registry_id"] in range(150) else row["registry_id"]
            )
    return write_sources(directory, **tables)


def to_pandas(df) -> pd.DataFrame:
    decimal_casts = {
        name: col(name).cast("double")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    return df.withColumns(decimal_casts).toArrow().to_pandas()


@pytest.mark.parametrize(
    ("job", "outcomes", "since"),
    [
        (pair_bill_model, ["bill"], month("2022-01")),
        (late_claim_model, ["is_late"], month("2022-01")),
        (avg_bill_learned_forecast, ["actual_bill"], month("2022-07")),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, odd_dir, tmp_path, job, outcomes, since
):
    predictions_df = job(spark, odd_dir).drop(*outcomes)
    assert predictions_df.count() > 0
    assert_dataframes_equal(
        job(spark, write_sources_with_altered_future(tmp_path, since)).drop(*outcomes),
        predictions_df,
    )


@pytest.mark.parametrize(
    "job",
    [
        slice_relativities,
        mix_adjusted_avg_bill,
        pair_bill_model,
        late_claim_model,
        clinic_tier_model,
        clinic_price_clusters,
        address_region_model,
        avg_bill_learned_forecast,
        coherent_forecast_intervals,
        plan_miss_root_causes,
    ],
)
def test_empty_claims_produce_empty_output(spark, tmp_path, job):
    assert job(spark, write_sources(tmp_path)).count() == 0


def test_slice_factors_reproduce_every_marginal_total(spark, odd_dir, target):
    cells = to_pandas(
        slice_relativities(spark, odd_dir, Settings(target_dir=str(target)))
    )
    cells["fitted"] = cells.pairs * cells.fitted_bill
    for column in SLICE_DIMENSIONS:
        marginal_totals = cells.groupby(column, dropna=False)[["loss", "fitted"]].sum()
        np.testing.assert_allclose(
            marginal_totals.fitted, marginal_totals.loss, rtol=1e-8
        )
    factors = to_pandas(SLICE_FACTORS.at(target).read())
    assert factors.converged.all()
    assert len(factors) == 1 + sum(
        cells[column].nunique(dropna=False) for column in SLICE_DIMENSIONS
    )


def test_fits_factors_for_high_cardinality_service_types(spark, tmp_path):
    claims = [
        claim(
            1,
            f"{year}-03-10",
            10 + service_type * (patient + 3) % 97,
            service_type_id=service_type,
            patient_id=patient,
        )
        for year, service_type, patient in product((2021, 2022), range(2000), range(3))
        if (service_type + patient) % 5
    ]
    source_dir = write_sources(
        tmp_path,
        claims=claims,
        patients=[(patient, "", patient, None) for patient in range(3)],
    )
    cells = to_pandas(slice_relativities(spark, source_dir)).eval(
        "fitted = pairs * fitted_bill"
    )
    assert cells.service_type_id.nunique() == 2000
    for column in ("service_type_id", "priority"):
        marginal_totals = cells.groupby(column)[["loss", "fitted"]].sum()
        np.testing.assert_allclose(
            marginal_totals.fitted, marginal_totals.loss, rtol=1e-8
        )
    assert pair_bill_model(spark, source_dir).where(
        "predicted_bill > 0"
    ).count() == len(cells)


def test_fit_factors_handles_duplicate_column_and_extreme_values(spark):
    rows = [
        (a, a, b, pairs, pairs * factor_a * factor_b)
        for (a, factor_a), (b, factor_b, pairs) in product(
            [("x", 1e-3), (None, 1e5)], [(1, 1.0, 10**6), (2, 300.0, 1)]
        )
    ]
    cells_df = (
        spark.createDataFrame(
            rows, "a string, twin string, b int, pairs bigint, loss double"
        )
        .coalesce(1)
        .cache()
    )
    columns = ["a", "twin", "b"]
    model = fit_factors(cells_df, columns)
    assert model.converged
    assert_rows_equal(
        model.with_bill(cells_df, columns, "bill").selectExpr("bill * pairs / loss"),
        [(1.0,)] * 4,
    )
    assert not fit_factors(cells_df, columns, max_iterations=1).converged


def test_price_levels_match_reference_implementation(spark, odd_dir):
    claims = fetch_sql_dataframe(LOG_PRICES_SQL, odd_dir).assign(effect=0.0)
    for _ in range(10):
        item_effect = (
            (claims.y - claims.effect).groupby(claims["item"]).transform("mean")
        )
        claims["effect"] = (
            (claims.y - item_effect).groupby(claims.clinic_id).transform("mean")
        )
    expected = [
        (clinic, len(rows), rows["item"].nunique(), np.exp(rows.effect.iloc[0]))
        for clinic, rows in claims.groupby("clinic_id")
    ]
    assert_rows_equal(clinic_price_levels(spark, odd_dir), expected)


def test_predicted_bills_approximate_actual_ranking_and_total(spark, sample_dir):
    predictions = to_pandas(pair_bill_model(spark, sample_dir))
    assert (predictions.predicted_bill >= 0).all()
    assert predictions.predicted_bill.rank().corr(predictions.bill.rank()) >= 0.7
    assert predictions.predicted_bill.sum() == pytest.approx(
        predictions.bill.sum(), rel=0.15
    )


def test_late_claim_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    claims = to_pandas(late_claim_model(spark, sample_dir))
    late_count = claims.is_late.sum()
    on_time_count = (~claims.is_late).sum()
    roc_auc = (
        claims.late_probability.rank()[claims.is_late].mean() - (late_count + 1) / 2
    ) / on_time_count
    assert claims.late_probability.between(0, 1).all()
    assert roc_auc >= 0.6
    assert claims.late_probability.mean() == pytest.approx(
        claims.is_late.mean(), abs=0.06
    )


def test_clinic_tier_model_meets_accuracy_threshold(spark, sample_dir):
    clinics = to_pandas(clinic_tier_model(spark, sample_dir))
    labeled = clinics.dropna(subset="known_tier")
    assert set(clinics.predicted_tier) == {"econom", "standart", "vip"}
    assert (labeled.known_tier == labeled.predicted_tier).mean() >= 0.65


def test_tier_prediction_excludes_own_label(spark):
    single_clinic_df = spark.sql(
        "VALUES (1, 10, 2.0D, 'vip') AS t(clinic_id, claim_rows, effect, known_tier)"
    )
    assert collect_tuples(predict_tiers(single_clinic_df, "econom")) == [
        (1, 10, "vip", "econom")
    ]


def test_clusters_are_compact_and_numbered_by_price(spark, sample_dir):
    clinics = to_pandas(clinic_price_clusters(spark, sample_dir))
    features = np.log(clinics[["mean_price", "claims_per_pair"]])
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(clinics.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sort_values("mean_price").index) == list(range(1, 8))
    assert (squared_distances.argmin(axis=1) + 1 == clinics.cluster_id).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.3 * (features.to_numpy() ** 2).sum()


def test_identical_clinics_form_one_cluster(spark, tmp_path):
    claims = [claim(1, clinic_id=clinic) for clinic in (1, 2)] * 10
    clusters_df = clinic_price_clusters(spark, write_sources(tmp_path, claims=claims))
    assert_rows_equal(clusters_df, [(1, 100, 10, 1), (2, 100, 10, 1)])


def test_address_region_model_meets_holdout_accuracy_threshold(spark, sample_dir):
    patients = to_pandas(address_region_model(spark, sample_dir))
    holdout = patients[patients.held_out].dropna(subset="known_region")
    assert set(patients.predicted_region) == {1, 2, 3, 4}
    assert (holdout.known_region == holdout.predicted_region).mean() >= 0.85


def test_town_matching_normalizes_case_and_latin_homoglyphs(spark, tmp_path):
    addresses = {
        1: "Казань, Мира 1",
        2: "г. Казань",
        5: "КАЗАНЬ",
        10: "Kaзaнь",
        15: "Тула",
        20: "17",
        25: "",
    }
    source_dir = write_sources(
        tmp_path,
        patients=[
            (patient, address, 0, None) for patient, address in addresses.items()
        ],
        claims=[
            claim(1, patient_id=patient, program_region="Татарстан")
            for patient in (1, 2, 15)
        ],
        regions=[(1, "Татарстан", "Регионы-миллионники")],
    )
    predicted_regions = dict(
        collect_tuples(
            address_region_model(spark, source_dir), "patient_id", "predicted_region"
        )
    )
    assert predicted_regions == {1: 3, 2: 3, 5: 3, 10: 3, 15: 4, 20: 4}


def test_learned_forecast_outperforms_flat_baseline(spark, data_dir):
    forecast = to_pandas(avg_bill_learned_forecast(spark, str(data_dir / "sf0.1")))
    absolute_errors = (
        forecast[["forecast_bill", "flat_bill"]].sub(forecast.actual_bill, axis=0).abs()
    )
    model_error, baseline_error = absolute_errors.mul(
        forecast.actual_pairs, axis=0
    ).sum()
    assert model_error <= 0.6 * baseline_error


def test_forecast_uses_linear_trend_for_series_with_refunds(spark, tmp_path):
    history = MonthRange(month("2020-07"), month("2022-06"))
    claims = [
        claim(1, str(service_month), 10 * step - 50, service_type_id=None)
        for step, service_month in enumerate(history)
    ]
    short_history_claims = [row | {"service_type_id": 1} for row in claims[1:]]
    forecast_df = avg_bill_learned_forecast(
        spark, write_sources(tmp_path, claims=claims + short_history_claims)
    )
    horizon = enumerate(MonthRange.year_starting(month("2022-07")))
    assert_rows_equal(
        forecast_df,
        [
            (None, service_month, 190 + 10 * step, 65, 0, None)
            for step, service_month in horizon
        ],
    )


def test_injected_price_increase_is_identified_as_root_cause(spark, tmp_path):
    def compute_loss(year, clinic, service_type):
        planned_loss = {2021: 100, 2022: 104}[year]
        return planned_loss + 600 * ((year, clinic, service_type) == (2022, 12, 3))

    claims = [
        claim(
            1,
            f"{year}-08-01",
            compute_loss(year, clinic, service_type),
            clinic_id=clinic,
            service_type_id=service_type,
        )
        for year, clinic, service_type in product((2021, 2022), (10, 11, 12), (1, 3))
    ]
    source_dir = write_sources(
        tmp_path, claims=claims, registries=[make_registry(1, "2021-08-01")]
    )
    causes_df = plan_miss_root_causes(spark, source_dir).where(
        "scenario = 'plan_2022_01'"
    )
    assert_rows_equal(
        causes_df.select("place", "cause", "segments", "effect", "total_miss"),
        [
            (1, "service_type_id=3, clinic_id=12", 1, 100, 100),
            (None, "everything else", 5, 0, 100),
        ],
    )


def test_root_cause_effects_sum_to_total_miss(spark, odd_dir):
    causes_by_scenario = to_pandas(plan_miss_root_causes(spark, odd_dir)).groupby(
        "scenario"
    )
    assert len(causes_by_scenario) == 2
    np.testing.assert_allclose(
        causes_by_scenario.effect.sum(), causes_by_scenario.total_miss.first()
    )
