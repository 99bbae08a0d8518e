"""Test reports and plans against hand-calculated values for seven claims in one segment."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr

from claimgauge import Inflation, Settings
from claimgauge.datasets.fact import monthly_loss_fact
from claimgauge.plans.corrected import CORRECTED_PLANS, plan_true_rolling_year
from claimgauge.plans.published import plan_july, published_plan
from claimgauge.reports.headline import avg_bill_rolling, monthly_series
from claimgauge.sources.stored import get_target_folder
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.tables import claim, month, make_registry, write_sources

# Patient ID, service month, finalization month and loss. The third claim is late and the last is never finalized.
EXAMPLE = [
    (1, "2021-01", "2021-02", 100),
    (1, "2021-03", "2021-03", 200),
    (2, "2021-03", "2021-05", 360),
    (2, "2021-09", "2021-10", 400),
    (None, "2021-12", "2021-12", 500),
    (3, "2022-02", "2022-03", 600),
    (4, "2022-02", None, 700),
]

# The jobs below use a materialized fact table, so they must not read the source tables.
MISSING_SOURCE_DIR = "no/such/folder"


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    return Settings(target_dir=str(tmp_path_factory.mktemp("target")))


@pytest.fixture(scope="module", autouse=True)
def fact(spark, tmp_path_factory, settings):
    source_dir = write_sources(
        tmp_path_factory.mktemp("example"),
        claims=[
            claim(i, f"{service_month}-05", loss, patient_id=patient_id, registry_id=i)
            for i, (patient_id, service_month, _, loss) in enumerate(EXAMPLE)
        ],
        registries=[
            make_registry(i, finalized_month and f"{finalized_month}-20")
            for i, (_, _, finalized_month, _) in enumerate(EXAMPLE)
        ],
    )
    return monthly_loss_fact(spark, source_dir, settings)


def assert_monthly_values(df, columns, expected):
    """Assert that ``columns`` match ``expected``, a mapping of report month to column values."""
    actual_df = df.filter(
        col("report_month").isin([month(month_str) for month_str in expected])
    )
    assert_rows_equal(
        actual_df.select("report_month", *columns),
        [(month(month_str), *values) for month_str, values in expected.items()],
    )


@pytest.mark.parametrize(
    ("scenario", "rolling", "monthly"),
    [
        (
            "all_data",
            [(660, 2), (1560, 3), (1460, 3), (2760, 5)],
            [(560, 2), (500, 1), (None, 0), (1300, 2)],
        ),
        (
            "on_time",
            [(300, 1), (1200, 3), (1100, 3), (1700, 4)],
            [(200, 1), (500, 1), (None, 0), (600, 1)],
        ),
    ],
)
def test_rolling_and_monthly_metrics(spark, fact, settings, scenario, rolling, monthly):
    months = ["2021-03", "2021-12", "2022-01", "2022-02"]
    for series_df, expected_values in (
        (avg_bill_rolling(spark, MISSING_SOURCE_DIR, settings), rolling),
        (monthly_series(fact, settings), monthly),
    ):
        expected = dict(zip(months, expected_values, strict=True))
        assert_monthly_values(
            series_df.filter(col("scenario") == scenario), ["loss", "pairs"], expected
        )


def test_january_plan_matches_expected_values(fact, settings):
    expected = {"2022-01": (1204, 3.25), "2022-03": (1212, 2.75), "2022-12": (1248, 3)}
    assert_monthly_values(
        published_plan(fact, month("2022-01"), settings),
        ["loss", "planned_pairs"],
        expected,
    )


def test_july_plan_retains_actuals_by_month_of_year_and_is_sorted(spark, settings):
    plan_df = plan_july(spark, MISSING_SOURCE_DIR, settings)
    expected = {
        "2022-07": (1030, 2.25),
        "2022-12": (780, 1.5),
        "2023-01": (2410, 4.75),
        "2023-06": (2460, 5),
    }
    assert_monthly_values(plan_df, ["loss", "planned_pairs"], expected)
    assert collect_tuples(plan_df, "report_month") == sorted(
        collect_tuples(plan_df, "report_month")
    )


def test_corrected_plans_use_rolling_year_and_are_partitioned_by_start_month(
    spark, settings
):
    july_df = plan_true_rolling_year(spark, MISSING_SOURCE_DIR, settings)
    high_inflation_settings = Settings(
        target_dir=settings.target_dir, inflation=Inflation(10.5, {})
    )
    january_df = plan_true_rolling_year(
        spark, MISSING_SOURCE_DIR, high_inflation_settings, start=month("2022-01")
    )

    expected = {
        "2022-07": (1630, 3.25),
        "2022-12": (1380, 2.5),
        "2023-01": (1510, 2.75),
        "2023-06": (1560, 3),
    }
    assert_monthly_values(july_df, ["loss", "planned_pairs"], expected)
    assert_monthly_values(january_df, ["loss", "planned_pairs"], {"2022-12": (1326, 3)})
    plan_partitions = CORRECTED_PLANS.parts_at(
        get_target_folder(spark, settings), "plan_start", "date"
    )
    assert plan_partitions.finished() == ["2022-01-01", "2022-07-01"]


@pytest.mark.parametrize(
    ("column", "value", "december"),
    [
        ("service_type_id", "2", [(1440, 3)]),
        ("holding_size", "string(NULL)", [(None, None)]),
        (
            "clinic_title",
            "IF(loss = 100, 'renamed', clinic_title)",
            [(1248, 3), (1248, 3)],
        ),
    ],
    ids=[
        "dental care inflates faster",
        "a null key empties the plan",
        "a second label repeats the base",
    ],
)
def test_published_plan_conventions(fact, settings, column, value, december):
    plan_df = published_plan(
        fact.withColumn(column, expr(value)), month("2022-01"), settings
    )
    assert_rows_equal(
        plan_df.filter(col("report_month") == month("2022-12")).select(
            "loss", "planned_pairs"
        ),
        december,
    )
