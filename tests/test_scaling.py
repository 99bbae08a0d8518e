"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from claimgauge import Settings
from claimgauge.crosscheck import load_query
from claimgauge.datasets.fact import (
    build_monthly_fact,
    monthly_loss_fact,
    aggregate_claims,
)
from claimgauge.operators.eligibility import eligible_claims
from claimgauge.operators.enrichment import INSURED_KEYS, enriched_claims
from claimgauge.operators.pricing import claim_price_category
from claimgauge.plans.published import plan_baseline
from claimgauge.reports.clients import avg_bill_by_holding
from claimgauge.reports.clinics import clinic_case_mix_index
from claimgauge.reports.distribution import (
    pair_bill_quantiles,
    patient_cost_concentration,
)
from claimgauge.reports.headline import (
    avg_bill_by_slice,
    avg_bill_rolling,
    late_data_comparison,
)
from claimgauge.reports.services import approx_frequent_services, service_tree_rollup
from claimgauge.session import configured
from claimgauge.sources.tables import Sources
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.plans import get_executed_plan, planned, written_plans
from tests.support.tables import claim, make_registry, write_sources

# Make Spark plan queries on small tables as if the tables were large.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def find_column_scans(column: str, plan: str) -> list[str]:
    return re.findall(rf"FileScan parquet \[[^\]]*\b{column}#.*", plan)


@pytest.mark.parametrize(
    "job",
    [
        avg_bill_rolling,
        avg_bill_by_slice,
        late_data_comparison,
        avg_bill_by_holding,
        clinic_case_mix_index,
        pair_bill_quantiles,
        patient_cost_concentration,
    ],
)
def test_claims_are_scanned_once(spark, odd_dir, job):
    """Jobs that need patient slices may add a second scan, limited to the three insured keys and filter columns."""
    scans = find_column_scans("service_date", get_executed_plan(job(spark, odd_dir)))
    columns_per_scan = [
        set(re.findall(r"(\w+)#", scan.partition("]")[0])) for scan in scans
    ]
    key_scan_columns = {
        *INSURED_KEYS,
        "service_date",
        "accounting_type",
        "contract_type",
    }
    assert sum(columns != key_scan_columns for columns in columns_per_scan) == 1
    assert len(scans) <= 2


def test_jobs_avoid_redundant_shuffles_and_joins(spark, odd_dir):
    def find_hash_exchanges(plan: str) -> list[str]:
        return re.findall(r"Exchange hashpartitioning.*", plan)

    with configured(spark, LARGE_SCALE_CONF), written_plans() as plans:
        monthly_loss_fact(spark, odd_dir)
        frequent_services_plan = planned(approx_frequent_services(spark, odd_dir))
    fact_plan, counts_plan = plans
    assert (
        sum("service_month" in exchange for exchange in find_hash_exchanges(fact_plan))
        == 1
    )
    assert (counts_plan + frequent_services_plan).count("Join") == 1
    assert (
        sum(
            "patient_id" in exchange
            for exchange in find_hash_exchanges(
                planned(avg_bill_rolling(spark, odd_dir))
            )
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        (scan,) = find_column_scans(
            "service_date", get_executed_plan(eligible_claims(spark, odd_dir))
        )
    assert "GreaterThanOrEqual(service_date,2020-01-01)" in scan
    assert "EqualTo(accounting_type,fronting_risk)" in scan
    assert "holding_name" not in scan


def test_small_lookup_table_avoids_sort_merge_join(spark, data_dir):
    assert "SortMergeJoin" not in planned(
        claim_price_category(spark, str(data_dir / "sf0.001"))
    )


def test_rolling_avg_bill_does_not_scan_addresses(spark, odd_dir):
    assert (
        find_column_scans(
            "address", get_executed_plan(avg_bill_rolling(spark, odd_dir))
        )
        == []
    )


def test_plan_baseline_prunes_fact_partitions_to_base_years(spark, odd_dir, target):
    settings = Settings(target_dir=str(target))
    monthly_loss_fact(spark, odd_dir, settings)
    (scan,) = find_column_scans(
        "loss", get_executed_plan(plan_baseline(spark, odd_dir, settings))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*service_month#\d+ >= 2021-01-01", scan)


def test_all_claims_joins_split_skewed_partitions(spark, tmp_path):
    """Holding, company and patient form one composite join key, identified in the plan by its first column."""
    other_ids = range(2, 200)
    source_dir = write_sources(
        tmp_path,
        claims=[claim(1, loss=i) for i in range(20_000)],
        registries=[
            make_registry(registry_id, "2021-03-20") for registry_id in (1, *other_ids)
        ],
        patients=[(patient_id, "", 0, None) for patient_id in other_ids],
        companies=[(company_id, "") for company_id in other_ids],
        service_tree=[(5, [353])],
        record_services=[(1, 5)] * 20_000,
        regions=[(1, "title", "group")],
        cities=[(1, 1)],
        clinic_sites=[(1, 10, 1)],
        pricelist_groups=[(10, 1, "g")],
    )
    sources = Sources(spark, source_dir)
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            build_monthly_fact(
                sources.using(claims=sources.claims.repartition(8)), Settings()
            )
        )
    skew_join_keys = set(re.findall(r"Join\(skew=true\) \[(?:coalesce\()?(\w+)#", plan))
    assert skew_join_keys >= {
        "registry_id",
        "record_id",
        "holding_id",
        "program_region",
        "clinic_id",
    }


def test_fact_matches_sql_with_auto_broadcast_disabled(spark, odd_dir):
    with configured(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            build_monthly_fact(Sources(spark, odd_dir), Settings()),
            load_query("monthly_loss_fact"),
            odd_dir,
        )


def test_enriched_claims_aggregate_to_fact_regardless_of_bucket_count(spark, odd_dir):
    with configured(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert_matches_sql(
            aggregate_claims(enriched_claims(spark, odd_dir)),
            load_query("monthly_loss_fact"),
            odd_dir,
        )


def test_many_to_many_join_multiplies_counts_without_row_explosion(spark, tmp_path):
    duplicate_count = 100_000
    source_dir = write_sources(
        tmp_path,
        claims=[claim(1)] * duplicate_count,
        record_services=[(1, 5)] * duplicate_count,
    )
    assert tuple(approx_frequent_services(spark, source_dir).first()) == (
        10,
        5,
        duplicate_count**2,
        duplicate_count**2,
    )


def test_rollup_avoids_cartesian_product_of_pairs_and_services(spark, tmp_path):
    patients, services = range(20_000), range(3_000)
    source_dir = write_sources(
        tmp_path,
        claims=[claim(1, patient_id=patient) for patient in patients],
        record_services=[(1, service) for service in services],
        service_tree=[(service, [-1, service]) for service in services],
    )
    expected = [(node, 2021, 1, 20_000, 2_000_000, 100) for node in (-1, *services)]
    assert_rows_equal(service_tree_rollup(spark, source_dir), expected)
