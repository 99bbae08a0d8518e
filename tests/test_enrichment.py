"""Tests for claim eligibility and enrichment rules, using hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

from claimgauge import Settings
from claimgauge.datasets.fact import fact_without_fanout, build_monthly_fact
from claimgauge.operators.eligibility import eligible_claims
from claimgauge.operators.geography import claim_region
from claimgauge.operators.patients import address_region, patient_age_bands
from claimgauge.operators.pricing import claim_price_category
from claimgauge.operators.services import lab_reclassification
from claimgauge.rules import REGION_GROUPS, RegionGroup, Rules
from claimgauge.sources.tables import Sources
from tests.support.compare import assert_rows_equal
from tests.support.tables import HOLDINGS, claim, month, make_registry, write_sources

MOSCOW, PETERSBURG, LARGE_CITIES, OTHER_REGIONS = (
    group.title for group in REGION_GROUPS
)


def test_only_claims_that_pass_every_rule_are_eligible(spark, tmp_path):
    claims = [
        claim(1, "2020-01-01"),
        claim(1, "2020-01-01"),
        claim(2, "2033-01-01", contract_type="fronting_mixed"),
        claim(3, "2019-12-31"),
        claim(4, None),
        claim(5, accounting_type="Fronting_Risk"),
        claim(6, contract_type=None),
        claim(7, registry_id=99),
        *[claim(8, holding_id=holding) for holding in (2, 3, 4, 99, None)],
    ]
    holdings = [
        *HOLDINGS,
        (2, True, False, "small"),
        (3, False, True, "small"),
        (4, None, False, "small"),
    ]
    eligible_df = eligible_claims(
        spark, write_sources(tmp_path, claims=claims, holdings=holdings)
    )
    assert_rows_equal(eligible_df.select("record_id"), [(1,), (1,), (2,)])


def test_lateness_uses_calendar_months_and_latest_registry_timestamp(spark, tmp_path):
    registries = [
        make_registry(1, "2021-02-28T23:59:59.999999"),
        (2, date(2021, 1, 20), None, datetime(2021, 3, 1)),
        make_registry(3, None),
    ]
    claims = [
        claim(1, "2021-01-01"),
        claim(2, "2021-01-31", registry_id=2),
        claim(3, registry_id=3),
    ]
    eligible_df = eligible_claims(
        spark, write_sources(tmp_path, claims=claims, registries=registries)
    )
    assert_rows_equal(
        eligible_df.select("record_id", "finalized_month", "on_time"),
        [(1, month("2021-02"), True), (2, month("2021-03"), False), (3, None, False)],
    )


def test_addresses_match_case_insensitive_patterns_in_priority_order(spark, tmp_path):
    fragment_cases = {
        f"д. 1{fragment.replace('%', ' \n').upper()}2": group.code
        for group in REGION_GROUPS
        for fragment in group.address_fragments
    }
    edge_cases = {
        "Томск": 3,
        "г. СПб": 2,
        "СПб, Невский": 4,
        "Казань": 4,
        "Пермь, ул. Москва": 1,
        "Новгород Нижний": 4,
    }
    cases = list(enumerate((fragment_cases | edge_cases).items()))
    source = write_sources(
        tmp_path,
        claims=[claim(patient_id, patient_id=patient_id) for patient_id, _ in cases],
        patients=[(patient_id, address, 0, None) for patient_id, (address, _) in cases],
    )
    actual_df = address_region(spark, source).select("patient_id", "region")
    assert_rows_equal(
        actual_df, [(patient_id, code) for patient_id, (_, code) in cases]
    )


def test_address_falls_back_to_employer_when_null_but_not_when_empty(spark, tmp_path):
    source = write_sources(
        tmp_path,
        claims=[
            claim(1),
            claim(2, patient_id=2),
            claim(3, patient_id=None),
            claim(4, company_id=None),
        ],
        patients=[(1, None, 0, None), (2, "", 0, None)],
        companies=[(1, "Москва")],
    )
    assert_rows_equal(
        address_region(spark, source),
        [(1, 1, 1), (2, 1, 4), (None, 1, 1), (1, None, 4)],
    )


def test_address_rules_can_be_overridden(spark, tmp_path):
    source = write_sources(
        tmp_path,
        claims=[claim(1), claim(2, patient_id=2)],
        patients=[(1, "St John's Road", 0, None), (2, "Москва", 0, None)],
    )
    rules = Rules(
        region_groups=(RegionGroup(7, "North", ("john's",)), RegionGroup(8, "Rest"))
    )
    assert_rows_equal(
        address_region(spark, source, Settings(rules=rules)), [(1, 1, 7), (2, 1, 8)]
    )


def test_region_uses_first_source_with_non_null_group(spark, tmp_path):
    source = write_sources(
        tmp_path,
        claims=[
            claim(1, program_region="big"),
            claim(2),
            claim(3, clinic_id=11),
            claim(4, program_region="odd"),
            claim(5, program_region="twice"),
        ],
        patients=[(1, "Москва", 0, None)],
        regions=[
            (1, "north", PETERSBURG),
            (2, "big", LARGE_CITIES),
            (3, "odd", "unknown"),
            (4, "twice", OTHER_REGIONS),
            (5, "twice", None),
        ],
        cities=[(1, 1), (2, 2)],
        clinic_sites=[(1, 10, 1), (2, 10, 1), (3, 11, 1), (4, 11, 2)],
    )
    assert_rows_equal(
        claim_region(spark, source),
        [
            (1, "program", 3),
            (2, "clinic", 2),
            (3, "address", 1),
            (4, "program", None),
            (5, "program", 4),
            (5, "clinic", 2),
        ],
    )


def test_chains_are_categorized_per_pricelist_and_unmatched_clinics_use_default_tier(
    spark, tmp_path
):
    clinic_pricelists = [
        (409, 1),
        (409, 2),
        (409, None),
        (443, 2),
        (10, 7),
        (11, 1),
        (None, 1),
    ]
    source = write_sources(
        tmp_path,
        claims=[
            claim(1, clinic_id=clinic, pricelist_id=pricelist)
            for clinic, pricelist in clinic_pricelists
        ],
        pricelist_groups=[
            (409, 1, "g"),
            (409, None, "g"),
            (10, 1, "g"),
            (None, 1, "g"),
        ],
        group_clusters=[("g", "VIP+")],
    )

    def assert_categories(rules: Rules, categories: str) -> None:
        actual_df = claim_price_category(spark, source, Settings(rules=rules))
        assert_rows_equal(
            actual_df,
            [
                (1, *ids, tier)
                for ids, tier in zip(clinic_pricelists, categories.split(), strict=True)
            ],
        )

    assert_categories(Rules(), "vip standart standart econom vip econom econom")
    assert_categories(Rules(chains=()), "vip vip vip econom vip econom econom")


def test_only_outpatient_claims_are_reclassified_as_laboratory(spark, tmp_path):
    source = write_sources(
        tmp_path,
        claims=[claim(1), claim(2, service_type_id=2, service_type="dental"), claim(3)],
        service_tree=[(5, [1, None, 353, 5]), (6, [1, None, 6])],
        record_services=[(1, 5), (1, 5), (2, 5), (3, 6), (3, None)],
    )
    assert_rows_equal(
        lab_reclassification(spark, source),
        [(1, 2, 0, "Лаборатория"), (2, 1, 2, "dental"), (3, 0, 1, "outpatient")],
    )


def test_age_is_computed_in_365_day_years(spark, tmp_path):
    settings = replace(Settings(), run_date=date(2024, 2, 29))
    patients = [
        (days, "", 0, settings.run_date - timedelta(days=days))
        for days in (-1, 6569, 6570, 17884, 17885)
    ]
    bands_df = patient_age_bands(
        spark, write_sources(tmp_path, patients=[*patients, (0, "", 0, None)]), settings
    )
    assert_rows_equal(
        bands_df.drop("priority"),
        [
            (-1, -1, 0),
            (6569, 17, 0),
            (6570, 18, 1),
            (17884, 48, 1),
            (17885, 49, 2),
            (0, None, None),
        ],
    )


def test_join_fanout_inflates_loss_except_in_fact_without_fanout(spark, tmp_path):
    source = write_sources(
        tmp_path,
        claims=[claim(1, program_region="twice")],
        regions=[(1, "twice", MOSCOW), (2, "twice", MOSCOW)],
        pricelist_groups=[(10, 1, "g")],
        group_clusters=[("g", "VIP"), ("g", "Эконом")],
        service_tree=[(5, [353])],
        record_services=[(1, 5)] * 3,
    )
    columns = ["price_category", "services", "loss"]
    assert_rows_equal(
        build_monthly_fact(Sources(spark, source), Settings()).select(columns),
        [("econom", 1, 600), ("vip", 1, 600)],
    )
    assert_rows_equal(
        fact_without_fanout(spark, source).select(columns), [("econom", 1, 100)]
    )


def test_fact_preserves_decimal_precision_and_counts_distinct_record_ids(
    spark, tmp_path
):
    max_loss = Decimal("9999999999999999.99")
    record_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 2**63 - 1]
    source = write_sources(
        tmp_path,
        claims=[claim(record_id, loss=max_loss) for record_id in record_ids * 2],
    )
    assert_rows_equal(
        build_monthly_fact(Sources(spark, source), Settings()).select(
            "services", "loss"
        ),
        [(9, 18 * max_loss)],
    )
