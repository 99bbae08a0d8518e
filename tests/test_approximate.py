"""Tests comparing approximate aggregates and samples with exact results."""

from __future__ import annotations

from decimal import Decimal

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import year

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.reports.approximate import (
    PRICE_PERCENTILES,
    approx_price_quantiles,
    approx_rolling_avg_bill,
    pair_sample,
    sample_pairs,
)
from claimgauge.sources.tables import Sources
from tests.support.compare import assert_rows_equal, collect_tuples, fetch_sql_rows
from tests.support.tables import claim, write_sources

EXACT_ROLLING_TOTALS_SQL = """
-- uses: rolling_claims
SELECT report_month, slice_name, slice_value, coalesce(sum(loss), 0), count(DISTINCT (patient_id, clinic_id))
FROM (
    SELECT
        *,
        unnest(['clinic_id', 'service_type_id', 'total']) AS slice_name,
        unnest([clinic_id::TEXT, service_type_id::TEXT, 'all']) AS slice_value
    FROM rolling_claims
)
GROUP BY ALL
"""

SORTED_PRICES_SQL = """
SELECT
    year(service_date) AS service_year, service_type_id,
    if(grouping(clinic_id) = 1, 'network', 'clinic'), clinic_id, list_sort(list(loss))
FROM claims
WHERE loss > 0 AND service_date IS NOT NULL
GROUP BY service_year, service_type_id, ROLLUP (clinic_id)
"""

PAIR_TOTALS_SQL = "SELECT patient_id, clinic_id, count(*), coalesce(sum(loss), 0) FROM claims GROUP BY ALL"


@pytest.fixture(scope="module")
def large_dir(data_dir):
    return str(data_dir / "sf0.1")


def test_approx_pair_counts_are_within_tolerance_and_loss_is_exact(spark, large_dir):
    exact = {
        row[:3]: row[3:] for row in fetch_sql_rows(EXACT_ROLLING_TOTALS_SQL, large_dir)
    }
    estimated = collect_tuples(approx_rolling_avg_bill(spark, large_dir))
    assert len(estimated) == len(exact)
    for *key, loss, approx_pairs, approx_avg_bill in estimated:
        exact_loss, exact_pairs = exact[tuple(key)]
        assert loss == exact_loss
        assert abs(approx_pairs - exact_pairs) <= 0.04 * exact_pairs + 1
        assert math.isclose(approx_avg_bill, loss / approx_pairs)


def test_sketch_distinguishes_pairs_by_null_position(spark, tmp_path):
    pairs = [(5, None), (None, 5), (None, None), (0, 5), (5, 5), (5, 5)]
    claims = [
        claim(1, patient_id=patient, clinic_id=clinic) for patient, clinic in pairs
    ]
    totals_df = approx_rolling_avg_bill(
        spark, write_sources(tmp_path, claims=claims)
    ).filter("slice_name = 'total'")
    assert collect_tuples(totals_df, "approx_pairs") == [(5,)] * 12


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, large_dir):
    prices_by_group = {
        row[:4]: row[4] for row in fetch_sql_rows(SORTED_PRICES_SQL, large_dir)
    }
    estimated = collect_tuples(approx_price_quantiles(spark, large_dir))
    assert len(estimated) == len(prices_by_group)
    for row in estimated:
        prices = prices_by_group[row[:4]]
        assert row[4] == len(prices)
        for percentile, price in zip(PRICE_PERCENTILES, row[5:], strict=True):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.005 * len(prices) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(prices)
                <= max_rank + tolerance
            )


def test_sample_contains_ten_percent_of_pairs_with_all_their_claims(spark, large_dir):
    pairs = set(fetch_sql_rows(PAIR_TOTALS_SQL, large_dir))
    sample = collect_tuples(pair_sample(spark, large_dir))
    assert set(sample) <= pairs
    assert abs(len(sample) - 0.1 * len(pairs)) <= 1.5 * math.sqrt(len(pairs))


def test_pair_selection_depends_only_on_seed(spark, odd_dir):
    claims_df = Sources(spark, odd_dir).claims
    recent_df = claims_df.filter(year("service_date") >= 2022).repartition(3)

    def sample_keys(df, seed):
        return set(collect_tuples(sample_pairs(df, 0.5, seed), *PATIENT_CLINIC_KEYS))

    assert sample_keys(recent_df, 1) == sample_keys(claims_df, 1) & set(
        collect_tuples(recent_df, *PATIENT_CLINIC_KEYS)
    )
    assert sample_keys(claims_df, 1) != sample_keys(claims_df, 2)


def test_price_quantiles_preserve_precision_of_extreme_amounts(spark, tmp_path):
    amounts = [
        Decimal(text)
        for text in ("1234567890123456.78", "9999999999999999.99", "9999999999999.99")
    ]
    source = write_sources(
        tmp_path,
        claims=[claim(1, loss=amount, clinic_id=n) for n, amount in enumerate(amounts)],
    )
    quantiles_df = approx_price_quantiles(spark, source).select(
        "clinic_id", "p10", "p99"
    )
    assert_rows_equal(
        quantiles_df,
        [
            *[(n, amount, amount) for n, amount in enumerate(amounts)],
            (None, amounts[2], amounts[1]),
        ],
    )
