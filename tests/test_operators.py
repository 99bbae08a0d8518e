"""Tests that compare the shared operators with brute-force Python implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal
from itertools import pairwise
from random import Random

import pytest

from claimgauge.functions.groups import decode_grouping_id, explode_grouping_sets
from claimgauge.months import MonthRange
from claimgauge.operators.components import connected_components
from claimgauge.operators.joins import join_null_safe
from claimgauge.operators.periods import (
    BLOCK_SIZE,
    Period,
    aggregate_by_period,
    rolling_year_periods,
)
from claimgauge.operators.ranks import order_statistics
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.tables import month

# Long enough for three blocks of periods.
DECADE = MonthRange(month("2010-01"), month("2021-12"))


@pytest.fixture(scope="module")
def visits(spark):
    rng = Random(3)
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice([1, None]),
            rng.choice([0, 1, 2, None]),
            rng.choice([0, 1, None]),
            rng.choice([*DECADE, month("1990-01"), None]),
            rng.choice([None, Decimal(rng.randrange(-500, 5000)) / 100]),
        )
        for _ in range(400)
    ]
    schema = "kind string, size int, patient_id bigint, clinic_id bigint, service_month date, loss decimal(18,2)"
    return spark.createDataFrame(rows, schema).cache()


def group_rows(rows, columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[name] if name in columns else None for name in ("kind", "size"))
        ].append(row)
    return groups


def aggregate_pairs_and_loss(rows, months):
    period_rows = [
        row for row in rows if row.service_month and row.service_month in months
    ]
    amounts = [row.loss for row in period_rows if row.loss is not None]
    return len({(row.patient_id, row.clinic_id) for row in period_rows}), (
        sum(amounts) if amounts else None
    )


def test_period_totals_across_multiple_blocks_and_spans(visits):
    assert len(DECADE) > 2 * BLOCK_SIZE
    periods = [
        Period(
            {"month": report_month},
            {"own_": [report_month], "year_": MonthRange.year_before(report_month)},
        )
        for report_month in DECADE
    ]
    expected = [
        (
            kind,
            report_month,
            *aggregate_pairs_and_loss(rows, [report_month]),
            *aggregate_pairs_and_loss(rows, MonthRange.year_before(report_month)),
        )
        for (kind, _), rows in group_rows(visits.collect(), ["kind"]).items()
        for report_month in DECADE
    ]
    assert_rows_equal(
        aggregate_by_period(visits, periods, ["kind"]),
        [row for row in expected if row[2] or row[4]],
    )


def test_aggregation_handles_empty_spans_in_later_periods(visits):
    periods = [
        Period({"number": number}, {"": DECADE if number < 2 else []})
        for number in range(40)
    ]
    expected_totals = aggregate_pairs_and_loss(visits.collect(), DECADE)
    assert_rows_equal(
        aggregate_by_period(visits, periods),
        [(0, *expected_totals), (1, *expected_totals)],
    )


def test_grouping_sets_count_distinct_pairs_per_group(visits):
    group_columns = ["kind", "size"]
    visit_rows = visits.collect()
    expected = [
        (
            grouping_id,
            *group_key,
            report_month,
            *aggregate_pairs_and_loss(rows, MonthRange.year_ending(report_month)),
        )
        for grouping_id in range(4)
        for group_key, rows in group_rows(
            visit_rows, decode_grouping_id(group_columns, grouping_id)
        ).items()
        for report_month in DECADE
    ]
    totals_df = aggregate_by_period(
        visits,
        rolling_year_periods(DECADE),
        group_columns,
        regroup=[explode_grouping_sets(group_columns)],
    )
    assert_rows_equal(totals_df, [row for row in expected if row[4]])


def test_order_statistics_match_sorted_list(spark):
    rng = Random(4)
    cents = {
        "spread": [
            rng.randrange(-(10 ** rng.randrange(19)), 10 ** rng.randrange(19))
            for _ in range(700)
        ],
        "one band": [10**9 + rng.randrange(50) for _ in range(300)],
        "all equal": [0] * 40,
        None: [7],
    }
    percentiles = (1, 25, 50, 99, 100)
    amounts = {
        group: sorted(Decimal(value) / 100 for value in values)
        for group, values in cents.items()
    }
    df = spark.createDataFrame(
        [(group, amount) for group in amounts for amount in amounts[group]],
        "name string, amount decimal(28,2)",
    )
    expected = [
        (
            group,
            percentile,
            rank,
            values[rank - 1],
            sum(values[:rank]),
            len(values),
            sum(values),
        )
        for group, values in amounts.items()
        for percentile in percentiles
        for rank in [math.ceil(percentile * len(values) / 100)]
    ]
    assert_rows_equal(order_statistics(df, ["name"], "amount", percentiles), expected)


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = Random(5).sample(range(100, 400), 300)
    cycle, star = [7, -3, 9, 8], range(1000, 1050)
    edges = [
        *pairwise(chain),
        *pairwise([*cycle, 7]),
        *[(1049, leaf) for leaf in star],
        (50, 50),
        (9, 8),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint")
    )
    assert_rows_equal(
        components_df,
        [
            (node, min(nodes))
            for nodes in (chain, cycle, star)
            for node in sorted(nodes)[1:]
        ],
    )


def test_null_safe_join_matches_nulls_and_keeps_one_key_column(spark):
    left_df = spark.sql("VALUES (1, 'a'), (NULL, 'b'), (0, 'c') AS t(id, mine)")
    right_df = spark.sql("VALUES (2, 'x'), (NULL, 'y') AS t(id, theirs)")
    assert collect_tuples(join_null_safe(left_df, right_df, ["id"])) == [
        (None, "b", "y")
    ]
    assert_rows_equal(
        join_null_safe(left_df, right_df, ["id"], "full"),
        [(1, "a", None), (0, "c", None), (None, "b", "y"), (2, None, "x")],
    )
