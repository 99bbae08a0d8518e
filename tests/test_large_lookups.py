"""Tests for joining claims to lookup tables that are too large to broadcast."""

from __future__ import annotations

import re

import pytest
from claimgauge.operators import joins
from claimgauge.session import configured
from tests.support.plans import planned
from tests.support.tables import claim, make_registry, write_sources


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def billed(tmp_path_factory):
    """Write sources whose record ID blocks mix known, unknown and null registry IDs.

    The first 200 records are billed twice.
    """
    record_ids = [-(2**63), 2**63 - 1, *range(-70, 20_000)]
    claims = [
        claim(
            record_id,
            loss=n * 37 % 1009,
            registry_id=(1, 2, 3, 4, None)[n % 5],
            patient_id=n % 97 or None,
        )
        for n, record_id in enumerate(record_ids + record_ids[:200])
    ]
    return write_sources(
        tmp_path_factory.mktemp("billed"),
        claims=claims,
        registries=[
            make_registry(1, "2021-03-20"),
            make_registry(2, "2023-06-20"),
            make_registry(3, None),
        ],
        service_tree=[(5, [353])],
        record_services=[
            (record_id, 5)
            for record_id in record_ids[:400]
            for _ in range(record_id % 3)
        ],
    )


def test_uses_shuffle_hash_join_only_if_lookup_is_smaller_and_fits_partitions(
    spark, monkeypatch
):
    def uses_shuffle_hash_join(row_count: int) -> bool:
        df = spark.range(row_count)
        lookup_df = spark.range(1000)
        return "ShuffledHashJoin" in planned(
            df.join(joins.shuffle_hash_if_small(lookup_df, lookup_df, df), "id")
        )

    assert uses_shuffle_hash_join(10_000)
    assert not uses_shuffle_hash_join(1000)
    monkeypatch.setattr(joins, "HASHED_BYTES", 100)
    assert not uses_shuffle_hash_join(10_000)


def has_claims_sort_merge_join(plan: str) -> bool:
    """Return whether the plan has a sort-merge join on a registry, record, holding or patient ID."""
    join_key_pattern = r"registry_id#|coalesce\((record_id|holding_id|patient_id)#"
    return bool(re.search(rf"SortMergeJoin \[({join_key_pattern})", plan))
