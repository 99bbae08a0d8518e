"""Tests for joining claims to their laboratory links by blocks of consecutive record IDs."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from claimgauge.operators.services import lab_reclassification
from claimgauge.session import configured
from tests.support.compare import assert_rows_equal
from tests.support.tables import claim, write_sources

TREE = [(5, [353])]


def test_records_in_same_block_are_shuffled_to_same_partition(spark, tmp_path):
    claims = [claim(record_id) for record_id in range(64, 100)]
    source = write_sources(
        tmp_path, claims=claims, service_tree=TREE, record_services=[(70, 5)]
    )
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows = (
            lab_reclassification(spark, source)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert (len(rows), len({row.task for row in rows})) == (36, 1)


def test_link_counts_are_correct_at_block_boundaries_and_extreme_ids(spark, tmp_path):
    link_counts = {
        -(2**63): 1,
        -65: 2,
        -64: 0,
        -1: 3,
        0: 1,
        1: 0,
        63: 2,
        64: 4,
        200: 0,
        2**63 - 1: 5,
    }
    links = [
        (record_id, 5) for record_id, count in link_counts.items() for _ in range(count)
    ]
    source = write_sources(
        tmp_path,
        claims=list(map(claim, link_counts)),
        service_tree=TREE,
        record_services=links,
    )
    assert_rows_equal(
        lab_reclassification(spark, source).select("record_id", "lab_links"),
        list(link_counts.items()),
    )
