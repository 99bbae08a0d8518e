"""Test that fan-out stages scale task count rather than task size as claim volume grows."""

from __future__ import annotations

import re

import pytest
from claimgauge.operators import spread

# Maps each job to the first partition key of the shuffle that precedes its fan-out.
FAN_OUT_DATASETS = {
    "avg_bill_by_slice": "_block",
    "avg_bill_standard_errors": "patient_id",
    "pair_bill_quantiles": "service_type_id",
}


def test_unknown_input_size_defaults_to_session_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)], 1), "id long")
    assert spread.spread(df, ["id"], 12).rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
