"""Detect services rebilled under a different record and registry, which deduplication by record id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, lit, struct, xxhash64

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.operators.joins import join_lookup
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources

VISIT_KEYS = (*PATIENT_CLINIC_KEYS, "service_date")
BILLING_COLUMNS = ("record_id", "registry_id", *VISIT_KEYS, "loss")
# Among billings with the same visit and services, the one that sorts first by these columns is the original.
PRECEDENCE_COLUMNS = ("registry_id", "record_id", "loss")


def hash_service_sets(record_services: DataFrame) -> DataFrame:
    """Compute ``service_count`` and a 128-bit hash, ``service_set``, over each record's distinct services.

    Service hashes are combined with XOR, which is order-independent and avoids collecting the sets.
    """
    hash_parts = [bit_xor(xxhash64(lit(seed), "service_id")) for seed in (1, 2)]
    by_record = (
        record_services.dropna(subset="service_id").distinct().groupBy("record_id")
    )
    return by_record.agg(
        count("*").cast("int").alias("service_count"),
        array(*hash_parts).alias("service_set"),
    )


def find_duplicate_billings(claims: DataFrame, record_services: DataFrame) -> DataFrame:
    """Return billings that match an original's visit and services but have a different record and registry.

    Duplicates can only occur in visits with multiple records and multiple registries. Filtering to those
    visits first avoids hashing and joining the services of all other records.
    """
    billings = claims.select(*BILLING_COLUMNS).dropna().filter(col("loss") > 0)
    is_split = (F.min("record_id") < F.max("record_id")) & (
        F.min("registry_id") < F.max("registry_id")
    )
    split_visits = materialize(
        billings.groupBy(*VISIT_KEYS).agg(is_split.alias("is_split")).filter("is_split")
    )
    candidates = materialize(
        join_lookup(billings, split_visits, VISIT_KEYS, "left_semi").distinct()
    )
    service_sets = hash_service_sets(
        join_lookup(
            record_services,
            candidates.select("record_id").distinct(),
            ["record_id"],
            "left_semi",
        )
    )
    hashed_candidates = materialize(
        join_lookup(candidates, service_sets, ["record_id"], "inner")
    )

    match_keys = [*VISIT_KEYS, "service_count", "service_set"]
    originals = hashed_candidates.groupBy(*match_keys).agg(
        F.min(struct(*PRECEDENCE_COLUMNS)).alias("original")
    )
    original = col("original")
    is_duplicate = (col("record_id") != original["record_id"]) & (
        col("registry_id") != original["registry_id"]
    )
    original_columns = [
        original[name].alias(f"original_{name}")
        for name in ("record_id", "registry_id", "loss")
    ]
    duplicates = join_lookup(hashed_candidates, originals, match_keys, "inner").filter(
        is_duplicate
    )
    return duplicates.select(*BILLING_COLUMNS, "service_count", *original_columns)


def double_billing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate billings for the same clinic, patient and service date as candidates for recovery.

    Service sets must match, but amounts may differ. Refunds, claims with a null id or date, and records
    without services are excluded. Identical rows are deduplicated.
    """
    sources = Sources(spark, source_dir)
    return find_duplicate_billings(sources.claims, sources.record_services)
