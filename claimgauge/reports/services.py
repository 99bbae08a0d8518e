"""Average bill rolled up over the medical service hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, count_if, explode, grouping, when

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.functions.bitsets import (
    bitmap_block,
    bitmap_mask_agg,
    explode_bitmap_ids,
)
from claimgauge.functions.measures import safe_divide, total, sum_or_zero
from claimgauge.operators.eligibility import with_service_year
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources


def build_ancestor_masks(
    record_services: DataFrame, service_tree: DataFrame
) -> DataFrame:
    """Encode the ancestor nodes of each record's services as a bitmap, with one ``mask`` per ``block``."""
    ancestors = service_tree.select(
        "service_id", explode("path").alias("node_id")
    ).dropna()
    service_masks = ancestors.groupBy("service_id", bitmap_block("node_id")).agg(
        bitmap_mask_agg("node_id")
    )
    record_masks = record_services.join(service_masks, "service_id")
    return record_masks.groupBy("record_id", "block").agg(bit_or("mask").alias("mask"))


def aggregate_bills_by_node(claims: DataFrame, ancestor_masks: DataFrame) -> DataFrame:
    """Roll up record counts, pair counts and loss to every service tree node, per year.

    Claims are pre-aggregated to one row per record, which holds the loss, and one per record and pair. Each
    pair's node bitmaps are merged with a bitwise OR, and rows with the same bitmap are aggregated. Only those
    totals are exploded to nodes, which avoids a Cartesian product of a record's pairs and services.
    """
    record_keys = ["record_id", "service_year"]
    has_pair = col("has_pair")
    preaggregated = (
        with_service_year(claims)
        .groupingSets(
            [record_keys, [*record_keys, *PATIENT_CLINIC_KEYS]],
            *record_keys,
            *PATIENT_CLINIC_KEYS,
        )
        .agg(
            (grouping("patient_id") == 0).alias("has_pair"), total("loss").alias("loss")
        )
    )
    totals_by_mask = (
        preaggregated.join(ancestor_masks, "record_id")
        .groupBy(
            "service_year",
            "block",
            "has_pair",
            *PATIENT_CLINIC_KEYS,
            when(~has_pair, col("mask")).alias("record_mask"),
        )
        .agg(
            bit_or("mask").alias("mask"),
            count_if(~has_pair).alias("services"),
            total(when(~has_pair, col("loss"))).alias("loss"),
        )
        .groupBy("service_year", "block", "mask")
        .agg(
            F.sum("services").alias("services"),
            count_if(has_pair).alias("pairs"),
            total("loss").alias("loss"),
        )
    )
    return (
        explode_bitmap_ids(totals_by_mask, "node_id")
        .groupBy("node_id", "service_year")
        .agg(
            F.sum("services").alias("services"),
            F.sum("pairs").alias("pairs"),
            sum_or_zero("loss").alias("loss"),
        )
        .withColumn("avg_bill", safe_divide("loss", "pairs"))
    )


def find_frequent_services(
    claims: DataFrame, record_services: DataFrame, min_share: float
) -> DataFrame:
    """Return the clinic and service combinations with at least ``min_share`` of all occurrences.

    Both sides are pre-aggregated to counts to avoid join fan-out from duplicate rows. Cardinality is bounded
    by clinics times services, so the counts are exact and no sketch is needed. They are materialized so that
    computing their total does not rerun the join.
    """
    grouped_claims = claims.filter(col("clinic_id").isNotNull()).groupBy(
        "record_id", "clinic_id"
    )
    grouped_links = record_services.filter(col("service_id").isNotNull()).groupBy(
        "record_id", "service_id"
    )
    counts = materialize(
        grouped_claims.agg(count("*").alias("claim_rows"))
        .join(grouped_links.agg(count("*").alias("links")), "record_id")
        .groupBy("clinic_id", "service_id")
        .agg(F.sum(col("claim_rows") * col("links")).alias("approx_count"))
    )
    counts_with_total = counts.withColumn(
        "total_count", counts.agg(F.sum("approx_count")).scalar()
    )
    return counts_with_total.filter(
        safe_divide("approx_count", "total_count") >= min_share
    )


def service_tree_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the average bill for every branch of the service tree.

    A claim that is linked to two branches counts fully in each, and once in their common ancestors.
    """
    sources = Sources(spark, source_dir)
    return aggregate_bills_by_node(
        sources.claims,
        build_ancestor_masks(sources.record_services, sources.service_tree),
    )


def approx_frequent_services(
    spark: SparkSession, source_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently billed clinic and service combinations, whose prices affect the average most."""
    sources = Sources(spark, source_dir)
    return find_frequent_services(sources.claims, sources.record_services, min_share)
