"""Links from billed records to the catalogue of medical services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_get,
    col,
    collect_list,
    count,
    map_filter,
    map_from_entries,
    pmod,
    struct,
    when,
)

from claimgauge.functions.bitsets import bitmap_mask_agg
from claimgauge.functions.measures import coalesce_zero
from claimgauge.operators.joins import (
    shuffle_hash_if_small,
    join_null_safe,
    join_lookup,
)
from claimgauge.operators.lookups import select_unambiguous_values
from claimgauge.rules import Rules
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources

# Claims are joined to their links in blocks of this many consecutive record IDs.
RECORDS_PER_BLOCK = 64


def count_subtree_links(sources: Sources, node: int) -> DataFrame:
    """Count each record's ``links`` to services under ``node``, once per link and tree path."""
    subtree = sources.service_tree.filter(array_contains("path", node))
    services = subtree.groupBy("service_id").agg(count("*").alias("paths"))
    linked = join_lookup(sources.record_services, services, ["service_id"], "inner")
    return linked.groupBy("record_id").agg(F.sum("paths").alias("links"))


def with_laboratory(
    claims: DataFrame,
    sources: Sources,
    rules: Rules,
    dated_claims: DataFrame | None = None,
) -> DataFrame:
    """Add ``lab_links`` and reclassify outpatient claims with any such link as laboratory claims.

    Links are aggregated before the join to avoid a many-to-many fan-out on duplicate records. ``dated_claims``
    optionally supplies the claims in known batches with their ``finalized_month``. The same join then filters
    to those claims and adds that month, so only claim IDs need to be joined to the batches upstream.
    """
    linked = _with_link_counts(
        claims,
        count_subtree_links(sources, rules.laboratory_node),
        sources,
        dated_claims,
    )
    is_lab = (col("service_type_id") == rules.outpatient_type_id) & col(
        "links"
    ).isNotNull()
    lab_columns = {
        "service_type_id": when(is_lab, rules.laboratory_type_id).otherwise(
            col("service_type_id")
        ),
        "service_type": when(is_lab, rules.laboratory_type).otherwise(
            col("service_type")
        ),
        "lab_links": coalesce_zero("links"),
    }
    return linked.withColumns(lab_columns).drop("links")


def _with_link_counts(
    claims: DataFrame,
    links: DataFrame,
    sources: Sources,
    dated_claims: DataFrame | None,
) -> DataFrame:
    """Add each record's ``links`` count, or null if it has no links.

    For the join, each ID is split into a block start ID and an offset. Records from one visit have adjacent IDs
    and share most values, so they stay co-located and compress well in this shuffle and downstream ones.
    """
    offset = pmod("record_id", RECORDS_PER_BLOCK)
    block_columns = {
        "record_id": col("record_id") - offset,
        "_place": offset.cast("tinyint"),
    }
    links_by_offset = map_from_entries(collect_list(struct("_place", "links"))).alias(
        "links"
    )
    blocks = (
        links.dropna(subset=["record_id"])
        .withColumns(block_columns)
        .groupBy("record_id")
        .agg(links_by_offset)
    )
    blocks = shuffle_hash_if_small(blocks, sources.record_services, sources.claims)
    if dated_claims is None:
        linked = join_lookup(claims.withColumns(block_columns), blocks, ["record_id"])
    else:
        keys = ["record_id", "registry_id"]
        by_batch = _split_blocks_by_batch(
            blocks, dated_claims.withColumns(block_columns)
        )
        linked = join_null_safe(
            claims.withColumns(block_columns),
            shuffle_hash_if_small(by_batch, claims.select(keys), claims),
            keys,
        )
    record_columns = {
        "record_id": col("record_id") + col("_place"),
        "links": col("links")[col("_place")],
    }
    return linked.withColumns(record_columns).drop("_place")


def _split_blocks_by_batch(blocks: DataFrame, dated_claims: DataFrame) -> DataFrame:
    """Return one row per record block and batch, with the batch's month and only its own records' links."""
    # Grouping by the plain ID would reuse the upstream join's partitioning and prevent splitting a skewed batch.
    batch = struct("registry_id", "finalized_month").alias("batch")
    batch_masks = dated_claims.groupBy("record_id", batch).agg(
        bitmap_mask_agg("_place")
    )
    batch_links = map_filter("links", lambda offset, _: bit_get("mask", offset) == 1)
    return join_lookup(batch_masks, blocks, ["record_id"]).select(
        "record_id", "batch.*", batch_links.alias("links")
    )


def select_single_service_claims(
    claims: DataFrame, record_services: DataFrame
) -> DataFrame:
    """Return claims with a positive loss, a known clinic and one ``service_id``, so the loss is that service's price."""
    priced_claims = claims.filter(col("clinic_id").isNotNull() & (col("loss") > 0))
    return join_lookup(
        priced_claims,
        select_unambiguous_values(record_services, "record_id", "service_id"),
        ["record_id"],
        "inner",
    )


def lab_reclassification(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reclassify outpatient claims linked to laboratory tests, and count every claim's links to such tests."""
    sources = Sources(spark, source_dir)
    claims = with_laboratory(sources.claims, sources, settings.rules)
    return claims.select("record_id", "lab_links", "service_type_id", "service_type")


def records_in_subtree(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    node: int | None = None,
) -> DataFrame:
    """List the records linked to a service subtree, which defaults to the laboratory subtree."""
    return count_subtree_links(
        Sources(spark, source_dir),
        settings.rules.laboratory_node if node is None else node,
    )
