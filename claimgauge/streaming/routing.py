"""Match streaming claims to billing batches, regardless of arrival order.

A stream-stream join without a watermark would keep every claim in state indefinitely and could not
expose the unmatched ones. Here a claim is buffered only until its billing batch arrives.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from claimgauge.functions.dates import is_on_time
from claimgauge.operators.eligibility import finalization, with_service_month
from claimgauge.operators.joins import join_lookup, union_by_name
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.schemas import AMOUNT_TYPE
from claimgauge.sources.stored import StoredTable, TableSpec, id_bucket
from claimgauge.streaming.log import BatchLog
from claimgauge.streaming.runner import get_batch_table, start

UNMATCHED = "unmatched"
CLAIM_COLUMNS = ("record_id", "registry_id", "service_month", "loss")

KNOWN_REGISTRIES = TableSpec(
    "known_registries", {"registry_id": "bigint", "finalized_month": "date"}
)
ROUTED_CLAIMS = TableSpec(
    "routed_claims",
    {
        "record_id": "bigint",
        "registry_id": "bigint",
        "service_month": "date",
        "finalized_month": "date",
        "loss": AMOUNT_TYPE,
        "route": "string",
    },
    partition_by=("route",),
    rebalance=False,
)


def assign_routes(
    claims: DataFrame, registries: DataFrame, grace_months: int
) -> DataFrame:
    """Add ``finalized_month`` and ``route`` to each claim, based on the billing batches received so far.

    Duplicate billing batches are resolved to their latest finalization month.
    """
    lookup_df = registries.join(
        claims.select("registry_id").distinct(), "registry_id", "left_semi"
    )
    lookup_df = _get_latest_registries(lookup_df).withColumn("is_known", lit(True))
    route = (
        when(isnull("is_known"), UNMATCHED)
        .when(isnull("service_month"), "undated")
        .when(isnull("finalized_month"), "unfinalized")
        .when(is_on_time(grace_months), "on_time")
        .otherwise("late")
    )
    return ROUTED_CLAIMS.conform(
        join_lookup(claims, lookup_df, ["registry_id"]).withColumn("route", route)
    )


def _get_latest_registries(registries: DataFrame) -> DataFrame:
    return registries.groupBy("registry_id").agg(
        F.max("finalized_month").alias("finalized_month")
    )


def _is_pending() -> Column:
    return (col("route") == UNMATCHED) & col("registry_id").isNotNull()


def _get_outcome_table(batch_id: int, folder: HadoopPath) -> StoredTable:
    """Return the table of all claims processed by a micro-batch.

    Batches alternate between two tables so that a retry can still read its input.
    """
    return replace(
        ROUTED_CLAIMS,
        name=f"routing_outcome_{batch_id % 2}",
        partition_by=(),
        in_place=True,
    ).at(folder)


def _read_pending_claims(batch_id: int, folder: HadoopPath) -> DataFrame:
    return _get_outcome_table(batch_id, folder).read().filter(_is_pending())


def start_claim_routing_stream(
    claims: DataFrame,
    registries: DataFrame,
    folder: HadoopPath,
    settings: Settings = DEFAULTS,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes each claim to its route partition as soon as the route is resolved."""
    registry_log = BatchLog(
        KNOWN_REGISTRIES, folder, _get_latest_registries, id_bucket("registry_id")
    )
    routed_table = get_batch_table(ROUTED_CLAIMS, folder)
    input_stream = union_by_name(
        [
            with_service_month(claims).select(
                *CLAIM_COLUMNS, lit(True).alias("is_claim")
            ),
            finalization(registries).select(
                *KNOWN_REGISTRIES.schema, lit(False).alias("is_claim")
            ),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        registry_log.append(batch_id, batch_df.filter(~col("is_claim")))
        pending_df = batch_df.filter("is_claim").select(*CLAIM_COLUMNS)
        if batch_id > 0:
            pending_df = pending_df.union(
                _read_pending_claims(batch_id - 1, folder).select(*CLAIM_COLUMNS)
            )
        routed_df = assign_routes(
            pending_df,
            registry_log.before(batch_id + 1, near=pending_df),
            settings.grace_months,
        )
        outcome_table = _get_outcome_table(batch_id, folder).overwrite(routed_df)
        routed_table.part(batch_id).overwrite(
            outcome_table.read().filter(~_is_pending())
        )

    return start(
        input_stream.writeStream.foreachBatch(process_batch),
        ROUTED_CLAIMS.name,
        folder,
        every,
    )


def routed_claims(folder: HadoopPath) -> DataFrame:
    """Read all claims from committed micro-batches with their routes. Pending claims appear as ``unmatched``."""
    routed_table = get_batch_table(ROUTED_CLAIMS, folder)
    batch_ids = sorted(map(int, routed_table.finished()))
    resolved_df = routed_table.read(batch_ids).drop("batch_id")
    return (
        resolved_df.union(_read_pending_claims(batch_ids[-1], folder))
        if batch_ids
        else resolved_df
    )
