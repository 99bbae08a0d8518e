"""Maintain each billing batch's finalization month from its event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from claimgauge.functions.classify import first_match
from claimgauge.functions.dates import trunc_to_month, calendar_months_between
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.stored import TableSpec, id_bucket
from claimgauge.streaming.runner import cached, start

EVENT_SCHEMA = {"registry_id": "bigint", "kind": "string", "time": "timestamp_ntz"}

# Tie-break order for events with the same timestamp: the kind listed first is treated as the latest.
EVENT_KINDS = ("finished", "created", "received")

FINALIZATION = TableSpec(
    "registry_finalization",
    {
        "registry_id": "bigint",
        "event_count": "int",
        "finalized_at": "timestamp_ntz",
        "last_kind": "string",
        "finalized_month": "date",
        "months_moved": "int",
        "bucket": "int",
    },
    partition_by=("bucket",),
    key=("registry_id",),
)


def summarize_events(events: DataFrame) -> DataFrame:
    """Return each billing batch's latest event and the months since its earliest, regardless of arrival order."""
    latest_by_kind = {
        kind: F.max(when(col("kind") == kind, col("time"))) for kind in EVENT_KINDS
    }
    first_date = F.min("time").cast("date")
    last_date = F.max("time").cast("date")
    return (
        events.dropna(subset=["registry_id", "time"])
        .groupBy("registry_id")
        .agg(
            count("*").alias("event_count"),
            F.max("time").alias("finalized_at"),
            first_match(
                (time == F.max("time"), kind) for kind, time in latest_by_kind.items()
            ).alias("last_kind"),
            trunc_to_month(last_date).alias("finalized_month"),
            calendar_months_between(first_date, last_date).alias("months_moved"),
        )
        .withColumn("bucket", id_bucket("registry_id"))
    )


def start_finalization_stream(
    events: DataFrame, folder: HadoopPath, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts billing batches with new events into ``registry_finalization``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            FINALIZATION.at(folder).upsert(batch_df)

    writer = (
        summarize_events(events)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, FINALIZATION.name, folder, every)


def registry_finalization(folder: HadoopPath) -> DataFrame:
    """Read the finalization state of every billing batch with at least one event."""
    return FINALIZATION.at(folder).read().drop("bucket")
