"""Maintenance commands that keep a target folder up to date. Unlike jobs, they always require one."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from claimgauge.datasets.catalog import (
    NAMESPACE,
    attach_names,
    describe_names,
    publish_edition,
)
from claimgauge.datasets.fact import STREAMED_FACT
from claimgauge.datasets.incremental import advance_datasets, refresh_changed_datasets
from claimgauge.datasets.merge import merge_sources
from claimgauge.settings import Settings
from claimgauge.sources.exports import load_exports
from claimgauge.sources.schemas import SOURCE_SCHEMAS
from claimgauge.sources.stored import get_target_folder
from claimgauge.sources.tables import Sources
from claimgauge.streaming.alerts import read_active_alerts, start_overrun_alert_stream
from claimgauge.streaming.datasets import maintain_datasets, publish_streamed
from claimgauge.streaming.dedup import start_claim_ingestion_stream, landed_claims
from claimgauge.streaming.fact import maintain_fact
from claimgauge.streaming.finalization import (
    EVENT_SCHEMA,
    registry_finalization,
    start_finalization_stream,
)
from claimgauge.streaming.rolling import (
    read_current_series,
    start_rolling_series_stream,
)
from claimgauge.streaming.routing import start_claim_routing_stream, routed_claims
from claimgauge.streaming.runner import FILES_PER_BATCH, read_parquet_stream


def merge_batches(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    """Merge changed source files into the stored fact table only, and advance it to the run date."""
    return merge_sources(
        Sources(spark, source_dir), get_target_folder(spark, settings), settings
    )


def advance(spark: SparkSession, source_dir: str, settings: Settings) -> DataFrame:
    """Advance all six stored datasets to a later run date, applying source file and patient age changes."""
    return advance_datasets(
        Sources(spark, source_dir), get_target_folder(spark, settings), settings
    )


def refresh_changed(
    spark: SparkSession, source_dir: str, settings: Settings, *, force: bool = False
) -> DataFrame:
    """Refresh the six datasets by comparing every source row with the rows they were built from.

    Change detection does not rely on edit logs, batch times or file times. ``force`` rebuilds all six regardless.
    """
    return refresh_changed_datasets(
        Sources(spark, source_dir),
        get_target_folder(spark, settings),
        settings,
        force=force,
    )


def publish(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    *,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Write a version of the six datasets and point their SQL catalog entries at it."""
    publish_edition(
        Sources(spark, source_dir),
        get_target_folder(spark, settings),
        namespace,
        settings,
    )
    return describe_names(spark, namespace)


def attach(
    spark: SparkSession,
    settings: Settings,
    *,
    namespace: str = NAMESPACE,
    publication: int | None = None,
) -> DataFrame:
    """Register the latest publication, or an earlier one, in this session's catalog without building anything."""
    attach_names(get_target_folder(spark, settings), namespace, publication)
    return describe_names(spark, namespace)


def load_claim_exports(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    """Load the CSV claim exports in the source folder that have not been loaded yet."""
    return load_exports(source_dir, get_target_folder(spark, settings))


def follow(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    *,
    stream: Literal[
        "fact", "datasets", "rolling", "dedup", "routing", "finalization", "alerts"
    ],
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    leave_pending: bool = False,
) -> DataFrame:
    """Run a streaming query that updates a table as files arrive in the source table folders.

    With a trigger interval such as "10 minutes" the query runs until stopped; without one it processes the available
    files and exits. The finalization stream reads its events from ``registry_events.parquet``. The fact stream ends
    by compacting its pending upserts into the table; frequent catch-up runs can skip this with ``leave_pending``.
    """
    sources = Sources(spark, source_dir)
    folder = get_target_folder(spark, settings)
    schemas = {**SOURCE_SCHEMAS, "registry_events": EVENT_SCHEMA}

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(
            spark, str(sources.path(table)), schemas[table], files_per_batch
        )

    match stream:
        case "fact":
            maintain_fact(
                read_stream("claims"), sources, folder, settings, every=every
            ).awaitTermination()
            fact_table = STREAMED_FACT.at(folder)
            return (fact_table if leave_pending else fact_table.fold()).read()
        case "datasets":
            maintain_datasets(
                read_stream("claims"), sources, folder, settings, every=every
            ).awaitTermination()
            return publish_streamed(folder, settings).read()
        case "rolling":
            start_rolling_series_stream(
                read_stream("claims"), sources, folder, settings, every=every
            ).awaitTermination()
            return read_current_series(folder)
        case "dedup":
            start_claim_ingestion_stream(
                read_stream("claims"), folder, every=every
            ).awaitTermination()
            return landed_claims(folder)
        case "routing":
            start_claim_routing_stream(
                read_stream("claims"),
                read_stream("registries"),
                folder,
                settings,
                every=every,
            ).awaitTermination()
            return routed_claims(folder)
        case "finalization":
            start_finalization_stream(
                read_stream("registry_events"), folder, every=every
            ).awaitTermination()
            return registry_finalization(folder)
        case "alerts":
            start_overrun_alert_stream(
                read_stream("claims"), folder, settings, every=every
            ).awaitTermination()
            return read_active_alerts(folder)
    raise ValueError(f"there is no stream called {stream}")
