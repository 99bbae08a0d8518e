"""The monthly loss fact table, from which every other dataset and most reports are derived."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, pmod, xxhash64

from claimgauge.columns import MEASURE_COLUMNS, PATIENT_CLINIC_KEYS
from claimgauge.functions.bitsets import bitmap_block, bitmap_mask_agg
from claimgauge.functions.measures import MONEY_TYPE, total
from claimgauge.operators.enrichment import sliced_claims, unsliced_claims
from claimgauge.operators.spread import task_count
from claimgauge.session import configured
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.provenance import (
    STREAMED_VERSION,
    SourceVersion,
    Provenance,
    get_source_versions,
)
from claimgauge.sources.scratch import materialize
from claimgauge.sources.stored import (
    HASH_BUCKET,
    StoredTable,
    TableSpec,
    get_target_folder,
)
from claimgauge.sources.tables import Sources

log = logging.getLogger(__name__)

KEY_SCHEMA = {
    "holding_id": "bigint",
    "holding_name": "string",
    "holding_size": "string",
    "region": "int",
    "price_category": "string",
    "service_type_id": "int",
    "service_type": "string",
    "patient_id": "bigint",
    "clinic_id": "bigint",
    "clinic_title": "string",
    "service_month": "date",
    "finalized_month": "date",
    "priority": "int",
    "age_band": "int",
}

FACT = TableSpec(
    "monthly_loss_fact",
    {**KEY_SCHEMA, "services": "bigint", **dict.fromkeys(MEASURE_COLUMNS, MONEY_TYPE)},
    partition_by=("service_month",),
    key=tuple(KEY_SCHEMA),
    rebalance=False,
    sort_by=("holding_id", *PATIENT_CLINIC_KEYS),
)
CORRECTED_FACT = replace(FACT, name="fact_without_fanout")
# The same table, bucketed for frequent small streaming upserts. The layout is transparent to readers.
STREAMED_FACT = replace(FACT, bucket_by=PATIENT_CLINIC_KEYS, rebalance=True)

# Each month gets one bucket per this many shuffle partitions, so a few years of data fill all partitions.
PARTITIONS_PER_BUCKET = 16
# Aggregating one claim by the full fact key uses as much memory as this many narrow rows.
ROWS_PER_CLAIM = 5
# Fact rows take ten times their on-disk size in memory. A task that reads this much can sort without spilling.
BYTES_PER_TASK = 16 << 20


@dataclass(frozen=True)
class FactLineage:
    """Lineage of a stored fact table: its rules, the as-of date for ages, and each source table's version.

    A source table is recorded only by a job that built the fact table from it, or compared it with the rows used
    for the build. Nothing is assumed about unlisted tables.
    """

    rules: str
    run_date: date
    origins: Provenance

    @classmethod
    def of(cls, settings: Settings, origins: Provenance) -> FactLineage:
        return cls(
            repr((settings.history_start, settings.rules)), settings.run_date, origins
        )

    @classmethod
    def find(cls, fact_table: StoredTable, settings: Settings) -> FactLineage | None:
        """Return a fully written fact table's lineage if its rules match ``settings``, regardless of run date."""
        try:
            rules, run_date, origins = json.loads(fact_table.stamp() or "")
        except ValueError:
            return None
        if rules != cls.of(settings, {}).rules:
            return None
        return cls(
            rules,
            date.fromisoformat(run_date),
            {name: SourceVersion(*fields) for name, fields in origins.items()},
        )

    @classmethod
    def read(cls, fact_table: StoredTable, settings: Settings) -> FactLineage:
        """Like :meth:`find`, but raise ``ValueError`` if there is no matching fact table."""
        if lineage := cls.find(fact_table, settings):
            return lineage
        raise ValueError(
            f"{fact_table.path} holds no fact that was built with these settings"
        )

    @property
    def is_streamed(self) -> bool:
        return self.origins.get("claims") == STREAMED_VERSION

    def stale_tables(self, sources: Sources) -> list[str]:
        """Return the source tables whose current files do not match the recorded lineage."""
        recorded = {name: version.files for name, version in self.origins.items()}
        return [
            name
            for name, files in sources.state().items()
            if recorded.get(name) not in (files, STREAMED_VERSION.files)
        ]

    def __str__(self) -> str:
        return json.dumps(
            [self.rules, str(self.run_date), self.origins], ensure_ascii=False
        )


def aggregate_claims(claims_df: DataFrame) -> DataFrame:
    """Aggregate enriched claims to the fact grain. ``services`` is the distinct record count.

    The only shuffle repartitions claims by month and pair hash, which also matches the write layout. A plain
    distinct count would then hold one wide row per record. The records of a visit have adjacent ids, so they are
    counted with bitmaps instead.
    """
    sums = [total(name).alias(name) for name in MEASURE_COLUMNS]
    num_tasks = task_count(claims_df, ROWS_PER_CLAIM)
    num_partitions = max(
        num_tasks, int(claims_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket = pmod(
        xxhash64(*PATIENT_CLINIC_KEYS), num_partitions // PARTITIONS_PER_BUCKET + 1
    )
    bucketed_df = claims_df.withColumn("bucket", bucket).repartition(
        num_tasks, "service_month", "bucket"
    )
    bitmaps_df = bucketed_df.groupBy(
        *FACT.key, "bucket", bitmap_block("record_id")
    ).agg(bitmap_mask_agg("record_id"), *sums)
    return (
        bitmaps_df.groupBy(*FACT.key, "bucket")
        .agg(F.sum(bit_count("mask")).alias("services"), *sums)
        .drop("bucket")
    )


def build_monthly_fact(sources: Sources, settings: Settings) -> DataFrame:
    return aggregate_claims(sliced_claims(sources, settings, wide=True))


def write_fact(sources: Sources, folder: HadoopPath, settings: Settings) -> StoredTable:
    """Build the fact table from validated sources and write it with its lineage."""
    lineage = FactLineage.of(settings, get_source_versions(sources.checked()))
    return FACT.at(folder).overwrite(
        build_monthly_fact(sources, settings), stamp=str(lineage)
    )


def get_or_build_fact(
    sources: Sources, folder: HadoopPath, settings: Settings
) -> StoredTable:
    """Return the stored fact table, building it first if it is missing or stale for these sources and settings."""
    fact_table = FACT.at(folder)
    return (
        fact_table
        if _is_current(fact_table, sources, settings)
        else write_fact(sources, folder, settings)
    )


def open_fact_for_update(folder: HadoopPath) -> StoredTable:
    """Open the stored fact table in its existing layout, bucketed or not."""
    is_bucketed = FACT.at(folder).path.matching(f"service_month=*/{HASH_BUCKET}=*")
    return (STREAMED_FACT if is_bucketed else FACT).at(folder)


def get_derived_lineage(fact_table: StoredTable, settings: Settings) -> str:
    """Return the lineage string for a table derived from the fact table's current version."""
    return f"{settings.describe()}\n{fact_table.version()}"


def write_derived_table(
    spec: TableSpec,
    transform: Callable[[DataFrame], DataFrame],
    sources: Sources,
    settings: Settings,
) -> DataFrame:
    """Derive a table from the current fact table, write it to the target folder, and read it back."""
    folder = get_target_folder(sources.spark, settings)
    fact_table = get_or_build_fact(sources, folder, settings)
    split_bytes = min(BYTES_PER_TASK, sources.spark._jconf.filesMaxPartitionBytes())
    with configured(
        sources.spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        return (
            spec.at(folder)
            .overwrite(
                transform(fact_table.read()),
                stamp=get_derived_lineage(fact_table, settings),
            )
            .read()
        )


def load_loss_rows(
    spark: SparkSession, source_dir: str, settings: Settings, *, sliced: bool = True
) -> DataFrame:
    """Load rows with the fact table's keys and measures, for a report that reads them once.

    Return the stored fact table if the target folder has a current one. Otherwise return the enriched claims:
    the report aggregates them anyway, so pre-aggregating would be redundant. A report that uses no region,
    price category or patient attribute can pass ``sliced=False`` to skip those lookups too.
    """
    if _has_current_fact(Sources(spark, source_dir), settings):
        return FACT.at(get_target_folder(spark, settings)).read()
    enrich = sliced_claims if sliced else unsliced_claims
    return enrich(Sources(spark, source_dir), settings)


def load_reusable_loss_rows(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    keys: Sequence[str],
    condition: Column,
) -> DataFrame:
    """Filter :func:`load_loss_rows` and return ``keys`` and ``loss``, for a report that reads them several times.

    Without a current fact table, the claims are enriched only once, aggregated by ``keys`` and materialized.
    """
    loss_df = load_loss_rows(spark, source_dir, settings).filter(condition)
    if _has_current_fact(Sources(spark, source_dir), settings):
        return loss_df.select(*keys, "loss")
    return materialize(loss_df.groupBy(*keys).agg(total("loss").alias("loss")))


def _has_current_fact(sources: Sources, settings: Settings) -> bool:
    return bool(settings.target_dir) and _is_current(
        FACT.at(get_target_folder(sources.spark, settings)), sources, settings
    )


def _is_current(fact_table: StoredTable, sources: Sources, settings: Settings) -> bool:
    """Return whether the fact table's lineage matches the settings and, if the source folder exists, its files.

    For a streamed fact table, the stream is responsible for the claims, but the lookups are still checked.
    """
    if not fact_table.is_finished():
        return False
    lineage = FactLineage.find(fact_table, settings)
    if not lineage or lineage.run_date != settings.run_date or not lineage.origins:
        stale_inputs = ["settings"]
    else:
        stale_inputs = lineage.stale_tables(sources) if sources.exist() else []
    if stale_inputs:
        log.warning(
            "%s does not follow from the present %s, and is not used",
            fact_table.path,
            ", ".join(stale_inputs),
        )
    return not stale_inputs


def monthly_loss_fact(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and write the fact table: eligible claims aggregated by patient, clinic, month and every dimension.

    Lookups with duplicate join keys fan out, so a claim counts once per combination of matches, as it always has
    in the published series: a claim of 100 with two laboratory links gives a loss of 200 and one service.
    """
    return write_fact(
        Sources(spark, source_dir), get_target_folder(spark, settings), settings
    ).read()


def fact_without_fanout(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and write the corrected fact table, with lookups deduplicated to prevent join fan-out.

    When several region groups or price tiers match, the name that sorts first is used, so the totals equal
    those of the eligible claims.
    """
    claims_df = sliced_claims(
        Sources(spark, source_dir).checked(), settings, unique_lookups=True, wide=True
    )
    return (
        CORRECTED_FACT.at(get_target_folder(spark, settings))
        .overwrite(aggregate_claims(claims_df))
        .read()
    )
