"""Data quality checks for claims: validation, exclusions, deduplication and label conflicts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    greatest,
    inline,
    isnull,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from claimgauge.columns import MEASURE_COLUMNS, PATIENT_CLINIC_KEYS
from claimgauge.functions.classify import first_match
from claimgauge.functions.dates import finalized_at
from claimgauge.functions.measures import (
    MONEY_TYPE,
    cast_money,
    coalesce_zero,
    total,
    sum_or_zero,
)
from claimgauge.operators.eligibility import claim_conditions, with_service_month
from claimgauge.operators.joins import fits_broadcast, join_null_safe, join_lookup
from claimgauge.session import configured
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.schemas import AMOUNT_TYPE, SOURCE_SCHEMAS
from claimgauge.sources.scratch import materialize
from claimgauge.sources.stored import TableSpec, id_bucket, get_target_folder
from claimgauge.sources.tables import Sources

VALID, QUARANTINED = "valid", "quarantined"

TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Version rows are narrow and nearly all distinct, so sorting and hashing need about 10x their shuffle size.
VERSION_TASK_BYTES = "8m"

CHECKED_CLAIMS = TableSpec(
    "checked_claims",
    {**SOURCE_SCHEMAS["claims"], "reasons": "string", "status": "string"},
    partition_by=("status",),
    rebalance=False,
)
CURRENT_CLAIMS = TableSpec(
    "claims_latest_version",
    {
        "record_id": "bigint",
        "registry_id": "bigint",
        **dict.fromkeys(MEASURE_COLUMNS, AMOUNT_TYPE),
        "copies": "bigint",
        "versions": "bigint",
        "surplus_loss": MONEY_TYPE,
        "bucket": "int",
    },
    partition_by=("bucket",),
    key=("record_id",),
)

# Entities denormalized into claims, mapped to their (id column, label column).
LABELLED_ENTITIES: Mapping[str, tuple[str, str]] = {
    "holding": ("holding_id", "holding_name"),
    "clinic": ("clinic_id", "clinic_title"),
    "service_type": ("service_type_id", "service_type"),
}


def _with_match_flag(
    df: DataFrame, lookup: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    """Left-join a lookup with unique keys, setting ``flag_column`` to true on a match and null otherwise."""
    return df.join(lookup.withColumn(flag_column, lit(True)), join_key, "left")


def validate_claims(
    claims: DataFrame, registries: DataFrame, run_date: date
) -> DataFrame:
    """Add a ``status`` column and a ``reasons`` column listing every validation rule the claim fails."""
    max_net_amount = greatest(*[F.abs(name) for name in MEASURE_COLUMNS[1:]])
    violations = {
        "bad_date": isnull("service_date") | (col("service_date") > lit(run_date)),
        "no_pair": isnull("patient_id") | isnull("clinic_id"),
        "no_registry": isnull("has_registry"),
        "no_amount": isnull("loss"),
        "amount_grew": max_net_amount > F.abs("loss"),
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in violations.items()]
    )
    registry_ids = registries.select("registry_id")
    # A shuffle hash join holds one partition of ids per task and avoids sorting the wide claim rows.
    registry_lookup = (
        registry_ids
        if fits_broadcast(registry_ids)
        else registry_ids.hint("shuffle_hash")
    )
    return (
        _with_match_flag(claims, registry_lookup, "registry_id", "has_registry")
        .select(*claims.columns, nullif(reasons, lit("")).alias("reasons"))
        .withColumn("status", when(isnull("reasons"), VALID).otherwise(QUARANTINED))
    )


def exclusion_outcomes(sources: Sources, settings: Settings) -> DataFrame:
    """Aggregate claim count and loss by month and outcome: the first matching exclusion rule, or ``eligible``."""
    claim_exclusion = first_match(
        (~condition.eqNullSafe(True), name)
        for name, condition in claim_conditions(settings).items()
    )
    lookup_exclusion = first_match(
        [
            (isnull("has_registry"), "no_registry"),
            (isnull("has_holding"), "no_holding"),
            (col("exclude_from_all"), "test_holding"),
            (col("partnership"), "partnership"),
            (isnull("exclude_from_all") | isnull("partnership"), "null_flag"),
        ]
    )
    claims = with_service_month(sources.claims).withColumn("outcome", claim_exclusion)
    claims = _with_match_flag(claims, sources.registries, "registry_id", "has_registry")
    claims = _with_match_flag(claims, sources.holdings, "holding_id", "has_holding")
    outcome = coalesce("outcome", lookup_exclusion, lit("eligible"))
    return claims.groupBy("service_month", outcome.alias("outcome")).agg(
        count("*").alias("claim_rows"), sum_or_zero("loss").alias("loss")
    )


def get_latest_versions(claims: DataFrame, registries: DataFrame) -> DataFrame:
    """Return the latest finalized version of each record, breaking ties by highest registry id, then amounts."""
    version_columns = ["registry_id", *MEASURE_COLUMNS]
    finalization_times = registries.select(
        "registry_id", finalized_at().alias("finalized_at")
    )
    return (
        join_lookup(claims, finalization_times, ["registry_id"])
        .groupBy("record_id", "finalized_at", *version_columns)
        .agg(count("*").alias("copies"), total("loss").alias("billed"))
        .groupBy("record_id")
        .agg(
            F.max(struct("finalized_at", *version_columns)).alias("current"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            sum_or_zero("billed").alias("billed"),
        )
        .select(
            "record_id",
            *[f"current.{name}" for name in version_columns],
            "copies",
            "versions",
            cast_money(col("billed") - coalesce_zero("current.loss")).alias(
                "surplus_loss"
            ),
        )
    )


def _label_sort_key() -> Column:
    """Build a sort key that puts the current label first: latest use, most rows, then label text, nulls last."""
    return struct(
        isnull("last_date").alias("undated"),
        (-unix_date("last_date")).alias("age"),
        (-col("claim_rows")).alias("rarity"),
        isnull("label").alias("unnamed"),
        "label",
    )


def find_conflicting_labels(claims: DataFrame) -> DataFrame:
    """Return all labels for ids that have more than one, with usage statistics and an ``is_current`` flag."""
    entity_structs = [
        struct(
            lit(entity).alias("entity"),
            col(key).cast("bigint").alias("entity_id"),
            col(label).alias("label"),
        )
        for entity, (key, label) in LABELLED_ENTITIES.items()
    ]
    entity_keys = ["entity", "entity_id"]
    labels = (
        claims.select("service_date", inline(array(*entity_structs)))
        .filter(col("entity_id").isNotNull())
        .groupBy(*entity_keys, "label")
        .agg(
            count("*").alias("claim_rows"),
            F.min("service_date").alias("first_date"),
            F.max("service_date").alias("last_date"),
        )
    )
    labels = materialize(labels)
    current_labels = labels.groupBy(*entity_keys).agg(
        count("*").alias("labels"), F.min(_label_sort_key()).alias("current")
    )
    return join_null_safe(
        labels, current_labels.filter(col("labels") > 1), entity_keys
    ).select(*labels.columns, equal_null("label", "current.label").alias("is_current"))


def claims_quarantine(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate all claims and quarantine those that would distort the average bill, recording the reasons.

    Valid and quarantined rows are stored in one write, as the two partitions of ``checked_claims``.
    """
    sources = Sources(spark, source_dir)
    checked_claims = validate_claims(
        sources.claims, sources.registries, settings.run_date
    )
    stored_claims = (
        CHECKED_CLAIMS.at(get_target_folder(spark, settings))
        .overwrite(checked_claims)
        .read()
    )
    status_counts = dict(stored_claims.groupBy("status").count().collect())
    expected_count = sources.claims.count()
    if sum(status_counts.values()) != expected_count:
        raise RuntimeError(
            f"{expected_count} claims were checked, but the stored rows are {status_counts}"
        )
    quarantined = stored_claims.filter(col("status") == QUARANTINED)
    return quarantined.select(
        "record_id",
        "registry_id",
        "service_date",
        *PATIENT_CLINIC_KEYS,
        "loss",
        "reasons",
    )


def exclusion_funnel(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile billed loss with eligible loss by reporting the amount each rule excludes per month."""
    return exclusion_outcomes(Sources(spark, source_dir), settings)


def claims_latest_version(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate claims to the latest version per record and report the loss in duplicate or superseded rows.

    The versions are upserted into a table keyed by record. Only new or changed versions are written,
    so rerunning the job on the same claims modifies no files.
    """
    sources = Sources(spark, source_dir)
    versions = get_latest_versions(sources.claims, sources.registries).withColumn(
        "bucket", id_bucket("record_id")
    )
    target_table = CURRENT_CLAIMS.at(get_target_folder(spark, settings))
    with configured(spark, {TASK_BYTES: VERSION_TASK_BYTES}):
        if target_table.is_finished():
            target_table.finish_upsert()
            versions = materialize(
                join_null_safe(
                    versions, target_table.read(), versions.columns, "left_anti"
                )
            )
        return target_table.upsert(versions).read().drop("bucket")


def label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find holdings, clinics and service types billed under multiple names.

    Conflicting names split fact rows and duplicate a segment's baseline in the published plans.
    """
    return find_conflicting_labels(Sources(spark, source_dir).claims)
