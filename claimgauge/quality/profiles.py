"""Source table profiling: column statistics and referential integrity."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    substring_index,
    when,
)

from claimgauge.operators.joins import union_by_name
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.schemas import SOURCE_SCHEMAS
from claimgauge.sources.stored import TableSpec, get_target_folder
from claimgauge.sources.tables import Sources

SOURCE_PROFILE = TableSpec(
    "source_profile",
    {
        "table_name": "string",
        "column_name": "string",
        "row_count": "bigint",
        "null_count": "bigint",
        "distinct_count": "bigint",
        "is_key": "boolean",
    },
)


class ForeignKey(NamedTuple):
    """A foreign key column and the target column it references."""

    table: str
    column: str
    target_table: str
    target_column: str


FOREIGN_KEYS = (
    ForeignKey("claims", "registry_id", "registries", "registry_id"),
    ForeignKey("claims", "patient_id", "patients", "patient_id"),
    ForeignKey("claims", "company_id", "companies", "company_id"),
    ForeignKey("claims", "holding_id", "holdings", "holding_id"),
    ForeignKey("claims", "clinic_id", "clinic_sites", "clinic_id"),
    ForeignKey("claims", "program_region", "regions", "title"),
    ForeignKey("record_services", "record_id", "claims", "record_id"),
    ForeignKey("record_services", "service_id", "service_tree", "service_id"),
    ForeignKey("clinic_sites", "city_id", "cities", "city_id"),
    ForeignKey("cities", "region_id", "regions", "region_id"),
    ForeignKey("pricelist_groups", "group_id", "group_clusters", "group_id"),
)


def _select_tagged_values(
    df: DataFrame, column: str, subject_id: int, *extra_exprs: str
) -> DataFrame:
    """Select a column as a string, tagged with ``subject_id``. The cast is lossless for all source types."""
    return df.selectExpr(
        f"{subject_id} AS subject", f"CAST(`{column}` AS string) AS value", *extra_exprs
    )


def _with_subject_names(counts: DataFrame, names: list[str]) -> DataFrame:
    """Replace subject ids with ``names``, filling in zero counts for subjects whose table is empty."""
    subjects = counts.sparkSession.tvf.posexplode(lit(names)).toDF("subject", "name")
    return subjects.join(counts, "subject", "left").drop("subject").fillna(0)


def profile_columns(sources: Sources) -> DataFrame:
    """Compute row, null and exact distinct counts for every column in one aggregation over all tables."""
    tables = {name: sources.table(name) for name in SOURCE_SCHEMAS}
    columns = [
        (table, column) for table, schema in SOURCE_SCHEMAS.items() for column in schema
    ]
    counts = (
        union_by_name(
            _select_tagged_values(tables[table], column, subject_id)
            for subject_id, (table, column) in enumerate(columns)
        )
        .groupBy("subject", "value")
        .count()
        .groupBy("subject")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    profile = _with_subject_names(
        counts, [f"{table}.{column}" for table, column in columns]
    ).withColumns(
        {
            "table_name": substring_index("name", ".", 1),
            "column_name": substring_index("name", ".", -1),
            "is_key": col("distinct_count") == col("row_count"),
        }
    )
    return SOURCE_PROFILE.conform(profile)


def profile_foreign_keys(sources: Sources) -> DataFrame:
    """Count both sides of each foreign key by value, avoiding join skew and fan-out on hot keys."""
    tables = {name: sources.table(name) for name in SOURCE_SCHEMAS}
    key_values = union_by_name(
        _select_tagged_values(
            tables[table], column, subject_id, f"{is_target} AS is_target"
        )
        for subject_id, fk in enumerate(FOREIGN_KEYS)
        for table, column, is_target in (
            (fk.table, fk.column, False),
            (fk.target_table, fk.target_column, True),
        )
    )
    source_count = col("rows")
    target_count = col("targets")
    is_null = isnull("value")
    is_orphan = ~is_null & (target_count == 0)
    counts = (
        key_values.groupBy("subject", "value")
        .agg(
            count_if(~col("is_target")).alias("rows"),
            count_if("is_target").alias("targets"),
        )
        .groupBy("subject")
        .agg(
            F.sum(source_count).alias("row_count"),
            F.sum(when(is_null, source_count)).alias("null_rows"),
            F.sum(when(is_orphan, source_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
            F.sum(when(~is_null & (target_count > 1), source_count)).alias(
                "ambiguous_rows"
            ),
        )
    )
    return _with_subject_names(
        counts, [f"{fk.table}.{fk.column}" for fk in FOREIGN_KEYS]
    ).withColumnRenamed("name", "link")


def source_validation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate all sources against their declared schemas and write a profile of every column.

    A missing table, missing column or type mismatch fails the job. Dirty values are only reported.
    """
    profile = profile_columns(Sources(spark, source_dir).checked())
    return (
        SOURCE_PROFILE.at(get_target_folder(spark, settings)).overwrite(profile).read()
    )


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with null, orphaned or ambiguous foreign keys for each lookup the fact table depends on."""
    return profile_foreign_keys(Sources(spark, source_dir))
