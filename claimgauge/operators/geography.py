"""Resolve a claim's region from its insurance programme, falling back to its clinic and then to an address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from claimgauge.functions.classify import region_code
from claimgauge.operators.joins import broadcast_if_small, join_lookup
from claimgauge.operators.lookups import select_unambiguous_values
from claimgauge.operators.patients import with_patient
from claimgauge.rules import Rules
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources


def site_regions(sources: Sources) -> DataFrame:
    """Return each clinic site with its region's ``title`` and ``group_title``, or nulls if a lookup has no match."""
    sites = sources.clinic_sites.filter(col("clinic_id").isNotNull())
    return sites.join(sources.cities, "city_id", "left").join(
        sources.regions, "region_id", "left"
    )


def clinic_groups(sources: Sources) -> DataFrame:
    """Return the ``clinic_group`` of each clinic whose sites map to exactly one region group."""
    groups = select_unambiguous_values(
        site_regions(sources), "clinic_id", "group_title"
    )
    return broadcast_if_small(
        groups.withColumnRenamed("group_title", "clinic_group"), sources.clinic_sites
    )


def program_groups(regions: DataFrame, *, unique: bool = False) -> DataFrame:
    """Map each ``program_region`` to its ``program_group``, with the source row count in ``region_rows``.

    A title listed under several groups gets one row per group. With ``unique``, only the minimum group is kept.
    """
    mapping = regions.select(
        col("title").alias("program_region"), col("group_title").alias("program_group")
    )
    if unique:
        min_group = F.min("program_group").alias("program_group")
        return mapping.groupBy("program_region").agg(
            min_group, lit(1).alias("region_rows")
        )
    return mapping.groupBy("program_region", "program_group").agg(
        count("*").alias("region_rows")
    )


def with_region(
    claims: DataFrame, sources: Sources, rules: Rules, *, unique: bool = False
) -> DataFrame:
    """Add ``region``, ``region_source`` and ``region_rows`` to claims that have an ``address_code``.

    The first source with a non-null group takes precedence, even if the group is unknown and maps to a null region.
    ``region_rows`` is the number of times the row is counted.
    """
    program = col("program_group")
    clinic = col("clinic_group")
    region_group = coalesce(program, clinic)
    source = (
        when(program.isNotNull(), "program")
        .when(clinic.isNotNull(), "clinic")
        .otherwise("address")
    )
    region = when(region_group.isNull(), col("address_code")).otherwise(
        region_code(region_group, rules)
    )
    claims = join_lookup(
        claims, program_groups(sources.regions, unique=unique), ["program_region"]
    )
    claims = join_lookup(claims, clinic_groups(sources), ["clinic_id"])
    region_cols = {
        "region": region,
        "region_source": source,
        "region_rows": coalesce("region_rows", lit(1)),
    }
    return claims.withColumns(region_cols).drop("program_group", "clinic_group")


def _join_distinct_sorted(column: str) -> Column:
    """Return the distinct values as a comma-separated string in code-point order, or null if there are none."""
    values = sort_array(collect_set(column))
    return when(size(values) > 0, array_join(values, ", "))


def clinic_region_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the regions and region groups in which each clinic has sites.

    The collected sets are bounded by the size of the regions table, however many sites a clinic has.
    """
    return (
        site_regions(Sources(spark, source_dir))
        .groupBy("clinic_id")
        .agg(
            size(collect_set("group_title")).cast("bigint").alias("n_groups"),
            _join_distinct_sorted("group_title").alias("group_titles"),
            size(collect_set("title")).cast("bigint").alias("n_regions"),
            _join_distinct_sorted("title").alias("region_titles"),
        )
    )


def claim_region(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each claim's region and report its source.

    A claim appears once per row of ``regions`` that matches its programme's region, or once if none match.
    """
    sources = Sources(spark, source_dir)
    claims = with_region(
        with_patient(sources.claims, sources, settings), sources, settings.rules
    )
    exploded = claims.withColumn("listing", explode(sequence(lit(1), "region_rows")))
    return exploded.select("record_id", "region_source", "region")
