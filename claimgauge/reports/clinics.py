"""Clinic comparison reports: rankings, case-mix indices and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    row_number,
    when,
    year,
)

from claimgauge.columns import PATIENT_CLINIC_KEYS, PATIENT_DIMENSIONS
from claimgauge.datasets.fact import load_loss_rows
from claimgauge.functions.dates import is_on_time, month_number
from claimgauge.functions.measures import (
    count_distinct_with_nulls,
    safe_divide,
    total,
    sum_or_zero,
)
from claimgauge.months import MonthRange
from claimgauge.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from claimgauge.operators.eligibility import with_service_year
from claimgauge.operators.joins import join_lookup, union_by_name
from claimgauge.operators.peers import with_peer_bill
from claimgauge.operators.periods import (
    aggregate_by_period,
    rolling_year_periods,
    with_avg_bill,
)
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.tables import Sources

MARKET_KEYS = ("region", "price_category")


def rank_clinics(
    on_time_losses: DataFrame, report_months: MonthRange, top_n: int, min_pairs: int
) -> DataFrame:
    """Return the top N clinics by average bill per market and month. Only clinic totals are sorted, not claims."""
    clinic_losses = on_time_losses.filter(col("clinic_id").isNotNull())
    totals = aggregate_by_period(
        clinic_losses,
        rolling_year_periods(report_months),
        [*MARKET_KEYS, "clinic_id"],
        pair=["patient_id"],
    )
    rank_window = Window.partitionBy("report_month", *MARKET_KEYS).orderBy(
        desc("avg_bill"), "clinic_id"
    )
    history_window = Window.partitionBy(*MARKET_KEYS, "clinic_id").orderBy(
        month_number("report_month")
    )
    return (
        with_avg_bill(totals.filter(col("pairs") >= min_pairs))
        .withColumn("place", row_number().over(rank_window))
        .withColumn(
            "previous_place", first("place").over(history_window.rangeBetween(-1, -1))
        )
        .filter(col("place") <= top_n)
        .select(
            "report_month",
            *MARKET_KEYS,
            "clinic_id",
            "place",
            "previous_place",
            "pairs",
            "loss",
            "avg_bill",
        )
    )


def case_mix_index(losses: DataFrame) -> DataFrame:
    """Compute each clinic's yearly actual-to-expected cost ratio, using peer average bills within each stratum."""
    stratum_keys = [
        "service_year",
        "service_type_id",
        *MARKET_KEYS,
        *PATIENT_DIMENSIONS,
    ]
    cases = (
        losses.filter(col("clinic_id").isNotNull())
        .withColumn("service_year", year("service_month"))
        .groupBy(*stratum_keys, "clinic_id")
        .agg(
            count_distinct_with_nulls("patient_id").alias("pairs"),
            sum_or_zero("loss").alias("loss"),
        )
    )
    return (
        with_peer_bill(cases, stratum_keys)
        .filter(col("peer_avg_bill").isNotNull())
        .groupBy("service_year", "clinic_id")
        .agg(
            F.sum("pairs").alias("cases"),
            total("loss").alias("loss"),
            F.sum(col("pairs") * col("peer_avg_bill")).alias("expected_loss"),
        )
        .withColumn(
            "cost_index",
            when(col("expected_loss") > 0, safe_divide("loss", "expected_loss")),
        )
    )


def assign_clinic_networks(claims: DataFrame, pricelist_groups: DataFrame) -> DataFrame:
    """Assign clinics to networks using connected components over shared pricing groups and titles.

    ``network_id`` is the lowest clinic id in the component. That root clinic is omitted from the result.
    """
    attributes = union_by_name(
        [
            claims.select("clinic_id", "clinic_title"),
            pricelist_groups.select("clinic_id", "group_id"),
        ]
    )
    valid_attributes = attributes.filter(
        col("clinic_id").isNotNull() & (coalesce("clinic_title", "group_id") != "")
    )
    components = connected_components(
        build_shared_value_edges(
            valid_attributes, "clinic_id", ["clinic_title", "group_id"]
        )
    )
    return components.select(
        col("node").alias("clinic_id"), col("root").alias("network_id")
    )


def network_bills(claims: DataFrame, networks: DataFrame) -> DataFrame:
    """Compute yearly totals per network, with average bills per patient-clinic pair and per distinct patient."""
    group_keys = ["network_id", "service_year"]
    network_sizes = networks.groupBy("network_id").agg(
        (count("*") + 1).alias("clinic_count")
    )
    return (
        join_lookup(
            with_service_year(claims.filter(col("clinic_id").isNotNull())),
            networks,
            ["clinic_id"],
        )
        .withColumn("network_id", coalesce("network_id", "clinic_id"))
        .groupBy(*group_keys, *PATIENT_CLINIC_KEYS)
        .agg(total("loss").alias("loss"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("pairs"),
            count_distinct_with_nulls("patient_id").alias("patient_count"),
            sum_or_zero("loss").alias("loss"),
        )
        .join(network_sizes, "network_id", "left")
        .select(
            *group_keys,
            coalesce("clinic_count", lit(1)).alias("clinic_count"),
            "pairs",
            "patient_count",
            "loss",
            safe_divide("loss", "pairs").alias("avg_bill"),
            safe_divide("loss", "patient_count").alias("network_avg_bill"),
        )
    )


def costliest_clinics(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    places: int = 10,
    min_pairs: int = 5,
) -> DataFrame:
    """Rank the clinics with the highest on-time rolling average bill in every region and price category."""
    on_time_losses = load_loss_rows(spark, source_dir, settings).filter(
        is_on_time(settings.grace_months)
    )
    return rank_clinics(on_time_losses, settings.report_months, places, min_pairs)


def clinic_case_mix_index(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Benchmark each clinic's cost against its peers, adjusting for patient and service mix."""
    return case_mix_index(load_loss_rows(spark, source_dir, settings))


def avg_bill_by_clinic_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group clinics that share a pricing group or title into networks, counting each patient once per network."""
    sources = Sources(spark, source_dir)
    return network_bills(
        sources.claims, assign_clinic_networks(sources.claims, sources.pricelist_groups)
    )
