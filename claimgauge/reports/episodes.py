"""Episodes of care: the total cost of a course of treatment across clinics and months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from claimgauge.functions.bitsets import bitmap_block, bitmap_mask_agg
from claimgauge.functions.measures import sum_or_zero
from claimgauge.operators.joins import join_lookup
from claimgauge.sources.tables import Sources

EPISODE_KEYS = ("patient_id", "start_date")


def with_episode(claims: DataFrame, gap_days: int) -> DataFrame:
    """Add the episode ``start_date`` to each claim, dropping claims with a null patient or service date.

    A new episode starts when a patient's consecutive service dates are more than ``gap_days`` apart. Only distinct
    dates are collected, so the array size is bounded by the date range regardless of the patient's claim count.
    """
    if gap_days < 0:
        raise ValueError(f"gap_days must not be negative, not {gap_days}")

    def is_episode_start(day: Column, index: Column) -> Column:
        return (index == 0) | (datediff(day, get("days", index - 1)) > gap_days)

    valid_claims = claims.dropna(subset=["patient_id", "service_date"])
    service_dates = valid_claims.groupBy("patient_id").agg(
        sort_array(collect_set("service_date")).alias("days")
    )
    episode_starts = service_dates.select(
        "patient_id", F.filter("days", is_episode_start).alias("starts")
    )
    start_date = array_max(F.filter("starts", lambda day: day <= col("service_date")))
    return (
        join_lookup(valid_claims, episode_starts, ["patient_id"], "inner")
        .withColumn("start_date", start_date)
        .drop("starts")
    )


def summarize_episodes(claims: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_episode` to one row per episode.

    A record may be billed at several visits, so each claim is exploded into a visit row and a record row. Both
    row types share the same three aggregations, each of which uses partial aggregation before the shuffle.
    """
    is_visit = col("is_visit")
    exploded = claims.withColumn("is_visit", explode(lit([True, False]))).withColumns(
        {
            name: when(is_visit, col(name))
            for name in ("clinic_id", "service_date", "loss")
        }
        | {"record_id": when(~is_visit, col("record_id"))}
    )
    total_loss = sum_or_zero("loss").alias("loss")
    visit_groups = exploded.groupBy(
        *EPISODE_KEYS,
        "is_visit",
        "clinic_id",
        "service_date",
        bitmap_block("record_id"),
    )
    clinic_totals = (
        visit_groups.agg(bitmap_mask_agg("record_id"), total_loss)
        .groupBy(*EPISODE_KEYS, "is_visit", "clinic_id")
        .agg(
            F.max("service_date").alias("end_date"),
            F.sum(bit_count("mask")).alias("services"),
            count("service_date").alias("visits"),
            total_loss,
        )
    )
    clinic_sort_key = when(
        is_visit, struct(-col("loss"), isnull("clinic_id"), "clinic_id")
    )
    return clinic_totals.groupBy(*EPISODE_KEYS).agg(
        F.max("end_date").alias("end_date"),
        F.sum("services").alias("services"),
        count_if(is_visit).alias("clinic_count"),
        F.sum("visits").alias("visits"),
        total_loss,
        F.min(clinic_sort_key)["clinic_id"].alias("main_clinic_id"),
    )


def care_episodes(
    spark: SparkSession, source_dir: str, *, gap_days: int = 30
) -> DataFrame:
    """Group each patient's claims into episodes of care, with their cost, visits and main clinic.

    Includes all claims with a patient and a service date, regardless of eligibility. Null clinic IDs count as one
    clinic. The main clinic has the highest cost; ties are broken by the lowest ID, with nulls last.
    """
    return summarize_episodes(with_episode(Sources(spark, source_dir).claims, gap_days))
