"""Merge adjacent, overlapping, nested or duplicate insurance cover periods into continuous, disjoint spells."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    date_sub,
    datediff,
    get,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from claimgauge.months import MONTHS_IN_YEAR
from claimgauge.operators.joins import join_lookup


def merge_cover_periods(
    periods: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge periods into continuous spells per patient and group, from ``first_day`` through ``last_day``.

    A null end date means open-ended cover. Periods with a null patient or start, or an end before the start, are
    dropped. Only the longest period per start date is kept, so a window partition has at most one row per day.
    """
    keys = ["patient_id", *group_cols]
    filled_periods = periods.withColumn("end_date", coalesce("end_date", lit(date.max)))
    valid_periods = filled_periods.filter(
        isnotnull("patient_id") & (col("start_date") <= col("end_date"))
    )
    longest_periods = valid_periods.groupBy(*keys, "start_date").agg(
        F.max("end_date").alias("end_date")
    )
    window = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_periods = longest_periods.withColumn(
        "after_gap", datediff("start_date", prev_max_end) > 1
    )
    spells = flagged_periods.withColumn(
        "spell", count_if("after_gap").over(window)
    ).groupBy(*keys, "spell")
    return spells.agg(
        F.min("start_date").alias("first_day"), F.max("end_date").alias("last_day")
    ).drop("spell")


def split_tenure_phases(spells: DataFrame) -> DataFrame:
    """Split each spell at its first anniversary and label each phase with its ``tenure``.

    A patient is ``new`` in the first year of their first spell, ``returning`` in the first year of a later one, and
    ``renewed`` from the anniversary on.
    """
    anniversary = add_months("first_day", MONTHS_IN_YEAR)
    is_first_spell = col("first_day") == F.min("first_day").over(
        Window.partitionBy("patient_id")
    )
    labelled_spells = spells.withColumn(
        "tenure", when(is_first_spell, "new").otherwise("returning")
    )
    first_year = struct(
        "tenure",
        "first_day",
        least("last_day", date_sub(anniversary, 1)).alias("last_day"),
    )
    later_years = struct(
        lit("renewed").alias("tenure"), anniversary.alias("first_day"), "last_day"
    )
    phases = labelled_spells.select(
        "patient_id", inline(array(first_year, later_years))
    )
    return phases.filter(col("first_day") <= col("last_day"))


def with_tenure(claims: DataFrame, phases: DataFrame) -> DataFrame:
    """Add ``tenure`` as of the service date, or ``uncovered``. At most one phase per patient and day is collected."""
    phase_list = collect_list(struct("tenure", "first_day", "last_day")).alias("phases")
    patient_phases = phases.groupBy("patient_id").agg(phase_list)
    matches = F.filter(
        "phases",
        lambda phase: col("service_date").between(
            phase["first_day"], phase["last_day"]
        ),
    )
    tenure = coalesce(get(matches, 0)["tenure"], lit("uncovered"))
    return (
        join_lookup(claims, patient_phases, ["patient_id"])
        .withColumn("tenure", tenure)
        .drop("phases")
    )
