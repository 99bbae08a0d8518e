"""SCD Type 2 history of patient status and holding size. The fact table holds only current values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, lead, lit, struct, when

from claimgauge.functions.measures import MONEY_TYPE, coalesce_zero, total, sum_or_zero
from claimgauge.operators.joins import union_by_name
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.edits import EDIT_LOGS, dated_edits, state_before
from claimgauge.sources.stored import TableSpec, get_target_folder
from claimgauge.sources.tables import Sources

SLICE_HISTORY = TableSpec(
    "slice_history",
    {
        "entity": "string",
        "entity_id": "bigint",
        "valid_from": "date",
        "valid_until": "date",
        "slice_value": "string",
        "claim_rows": "bigint",
        "loss": MONEY_TYPE,
    },
    partition_by=("entity",),
    rebalance=False,
)
# Each entity's lookup table and tracked column.
ENTITIES = {
    "patient": ("patients", "priority"),
    "holding": ("holdings", "holding_size"),
}


def build_attribute_history(sources: Sources, lookup: str, column: str) -> DataFrame:
    """Return each interval in which an id existed with a constant value, with totals for the claims served in it.

    Edits and claims are first aggregated to one row per id and day, so even a hot key's timeline is bounded by
    the number of days. On that timeline each state is placed at its end date, and a claim is assigned to the
    next state after it. This takes one shuffle by id and avoids a range join.
    """
    (key,) = EDIT_LOGS[lookup][1]
    entity_id = col(key).alias("entity_id")
    day = col("day")
    state = col("state")
    old_state = state_before(col(f"old_{column}").cast("string").alias("value")).alias(
        "state"
    )
    edits_df = (
        dated_edits(sources, lookup)
        .groupBy(entity_id, col("edit_day").alias("day"))
        .agg(old_state)
    )
    current_state = struct(
        lit(True).alias("present"), col(column).cast("string").alias("value")
    ).alias("state")
    daily_claims = sources.claims.dropna(subset=[key, "service_date"]).groupBy(
        entity_id, col("service_date").alias("day")
    )
    daily_claims = daily_claims.agg(
        count("*").alias("claim_rows"), total("loss").alias("loss")
    )
    timeline_df = union_by_name(
        [edits_df, sources.table(lookup).select(entity_id, current_state), daily_claims]
    )

    # Gaps and islands in reverse date order: a new interval starts wherever a state differs from its successor.
    desc_window = Window.partitionBy("entity_id").orderBy(
        day.desc_nulls_first(), state.isNotNull()
    )
    next_state = last(state, ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline_df = timeline_df.withColumn(
        "ends_run", state.isNotNull() & ~state.eqNullSafe(next_state)
    )
    intervals = timeline_df.withColumn(
        "run", count_if("ends_run").over(desc_window)
    ).groupBy("entity_id", "run")
    intervals = intervals.agg(
        F.max(state).alias("state"),
        F.max(when(col("ends_run"), day)).alias("valid_until"),
        coalesce_zero(F.sum("claim_rows")).alias("claim_rows"),
        sum_or_zero("loss").alias("loss"),
    )
    valid_from = lead("valid_until").over(
        Window.partitionBy("entity_id").orderBy("run")
    )
    return intervals.withColumns(
        {"valid_from": valid_from, "slice_value": state["value"]}
    ).filter(state["present"])


def slice_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build and write every version of each patient's status and holding's size, with its claim cost.

    A version is valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive); null means unbounded. An edit
    takes effect on the day it is made.
    """
    sources = Sources(spark, source_dir)
    versions_df = union_by_name(
        build_attribute_history(sources, *spec).withColumn("entity", lit(name))
        for name, spec in ENTITIES.items()
    )
    return (
        SLICE_HISTORY.at(get_target_folder(spark, settings))
        .overwrite(versions_df)
        .read()
    )
