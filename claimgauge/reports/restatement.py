"""Attribution of changes in the published average bills between runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lag, lit, when

from claimgauge.columns import PATIENT_CLINIC_KEYS, SLICE_DIMENSIONS
from claimgauge.functions.measures import (
    cast_money,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from claimgauge.months import same_day_previous_month
from claimgauge.operators.changes import State, touched_by_changes
from claimgauge.operators.enrichment import prefilter_sources, sliced_claims
from claimgauge.operators.joins import (
    shuffle_hash_if_small,
    join_null_safe,
    union_by_name,
)
from claimgauge.reports.headline import SERIES_KEYS, rolling_by_slice
from claimgauge.session import run_concurrently
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.edits import as_of
from claimgauge.sources.scratch import materialize
from claimgauge.sources.tables import Sources

# Tables updated by each restatement cause, in the order the causes are applied.
EDITED_TABLES = {
    "batches": ("registries",),
    "patients": ("patients",),
    "holdings": ("holdings",),
    "tiers": ("pricelist_groups", "group_clusters"),
}
CAUSES = ("published", *EDITED_TABLES, "ageing")


def build_restatement_states(
    sources: Sources, published_settings: Settings, settings: Settings
) -> list[State]:
    """Build one state per cause, applying the causes cumulatively."""
    states = [(as_of(sources, published_settings.run_date), published_settings)]
    for tables in EDITED_TABLES.values():
        states.append(
            (
                states[-1][0].using(**{name: sources.table(name) for name in tables}),
                published_settings,
            )
        )
    return [*states, (states[-1][0], settings)]


def series_by_step(states: Sequence[State], published_settings: Settings) -> DataFrame:
    """Compute rolling ``pairs`` and ``loss`` per slice value for each state, indexed by ``step``.

    All states share the same claims, and distinct counts are additive over disjoint sets of pairs. Unaffected
    pairs are therefore enriched and counted once, and only affected pairs are recomputed for each state.
    """
    sources, settings = states[-1]
    spark = sources.spark
    changes = run_concurrently(
        spark,
        lambda transition: touched_by_changes(*transition),
        list(pairwise(states)),
    )
    affected_pairs = materialize(
        union_by_name(changes).select(*PATIENT_CLINIC_KEYS).distinct()
    )
    affected_pairs = shuffle_hash_if_small(
        affected_pairs, affected_pairs, sources.claims
    )
    affected_claims = materialize(
        join_null_safe(sources.claims, affected_pairs, PATIENT_CLINIC_KEYS, "left_semi")
    )
    unaffected_claims = join_null_safe(
        sources.claims, affected_pairs, PATIENT_CLINIC_KEYS, "left_anti"
    )
    columns = [
        *PATIENT_CLINIC_KEYS,
        *SLICE_DIMENSIONS,
        "service_month",
        "finalized_month",
        "loss",
    ]

    def compute_step_losses(step: int) -> DataFrame:
        step_sources, step_settings = states[step]
        losses = sliced_claims(
            prefilter_sources(affected_claims, step_sources).using(
                claims=affected_claims
            ),
            step_settings,
        )
        return materialize(losses.select(*columns, lit(step).alias("only_step")))

    unaffected_losses = sliced_claims(
        sources.using(claims=unaffected_claims), settings
    ).select(*columns)
    losses = union_by_name(
        [
            unaffected_losses,
            *run_concurrently(spark, compute_step_losses, range(len(states))),
        ]
    )
    applies_to_step = isnull("only_step") | (col("only_step") == col("step"))
    pairs, loss = (when(applies_to_step, col(name)) for name in ("pairs", "loss"))
    return (
        rolling_by_slice(losses, published_settings, ["only_step"])
        .withColumn("step", explode(lit(list(range(len(states))))))
        .groupBy(*SERIES_KEYS, "step")
        .agg(
            coalesce_zero(F.sum(pairs)).alias("pairs"), sum_or_zero(loss).alias("loss")
        )
    )


def restatement_by_cause(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    published_on: date | None = None,
) -> DataFrame:
    """Attribute the change in each published rolling metric to late batches, lookup table updates and ageing.

    The baseline run defaults to one month before the run date. Causes are applied cumulatively, so their
    changes sum to the total restatement.
    """
    published_settings = replace(
        settings, run_date=published_on or same_day_previous_month(settings.run_date)
    )
    series = series_by_step(
        build_restatement_states(
            Sources(spark, source_dir), published_settings, settings
        ),
        published_settings,
    )
    step_window = Window.partitionBy(*SERIES_KEYS).orderBy("step")
    return series.select(
        *SERIES_KEYS,
        "step",
        lit(list(CAUSES))[col("step")].alias("cause"),
        "pairs",
        "loss",
        safe_divide("loss", "pairs").alias("avg_bill"),
        (col("pairs") - lag("pairs").over(step_window)).alias("pairs_change"),
        cast_money(col("loss") - lag("loss").over(step_window)).alias("loss_change"),
    )
