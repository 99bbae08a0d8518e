"""Root cause analysis of plan variance (``miss``) across all combinations of slices and clinics.

Planned and actual pairs are both counted once per segment. The variance of the average bill from plan then
decomposes exactly into one effect per segment, and a cause's effect is the sum over its segments.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, desc, inline, row_number

from claimgauge.columns import SEGMENT_KEYS
from claimgauge.functions.classify import first_match
from claimgauge.functions.groups import (
    plan_scenario,
    decode_grouping_id,
    explode_grouping_sets,
)
from claimgauge.functions.measures import coalesce_zero, safe_divide
from claimgauge.months import MonthRange
from claimgauge.operators.joins import union_by_name
from claimgauge.operators.periods import Period, aggregate_by_period
from claimgauge.plans.method import inflation_factor, project_plan
from claimgauge.plans.published import build_plan_components
from claimgauge.plans.review import load_planning_losses
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.scratch import materialize

PLAN_KEYS = ["plan_start", "report_month"]
METRIC_COLUMNS = ("planned_pairs", "planned_loss", "actual_pairs", "actual_loss")

# Each condition reduces a cause's score by this fraction, so the simpler of two similar causes ranks higher.
CONDITION_PENALTY = 0.05

# A candidate qualifies only if its share of the variance exceeds its share of the pairs by more than this.
MIN_EXCESS = 0.001

# Stop once the causes explain this share of the variance; additional causes would only fit noise.
TARGET_EXPLAINED_SHARE = 0.9


@dataclass(frozen=True)
class Cause:
    """The segments of one plan that match ``values`` and are not assigned to a higher-ranked cause."""

    plan_start: date
    place: int
    values: Mapping[str, object]
    share_of_miss: float

    def matches(self) -> Column:
        conditions = [
            col(column).eqNullSafe(value) for column, value in self.values.items()
        ]
        return reduce(and_, conditions, col("plan_start") == self.plan_start)

    def describe(self) -> str:
        return ", ".join(
            f"{column}={'null' if value is None else value}"
            for column, value in self.values.items()
        )


def segment_outcomes(on_time_df: DataFrame, settings: Settings) -> DataFrame:
    """Return planned and actual metrics per segment for each plan's last closed month."""
    last_months = {
        start: min(MonthRange.year_starting(start).last, settings.report_months.last)
        for start in settings.plan_starts
    }
    last_month = first_match(
        (col("plan_start") == start, month) for start, month in last_months.items()
    )
    components = build_plan_components(
        on_time_df, settings.plan_starts, ["loss"]
    ).filter(col("report_month") == last_month)
    planned = project_plan(
        components, inflation_factor(settings.inflation), ["loss"]
    ).withColumnRenamed("loss", "planned_loss")
    periods = [
        Period(
            {"plan_start": start, "report_month": month},
            {"actual_": MonthRange.year_ending(month)},
        )
        for start, month in last_months.items()
    ]
    combined = union_by_name(
        [planned, aggregate_by_period(on_time_df, periods, SEGMENT_KEYS)]
    )
    return combined.groupBy(*PLAN_KEYS, *SEGMENT_KEYS).agg(
        *[
            coalesce_zero(F.sum(name)).cast("double").alias(name)
            for name in METRIC_COLUMNS
        ]
    )


def with_effects(segments: DataFrame) -> DataFrame:
    """Add the plan variance (``miss``) and each segment's contribution (``effect``) and share of pairs (``size``).

    An effect is the segment's actual minus planned contribution, each measured relative to the overall planned
    average bill. It therefore captures both the rate effect and the mix effect.
    """
    totals = segments.groupBy(*PLAN_KEYS).agg(
        *[F.sum(name).alias(f"all_{name}") for name in METRIC_COLUMNS]
    )
    planned_avg_bill = safe_divide("all_planned_loss", "all_planned_pairs")

    def compute_contribution(prefix: str) -> Column:
        return safe_divide(
            col(f"{prefix}_loss") - planned_avg_bill * col(f"{prefix}_pairs"),
            f"all_{prefix}_pairs",
        )

    effects = segments.join(totals, PLAN_KEYS).select(
        *segments.columns,
        (safe_divide("all_actual_loss", "all_actual_pairs") - planned_avg_bill).alias(
            "miss"
        ),
        (compute_contribution("actual") - compute_contribution("planned")).alias(
            "effect"
        ),
        (
            (
                safe_divide("actual_pairs", "all_actual_pairs")
                + safe_divide("planned_pairs", "all_planned_pairs")
            )
            / 2
        ).alias("size"),
    )
    return effects.filter(col("miss").isNotNull())


def _place(causes: Sequence[Cause]) -> Column:
    return first_match((cause.matches(), cause.place) for cause in causes).cast("int")


def _select_top_causes(segments: DataFrame, rank: int) -> list[Cause]:
    """Return each plan's top candidate, scored by variance share minus pair share with a penalty per condition."""
    num_conditions = len(SEGMENT_KEYS) - bit_count("rolled_up")
    excess_share = col("share") - col("size")
    candidates = (
        segments.select(
            "plan_start",
            safe_divide("effect", "miss").alias("share"),
            "size",
            inline(explode_grouping_sets(SEGMENT_KEYS)),
        )
        .groupBy("plan_start", "rolled_up", *SEGMENT_KEYS)
        .agg(F.sum("share").alias("share"), F.sum("size").alias("size"))
        .filter((num_conditions > 0) & (excess_share > MIN_EXCESS))
        .withColumn(
            "score",
            F.round(excess_share * (1 - CONDITION_PENALTY) ** num_conditions, 9),
        )
    )
    score_window = Window.partitionBy("plan_start").orderBy(
        desc("score"), "rolled_up", *SEGMENT_KEYS
    )
    top_candidates = candidates.withColumn(
        "standing", row_number().over(score_window)
    ).filter(col("standing") == 1)
    return [
        Cause(
            row.plan_start,
            rank,
            {
                name: row[name]
                for name in decode_grouping_id(SEGMENT_KEYS, row.rolled_up)
            },
            row.share,
        )
        for row in top_candidates.collect()
    ]


def find_causes(segments: DataFrame, max_causes: int) -> list[Cause]:
    """Greedily select up to ``max_causes`` per plan from unassigned segments, until the target share is explained."""
    causes: list[Cause] = []
    unassigned_segments = segments
    for rank in range(1, max_causes + 1):
        new_causes = _select_top_causes(unassigned_segments, rank)
        causes += new_causes
        unexplained_starts = [
            new_cause.plan_start
            for new_cause in new_causes
            if sum(
                cause.share_of_miss
                for cause in causes
                if cause.plan_start == new_cause.plan_start
            )
            < TARGET_EXPLAINED_SHARE
        ]
        if not unexplained_starts:
            break
        unassigned_segments = segments.filter(
            col("plan_start").isin(unexplained_starts) & _place(causes).isNull()
        )
    return causes


def summarize_causes(segments: DataFrame, causes: Sequence[Cause]) -> DataFrame:
    """Aggregate metrics by cause, with a residual row for each plan's unassigned segments."""
    labels = {
        "scenario": plan_scenario(col("plan_start")),
        "place": _place(causes),
        "cause": first_match(
            (cause.matches(), cause.describe()) for cause in causes
        ).otherwise("everything else"),
    }
    return (
        segments.withColumns(labels)
        .groupBy("scenario", "report_month", "place", "cause")
        .agg(
            count("*").alias("segments"),
            F.sum("planned_pairs").alias("planned_pairs"),
            F.sum("actual_pairs").cast("bigint").alias("actual_pairs"),
            safe_divide(F.sum("planned_loss"), F.sum("planned_pairs")).alias(
                "planned_avg_bill"
            ),
            safe_divide(F.sum("actual_loss"), F.sum("actual_pairs")).alias(
                "actual_avg_bill"
            ),
            F.sum("effect").alias("effect"),
            F.max("miss").alias("total_miss"),
        )
        .withColumn("share_of_miss", safe_divide("effect", "total_miss"))
    )


def plan_miss_root_causes(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    max_causes: int = 5,
) -> DataFrame:
    """Identify the combinations of slice values and clinics that best explain the variance from each plan.

    Causes do not overlap. Together with a residual row, whose ``place`` is null, their effects sum
    to ``total_miss``: the actual minus the planned average bill in the plan's last closed month.
    """
    on_time_df = load_planning_losses(
        spark, source_dir, settings, settings.plan_starts, outcomes=True
    )
    segments = materialize(segment_outcomes(on_time_df, settings))
    effects = materialize(with_effects(segments))
    return summarize_causes(effects, find_causes(effects, max_causes))
