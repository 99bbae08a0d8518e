"""Exact distinct counts and sums over overlapping sets of months, such as rolling years.

Distinct pair counts are not additive across months, and exploding every row into its twelve report
months would shuffle twelve times the data. Instead, each pair is reduced to one row with a bitmask of
the periods it belongs to. Pairs are then counted by bitmask, and only the few distinct bitmasks are
expanded into periods. Amounts are summed in the same pass, using separate rows.

Every step is a hash aggregation with a map-side combine. There is one large shuffle, or two with
``regroup``. Both are keyed by the pair, so the work is distributed across the whole cluster even when
the data is skewed towards one clinic or slice.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    when,
)

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.functions.dates import month_number
from claimgauge.functions.measures import (
    cast_money_or_zero,
    coalesce_zero,
    safe_divide,
    total,
)
from claimgauge.months import MonthRange, month_ordinal
from claimgauge.operators.spread import spread

# Periods are split into blocks so that each block's bitmask fits in a positive bigint.
BLOCK_SIZE = 63
# Fan-out assumed when sizing tasks: one group per row for each subset of four slices.
GROUPS_PER_ROW = 16


@dataclass(frozen=True)
class Period:
    """A reporting period, which produces one result row per group.

    Attributes:
        labels: The date or integer columns that identify the period.
        spans: The sets of service months to aggregate, keyed by output column prefix.
    """

    labels: Mapping[str, date | int]
    spans: Mapping[str, Collection[date]]


def rolling_year_periods(report_months: MonthRange) -> list[Period]:
    """Build a rolling twelve-month period ending in each ``report_month``."""
    return [
        Period({"report_month": month}, {"": MonthRange.year_ending(month)})
        for month in report_months
    ]


def aggregate_by_period(
    df: DataFrame,
    periods: Sequence[Period],
    group_cols: Sequence[str] = (),
    *,
    measures: Sequence[str] = ("loss",),
    pair: Sequence[str] = PATIENT_CLINIC_KEYS,
    regroup: Sequence[Column] = (),
    only: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count distinct pairs and sum measures for every group and period in a single pass over ``df``.

    Args:
        df: Input rows with ``service_month`` and the columns named below.
        periods: The periods, all with the same label names and span prefixes.
        group_cols: The grouping columns; null is treated as a regular value.
        measures: The amount columns to sum.
        pair: The columns whose distinct combinations are counted; null is treated as a regular value.
        regroup: Arrays of structs derived from ``group_cols``, for aggregating at several grains.
            A row is counted in each combination of their elements, whose fields replace ``group_cols``.
        only: Optional filters, keyed by span prefix, that restrict the rows included in that span.

    Returns:
        One row per group and period in which any span has rows: the group, the period's labels, and per
        span ``<prefix>pairs`` and ``<prefix><measure>``. A sum is null if it has no non-null inputs.
    """
    mask_cols = {prefix: f"_{prefix}mask" for prefix in periods[0].spans}
    only = only or {}
    entry_keys = [
        "_block",
        "_month",
        *[f"_{prefix}counts" for prefix in only],
        *[f"_{column}" for column in pair],
    ]
    sum_aggs = [F.sum(measure).alias(measure) for measure in measures]
    entry_aggs = [*[bit_or(mask).alias(mask) for mask in mask_cols.values()], *sum_aggs]

    entries = (
        _build_bitmask_entries(df, periods, group_cols, measures, pair, only)
        .groupBy(*group_cols, *entry_keys)
        .agg(*entry_aggs)
    )
    if regroup:
        # Co-locate each pair's entries in one partition so the exploded rows aggregate without another shuffle.
        entries, group_cols = _explode_groups(
            spread(entries, entry_keys, GROUPS_PER_ROW), group_cols, regroup
        )
        entries = entries.groupBy(*group_cols, *entry_keys).agg(*entry_aggs)

    pair_count = count_if(col("_month").isNull()).alias("pairs")
    mask_totals = entries.groupBy(*group_cols, "_block", *mask_cols.values()).agg(
        pair_count, *sum_aggs
    )
    return _expand_masks_to_periods(
        mask_totals, periods, group_cols, measures, mask_cols
    )


def with_avg_bill(totals: DataFrame) -> DataFrame:
    """Fill null ``loss`` with 0 and add ``avg_bill``, the loss per pair."""
    return totals.withColumn("loss", cast_money_or_zero("loss")).withColumn(
        "avg_bill", safe_divide("loss", "pairs")
    )


def _build_bitmask_entries(
    df: DataFrame,
    periods: Sequence[Period],
    group_cols: Sequence[str],
    measures: Sequence[str],
    pair: Sequence[str],
    only: Mapping[str, Column],
) -> DataFrame:
    """Explode each row into a pair entry and a monthly measures entry, both tagged with its period bitmasks."""
    span_months = [
        month for period in periods for span in period.spans.values() for month in span
    ]
    months = MonthRange(min(span_months), max(span_months))
    masks_by_month = expr(
        _to_sql_literal([_period_masks_for_month(month, periods) for month in months])
    )
    month_index = month_number("service_month") - month_ordinal(months.first)
    in_any_period = (
        expr(" | ".join(f"_{prefix}mask" for prefix in periods[0].spans)) != 0
    )
    is_pair = col("_is_pair")
    conditions = {f"_{prefix}counts": condition for prefix, condition in only.items()}
    return (
        df.filter(months.cover("service_month"))
        .withColumns(conditions)
        .select(
            *dict.fromkeys([*group_cols, *pair, *measures, *conditions]),
            month_index.alias("_month"),
        )
        .select("*", inline(get(masks_by_month, "_month")))
        .withColumns(
            {
                f"_{prefix}mask": expr(f"IF(_{prefix}counts, _{prefix}mask, 0)")
                for prefix in only
            }
        )
        .filter(in_any_period)
        .withColumn("_is_pair", explode(lit([True, False] if measures else [True])))
        .withColumns(
            {f"_{column}": when(is_pair, col(column)) for column in pair}
            | {
                column: when(~is_pair, col(column))
                for column in ("_month", *measures, *conditions)
            }
        )
    )


def _period_masks_for_month(
    month: date, periods: Sequence[Period]
) -> list[dict[str, int]]:
    """Return, for each block and span, a bitmask of the periods that include the service month."""
    return [
        {"_block": block_index}
        | {
            f"_{prefix}mask": sum(
                1 << bit
                for bit, period in enumerate(block)
                if month in period.spans[prefix]
            )
            for prefix in periods[0].spans
        }
        for block_index, block in enumerate(batched(periods, BLOCK_SIZE))
    ]


def _explode_groups(
    entries: DataFrame, group_cols: Sequence[str], regroup: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Explode each entry into one row per group it belongs to; return the rows and the new grouping columns."""
    passthrough_cols = [
        column for column in entries.columns if column not in group_cols
    ]
    for index, groups in enumerate(regroup):
        entries = entries.withColumn(f"_group{index}", explode(groups))
    exploded = entries.select(
        *passthrough_cols, *[f"_group{index}.*" for index in range(len(regroup))]
    )
    return exploded, exploded.columns[len(passthrough_cols) :]


def _expand_masks_to_periods(
    mask_totals: DataFrame,
    periods: Sequence[Period],
    group_cols: Sequence[str],
    measures: Sequence[str],
    mask_cols: Mapping[str, str],
) -> DataFrame:
    """Sum each bitmask's pair count and measures into the periods whose bits are set."""
    blocks = [
        [{**period.labels, "_bit": bit} for bit, period in enumerate(block)]
        for block in batched(periods, BLOCK_SIZE)
    ]
    span_filters = {
        prefix: bit_get(col(mask).cast("bigint"), "_bit") == 1
        for prefix, mask in mask_cols.items()
    }
    aggs = []
    for prefix, in_span in span_filters.items():
        aggs.append(
            coalesce_zero(F.sum(when(in_span, col("pairs")))).alias(f"{prefix}pairs")
        )
        aggs.extend(
            total(when(in_span, col(name))).alias(f"{prefix}{name}")
            for name in measures
        )
    return (
        mask_totals.select("*", inline(get(expr(_to_sql_literal(blocks)), "_block")))
        .filter(reduce(or_, span_filters.values()))
        .groupBy(*group_cols, *periods[0].labels)
        .agg(*aggs)
    )


def _to_sql_literal(value: list | dict | date | int) -> str:
    """Render a nested constant as a SQL literal, so it takes one JVM call instead of one per element."""
    if isinstance(value, list):
        return f"array({', '.join(map(_to_sql_literal, value))})"
    if isinstance(value, dict):
        return f"struct({', '.join(f'{_to_sql_literal(item)} AS {name}' for name, item in value.items())})"
    return f"DATE '{value}'" if isinstance(value, date) else str(value)
