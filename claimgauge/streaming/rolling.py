"""Incrementally update the rolling average bill as claims arrive, restating past months as needed.

Exact distinct counts need the history of every patient-clinic pair. Spark's state store holds it as bitmasks of
the pair's service months, one for on-time claims and one for the rest, plus a deduplication entry per month to
detect new months. Each micro-batch looks up only its own pairs and adds each to the report months that its new
service months cover for the first time. Data from earlier batches is never rescanned.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_get,
    bit_or,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from claimgauge.columns import PATIENT_CLINIC_KEYS
from claimgauge.functions.dates import is_on_time, month_number
from claimgauge.functions.groups import ALL_DATA, ON_TIME, explode_scenarios
from claimgauge.functions.measures import MONEY_TYPE, total
from claimgauge.months import MONTHS_IN_YEAR, MonthRange, month_ordinal
from claimgauge.operators.eligibility import with_finalization
from claimgauge.operators.joins import union_by_name
from claimgauge.operators.periods import with_avg_bill
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.files import HadoopPath
from claimgauge.sources.stored import StoredTable, TableSpec
from claimgauge.sources.tables import Sources
from claimgauge.streaming.relay import Relay, start_relay
from claimgauge.streaming.runner import get_batch_table, cached

# Months are numbered consecutively. Each block's bitmasks cover 52 report months plus an eleven-month lookback.
LOOKBACK_MONTHS = MONTHS_IN_YEAR - 1
BLOCK_MONTHS = 63 - LOOKBACK_MONTHS
MASK_COLUMNS = ("on_time_months", "late_months")
MASK_KEY = ("service_type_id", *PATIENT_CLINIC_KEYS, "block")

PAIR_MONTHS = TableSpec(
    "pair_months",
    {
        "service_type_id": "int",
        **dict.fromkeys(PATIENT_CLINIC_KEYS, "bigint"),
        "month": "int",
        "on_time": "boolean",
        "loss": MONEY_TYPE,
    },
    key=("service_type_id", *PATIENT_CLINIC_KEYS, "month", "on_time"),
)
# Totals cover both open and closed report months, so a later run date needs no recomputation.
TOTALS = TableSpec(
    "rolling_totals",
    {
        "scenario": "string",
        "month": "int",
        "service_type_id": "int",
        "pairs": "bigint",
        "loss": MONEY_TYPE,
    },
    key=("scenario", "month", "service_type_id"),
    in_place=True,
)
SERIES = TableSpec(
    "rolling_avg_bill",
    {
        "scenario": "string",
        "report_month": "date",
        "service_type_id": "int",
        "pairs": "bigint",
        "loss": MONEY_TYPE,
        "avg_bill": "double",
    },
)


def compute_pair_updates(pair_months: DataFrame) -> DataFrame:
    """Compute per-batch state updates from a ``PAIR_MONTHS`` stream in update mode.

    Each batch emits the full bitmasks of its pairs, bitmasks of newly seen months (``is_new``), and its loss rows.
    """
    full_masks = (
        _to_bitmasks(pair_months)
        .groupBy(*MASK_KEY)
        .agg(*(bit_or(name).alias(name) for name in MASK_COLUMNS))
    )
    new_masks = _to_bitmasks(pair_months.select(*PAIR_MONTHS.key).dropDuplicates())
    masks = [
        full_masks.withColumn("is_new", lit(False)),
        new_masks.withColumn("is_new", lit(True)),
    ]
    return union_by_name([*masks, pair_months.drop(*PATIENT_CLINIC_KEYS)])


def compute_totals_delta(updates: DataFrame) -> DataFrame:
    """Compute the increments to ``TOTALS`` from one micro-batch of :func:`compute_pair_updates`."""

    def merge_masks(name: str, is_new: bool) -> Column:
        return bit_or(when(col("is_new") == is_new, col(name)).otherwise(0))

    def build_masks(scenario: str, *columns: str) -> Column:
        current = reduce(Column.bitwiseOR, (merge_masks(c, False) for c in columns))
        previous = reduce(
            Column.bitwiseOR,
            (merge_masks(c, False).bitwiseXOR(merge_masks(c, True)) for c in columns),
        )
        return struct(
            lit(scenario).alias("scenario"),
            current.alias("now"),
            previous.alias("before"),
        )

    scenarios = array(
        build_masks(ALL_DATA, *MASK_COLUMNS), build_masks(ON_TIME, "on_time_months")
    ).alias("methods")
    pairs = (
        updates.dropna(subset="block")
        .groupBy(*MASK_KEY)
        .agg(scenarios)
        .select(*MASK_KEY, inline("methods"))
    )
    delta_mask = (
        _report_month_mask("now")
        .bitwiseXOR(_report_month_mask("before"))
        .alias("gained")
    )
    counts_by_mask = pairs.groupBy(
        "scenario", "service_type_id", "block", delta_mask
    ).agg(count("*").alias("pairs"))
    pair_deltas = (
        counts_by_mask.withColumn(
            "step", explode(sequence(lit(0), lit(BLOCK_MONTHS - 1)))
        )
        .filter(bit_get("gained", col("step") + LOOKBACK_MONTHS) == 1)
        .withColumn("month", col("block") * BLOCK_MONTHS + col("step"))
    )
    loss_deltas = (
        updates.dropna(subset="month")
        .groupBy("service_type_id", "month", "on_time")
        .agg(total("loss").alias("loss"))
        .select("*", inline(explode_scenarios(col("on_time"))))
        .withColumn("month", explode(sequence("month", col("month") + LOOKBACK_MONTHS)))
    )
    return TOTALS.conform(union_by_name([pair_deltas, loss_deltas]))


def start_rolling_series_stream(
    claims: DataFrame,
    sources: Sources,
    folder: HadoopPath,
    settings: Settings = DEFAULTS,
    *,
    every: str | None = None,
) -> Relay:
    """Start a stream that publishes the exact series for both scenarios, per service type, after each micro-batch.

    Restarting with a later run date publishes newly closed months immediately. The grace period cannot change.
    """
    snapshots = get_batch_table(SERIES, folder)
    months = settings.report_months
    config_stamp = f"grace_months={settings.grace_months}"
    if any(
        _get_totals_table(slot, folder).stamp() not in (None, "", config_stamp)
        for slot in (0, 1)
    ):
        raise ValueError(
            f"{folder} holds a series with another grace period; this one needs a target of its own"
        )

    def aggregate_pair_months(batch_df: DataFrame) -> DataFrame:
        dated_claims = with_finalization(
            batch_df.dropna(subset="service_date"), sources.registries
        )
        on_time = is_on_time(settings.grace_months)
        dated_claims = dated_claims.withColumns(
            {"month": month_number("service_month"), "on_time": on_time}
        )
        return dated_claims.groupBy(*PAIR_MONTHS.key).agg(total("loss").alias("loss"))

    def publish_series(batch_id: int) -> None:
        snapshots.part(batch_id).overwrite(
            _build_series(_get_totals_table(batch_id, folder).read(), months),
            stamp=repr(months),
        )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            previous_totals = (
                [_get_totals_table(batch_id - 1, folder).read()] if batch_id else []
            )
            by_key = union_by_name(
                [compute_totals_delta(updates), *previous_totals]
            ).groupBy(*TOTALS.key)
            totals = by_key.agg(
                F.sum("pairs").alias("pairs"), total("loss").alias("loss")
            )
            _get_totals_table(batch_id, folder).overwrite(
                totals.coalesce(1), stamp=config_stamp
            )
        publish_series(batch_id)

    def build_stateful_writer(pair_months: DataFrame) -> DataStreamWriter:
        return (
            compute_pair_updates(pair_months)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )

    last_id = max(map(int, snapshots.finished()), default=None)
    if (
        last_id is not None
        and snapshots.part(last_id).stamp() != repr(months)
        and _get_totals_table(last_id, folder).is_finished()
    ):
        publish_series(last_id)
    return start_relay(
        claims, aggregate_pair_months, PAIR_MONTHS, build_stateful_writer, folder, every
    )


def read_current_series(folder: HadoopPath) -> DataFrame:
    """Read the series published by the last committed micro-batch."""
    snapshots = get_batch_table(SERIES, folder)
    return snapshots.read(sorted(snapshots.finished(), key=int)[-1:]).drop("batch_id")


def _get_totals_table(batch_id: int, folder: HadoopPath) -> StoredTable:
    """Return the totals table for a micro-batch.

    Batches alternate between two tables so that a retry can still read its input. Table size is bounded by
    the number of months and service types.
    """
    return replace(TOTALS, name=f"{TOTALS.name}_{batch_id % 2}").at(folder)


def _to_bitmasks(pair_months: DataFrame) -> DataFrame:
    """Encode each row's month as a single bit in the one or two blocks whose report months cover it."""
    blocks = sequence(
        *(
            floor((col("month") + offset) / BLOCK_MONTHS)
            for offset in (0, LOOKBACK_MONTHS)
        )
    )
    bit = expr(
        f"shiftleft(1L, int(month - block * {BLOCK_MONTHS} + {LOOKBACK_MONTHS}))"
    )
    on_time, late = (
        when(col("on_time") == flag, bit).otherwise(0) for flag in (True, False)
    )
    return (
        pair_months.withColumn("block", explode(blocks))
        .select(*MASK_KEY, on_time, late)
        .toDF(*MASK_KEY, *MASK_COLUMNS)
    )


def _report_month_mask(mask_column: str) -> Column:
    """Convert a service-month bitmask to report months by extending each set bit over the next eleven months."""
    return expr(
        " | ".join(
            f"shiftleft(`{mask_column}`, {offset})" for offset in range(MONTHS_IN_YEAR)
        )
    )


def _build_series(totals: DataFrame, months: MonthRange) -> DataFrame:
    month_offset = col("month") - month_ordinal(months.first)
    closed_totals = totals.filter(month_offset.between(0, len(months) - 1))
    return with_avg_bill(
        closed_totals.withColumn(
            "report_month", add_months(lit(months.first), month_offset)
        )
    )
