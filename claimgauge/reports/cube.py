"""Rolling average bill for every combination of dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, shiftleft

from claimgauge.columns import PATIENT_DIMENSIONS, PLAN_DIMENSIONS, SLICE_DIMENSIONS
from claimgauge.datasets.fact import FACT, load_loss_rows
from claimgauge.functions.groups import own_group, explode_grouping_sets
from claimgauge.functions.measures import MONEY_TYPE, safe_divide, total
from claimgauge.operators.periods import aggregate_by_period, rolling_year_periods
from claimgauge.settings import DEFAULTS, Settings
from claimgauge.sources.stored import TableSpec, get_target_folder

CUBE = TableSpec(
    "avg_bill_cube",
    {
        "report_month": "date",
        "rolled_up": "int",
        **{column: FACT.schema[column] for column in SLICE_DIMENSIONS},
        "pairs": "bigint",
        "loss": MONEY_TYPE,
        "avg_bill": "double",
    },
    partition_by=("report_month",),
)


def build_slice_cube(losses: DataFrame, settings: Settings) -> DataFrame:
    """Compute exact pair counts and loss for all 64 grouping sets of the slice dimensions, including late claims.

    A patient has one age band and one status, so pair counts are additive across those two dimensions. Distinct
    counts are therefore only needed for the 16 grouping sets of the other four; the rest are derived by summing.
    """
    groups = [explode_grouping_sets(PLAN_DIMENSIONS), own_group(*PATIENT_DIMENSIONS)]
    base_totals = aggregate_by_period(
        losses,
        rolling_year_periods(settings.report_months),
        SLICE_DIMENSIONS,
        regroup=groups,
    )
    grouping_id = shiftleft("rolled_up", len(PATIENT_DIMENSIONS)) + col(
        "patient.rolled_up"
    )
    return (
        base_totals.withColumn(
            "patient", explode(explode_grouping_sets(PATIENT_DIMENSIONS))
        )
        .withColumns(
            {"rolled_up": grouping_id}
            | {name: col(f"patient.{name}") for name in PATIENT_DIMENSIONS}
        )
        .groupBy("report_month", "rolled_up", *SLICE_DIMENSIONS)
        .agg(F.sum("pairs").alias("pairs"), total("loss").alias("loss"))
        .withColumn("avg_bill", safe_divide("loss", "pairs"))
    )


def avg_bill_cube(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute and store the rolling average bill for every combination of the six dashboard filters.

    Rolled-up dimensions are null. The ``rolled_up`` bitmask distinguishes them from nulls in the data: its bits are
    32, 16, 8, 4, 2 and 1 in column order, so 63 is the month's grand total. The table is partitioned by report month.
    """
    cube = build_slice_cube(load_loss_rows(spark, source_dir, settings), settings)
    return CUBE.at(get_target_folder(spark, settings)).overwrite(cube).read()
