"""Multiplicative model with one factor per value of a few categorical columns.

Uses the actuarial method of marginal totals, which is equivalent to Poisson regression: the fitted loss for
each value equals its actual loss. Each iteration is a single aggregation over the cells that returns one total per
value, so columns can have any cardinality. Collinear columns are tolerated.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, from_json, get, lit

from claimgauge.operators.joins import join_null_safe
from claimgauge.sources.scratch import materialize

ANDERSON_HISTORY_SIZE = 30
# Maximum change in a log factor per iteration.
MAX_STEP_SIZE = 3.0


@dataclass(frozen=True)
class Factor:
    column: str
    value: str | None
    factor: float = 1.0


@dataclass(frozen=True)
class FactorFit:
    """A fitted bill model (``base`` times one factor per column) and its error against the marginal totals."""

    base: float
    factors: Sequence[Factor]
    iterations: int
    largest_error: float
    converged: bool

    def with_bill(
        self, df: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col`` as the base times each row's factors for ``columns``. Unseen values get a factor of 1."""
        product = _factor_product(columns, [factor.factor for factor in self.factors])
        indexed = _with_value_indices(df, columns, self.factors)
        return indexed.select(*df.columns, (self.base * product).alias(output_col))


def fit_factors(
    cells: DataFrame,
    columns: Sequence[str],
    *,
    tolerance: float = 1e-9,
    max_iterations: int = 300,
) -> FactorFit:
    """Fit ``loss / pairs`` as a product of factors for ``columns``.

    ``cells`` should be materialized and have positive ``loss`` and ``pairs``. Each column's factors are
    normalized to a pair-weighted geometric mean of 1.
    """
    marginals = _collect_marginal_totals(cells, columns)
    if not marginals:
        return FactorFit(0.0, [], 0, 0.0, True)
    levels = [Factor(row.column, row.value) for row in marginals]
    pairs, loss = (
        np.array([row[metric] for row in marginals], dtype=float)
        for metric in ("pairs", "loss")
    )
    index_cols = [_place(column) for column in columns]
    indexed = materialize(
        _with_value_indices(cells, columns, levels).select("pairs", *index_cols)
    )
    mean_bill = loss.sum() / pairs.sum()

    def compute_fitted_totals(effects: np.ndarray) -> np.ndarray:
        fitted = indexed.withColumn(
            "fitted", col("pairs") * _factor_product(columns, np.exp(effects).tolist())
        )
        sums = (
            fitted.select("fitted", explode(array(*index_cols)).alias("place"))
            .groupBy("place")
            .sum("fitted")
        )
        return mean_bill * np.array([total for _, total in sorted(sums.collect())])

    initial_effects = np.log(loss / pairs / mean_bill)
    effects, iterations, error = _run_iterative_scaling(
        compute_fitted_totals,
        loss,
        initial_effects,
        len(columns),
        tolerance,
        max_iterations,
    )

    log_base = math.log(mean_bill)
    for column in columns:
        column_mask = np.array([level.column == column for level in levels])
        mean_effect = np.average(effects[column_mask], weights=pairs[column_mask])
        effects[column_mask] -= mean_effect
        log_base += mean_effect
    factors = [
        replace(level, factor=math.exp(effect))
        for level, effect in zip(levels, effects, strict=True)
    ]
    return FactorFit(math.exp(log_base), factors, iterations, error, error <= tolerance)


def _run_iterative_scaling(
    compute_fitted_totals: Callable[[np.ndarray], np.ndarray],
    loss: np.ndarray,
    trial_effects: np.ndarray,
    num_columns: int,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, int, float]:
    """Run Anderson-accelerated iterative scaling. Return the log factors, iteration count and maximum relative error.

    An unaccelerated step splits each value's correction across ``num_columns`` columns and always reduces the
    deviance. An accelerated step extrapolates from recent steps and is rejected if the deviance increases.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=ANDERSON_HISTORY_SIZE)
    effects = trial_effects
    deviance = math.inf
    error = math.inf
    iteration = 0
    while error > tolerance and iteration < max_iterations:
        iteration += 1
        fitted = compute_fitted_totals(trial_effects)
        trial_deviance = (
            fitted.sum() / num_columns - loss @ trial_effects
        ) / loss.sum()
        if len(history) > 1 and trial_deviance > deviance + 1e-13:
            history = deque([history[-1]], ANDERSON_HISTORY_SIZE)
        else:
            effects = trial_effects
            deviance = trial_deviance
            error = float(np.abs(fitted / loss - 1).max())
            history.append((effects, np.log(loss / fitted) / num_columns))
        base_step = history[-1][1]
        effect_diffs, step_diffs = np.diff(history, axis=0).transpose(1, 2, 0)
        weights = np.sqrt(loss)
        step = (
            base_step
            - (effect_diffs + step_diffs)
            @ np.linalg.lstsq(
                step_diffs * weights[:, None], base_step * weights, rcond=1e-13
            )[0]
        )
        trial_effects = effects + step / max(1.0, np.abs(step).max() / MAX_STEP_SIZE)
    return effects, iteration, error


def _collect_marginal_totals(cells: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect the total pairs and loss for each value of each column."""
    string_cells = cells.withColumns(
        {column: col(column).cast("string") for column in columns}
    )
    return (
        string_cells.unpivot(["pairs", "loss"], list(columns), "column", "value")
        .groupBy("column", "value")
        .agg(F.sum("pairs").alias("pairs"), F.sum("loss").alias("loss"))
        .orderBy("column", "value")
        .collect()
    )


def _place(column: str) -> str:
    return f"_{column}_place"


def _with_value_indices(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Factor]
) -> DataFrame:
    """For each of ``columns``, add a column with the index of the row's value in ``levels``."""
    for column in columns:
        index_by_value = {
            level.value: i for i, level in enumerate(levels) if level.column == column
        }
        lookup = pa.table(
            {
                "_value": pa.array(index_by_value, pa.string()),
                _place(column): pa.array(index_by_value.values(), pa.int32()),
            }
        )
        keyed = df.withColumn("_value", col(column).cast("string"))
        df = join_null_safe(
            keyed, df.sparkSession.createDataFrame(lookup), ["_value"], "left"
        ).drop("_value")
    return df


def _factor_product(columns: Sequence[str], factors: list[float]) -> Column:
    factor_array = from_json(lit(json.dumps(factors)), "array<double>")
    return reduce(
        mul,
        [
            coalesce(get(factor_array, col(_place(column))), lit(1.0))
            for column in columns
        ],
    )
