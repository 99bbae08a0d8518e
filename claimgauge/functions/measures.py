"""Monetary amounts, pair counts and their ratios. Amounts remain exact decimals until they are divided."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, struct, try_divide

from claimgauge.columns import PATIENT_CLINIC_KEYS

MONEY_TYPE = "decimal(28,2)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def cast_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all published sums."""
    return as_column(amount).cast(MONEY_TYPE)


def cast_money_or_zero(amount: Column | str) -> Column:
    return cast_money(coalesce_zero(amount))


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or null if there are no non-null values."""
    return cast_money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return cast_money_or_zero(F.sum(amount))


def count_distinct_with_nulls(*columns: str) -> Column:
    """Count distinct combinations. Unlike a plain ``count_distinct``, null counts as a value."""
    return count_distinct(struct(*columns))


def count_distinct_pairs() -> Column:
    return count_distinct_with_nulls(*PATIENT_CLINIC_KEYS)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if either operand is null or the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
