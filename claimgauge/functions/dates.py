"""Date expressions. None of them depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    greatest,
    lit,
    month,
    trunc,
    year,
)

from claimgauge.functions.measures import as_column
from claimgauge.months import MONTHS_IN_YEAR


def trunc_to_month(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def month_number(date_column: Column | str) -> Column:
    """Column equivalent of :func:`claimgauge.months.month_ordinal`."""
    return year(date_column) * MONTHS_IN_YEAR + month(date_column) - 1


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return month_number(end) - month_number(start)


def finalized_at() -> Column:
    """Return a billing batch's finalization time: the latest of its three timestamps, or null if all are null."""
    return greatest(
        col("received_date").cast("timestamp_ntz"), "created_at", "finished_at"
    )


def is_on_time(
    grace_months: int, finalized_month: Column | str = "finalized_month"
) -> Column:
    """Return whether a batch was finalized within the grace period after ``service_month``; never null."""
    in_grace_period = as_column(finalized_month) <= add_months(
        "service_month", grace_months
    )
    return coalesce(in_grace_period, lit(False))
