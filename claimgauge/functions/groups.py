"""Expressions that return the report groups a row belongs to as an array of structs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, format_string, lit, month, struct, when, year

# The two scenarios: including and excluding late-arriving claims.
ALL_DATA = "all_data"
ON_TIME = "on_time"

# The grand-total slice and its only value.
TOTAL = "total"
ALL = "all"

SLICE_KEYS = ("slice_name", "slice_value")


def plan_scenario(start: Column | date) -> Column:
    """Return the scenario label of the plan that starts in the given month, such as ``plan_2022_01``."""
    return format_string("plan_%04d_%02d", year(lit(start)), month(lit(start)))


def explode_scenarios(on_time: Column) -> Column:
    """Return an array with a ``scenario`` struct for each scenario that includes the row."""
    all_data_struct, on_time_struct = (
        struct(lit(name).alias("scenario")) for name in (ALL_DATA, ON_TIME)
    )
    return when(on_time, array(all_data_struct, on_time_struct)).otherwise(
        array(all_data_struct)
    )


def explode_slices(columns: Sequence[str]) -> Column:
    """Return an array of (``slice_name``, ``slice_value``) structs, one per column plus one for the total."""
    value_exprs = {name: f"CAST(`{name}` AS string)" for name in columns} | {
        TOTAL: f"'{ALL}'"
    }
    return _build_struct_array(
        [f"'{name}' AS slice_name", f"{expr} AS slice_value"]
        for name, expr in value_exprs.items()
    )


def explode_grouping_sets(columns: Sequence[str]) -> Column:
    """Return an array with one struct per subset of the columns, as in CUBE, with excluded columns set to null.

    ``rolled_up`` is the grouping id: a bit is set for each excluded column, with the first column most significant.
    """
    return _build_struct_array(
        [f"{grouping_id} AS rolled_up"]
        + [
            f"IF({excluded}, NULL, `{name}`) AS `{name}`"
            for name, excluded in zip(columns, flags, strict=True)
        ]
        for grouping_id, flags in enumerate(product((False, True), repeat=len(columns)))
    )


def decode_grouping_id(columns: Sequence[str], grouping_id: int) -> list[str]:
    """Return the grouping columns for a ``rolled_up`` value from :func:`explode_grouping_sets`."""
    return [
        name
        for position, name in enumerate(columns, 1)
        if not grouping_id >> (len(columns) - position) & 1
    ]


def own_group(*columns: str) -> Column:
    """Return a single-element array holding a struct of the given columns."""
    return array(struct(*columns))


def _build_struct_array(field_lists: Iterable[Sequence[str]]) -> Column:
    structs = [f"struct({', '.join(fields)})" for fields in field_lists]
    return F.expr(f"array({', '.join(structs)})")
