"""Expressions that map raw attributes to slice values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, floor, lit, when

from claimgauge.rules import Rules

DAYS_IN_YEAR = 365


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. It defaults to null unless ``.otherwise(...)`` is chained."""
    return reduce(lambda acc, case: acc.when(*case), cases, when(lit(False), None))


def address_code(address_column: str, rules: Rules) -> Column:
    """Map an already lowercased address to the first region group with a substring match, or else the last group."""

    def contains_any(fragments: Iterable[str]) -> Column:
        patterns = [
            "'%{}%'".format(fragment.replace("'", "\\'")) for fragment in fragments
        ]
        return expr(f"`{address_column}` LIKE ANY ({', '.join(patterns)})")

    *groups, default_group = rules.region_groups
    cases = [
        (contains_any(group.address_fragments), group.code)
        for group in groups
        if group.address_fragments
    ]
    return first_match(cases).otherwise(default_group.code)


def region_code(group_title: Column, rules: Rules) -> Column:
    """Map a region group title to its code, or null if there is no exact match."""
    return first_match(
        (group_title == group.title, group.code) for group in rules.region_groups
    )


def price_tier(cluster_title: Column, rules: Rules) -> Column:
    """Map a cluster title to its price category, or null if there is no exact match."""
    return first_match(
        (cluster_title.isin(*tier.cluster_titles), tier.name)
        for tier in rules.price_tiers
    )


def age_years(birth_date: Column | str, as_of: Column | date) -> Column:
    """Return the age in 365-day years, rounded down; negative before birth."""
    return floor(datediff(lit(as_of), birth_date) / DAYS_IN_YEAR).cast("int")


def age_band(age: Column, rules: Rules) -> Column:
    """Return the age band index (the number of lower bounds reached), or null if the age is null."""
    return reduce(
        add, [(age >= lower_bound).cast("int") for lower_bound in rules.age_band_starts]
    )
