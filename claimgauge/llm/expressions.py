"""Column expressions and naming helpers shared by the corpus operators. All expressions run in the JVM."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Coalesce null text to an empty string and substitute replacement characters for invalid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null text."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def build_struct(**fields: Column) -> Column:
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running totals (or maxima) of an integer array, with an initial value of 0.

    Appending to an array copies it, so the values are scanned in blocks to avoid quadratic time on
    long arrays.
    """
    zero = lit(0)

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, item: concat(acc, array(combine(element_at(acc, -1), item))),
        )

    def split_into_blocks(items: Column) -> Column:
        block_size = cbrt(size(items)).cast("int") + 16
        block_starts = sequence(lit(1), greatest(size(items), lit(1)), block_size)
        return transform(block_starts, lambda start: F.slice(items, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(
                block, zero, lambda left, right: combine(left, right)
            ),
        )
        return let(
            scan(totals, zero),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, size(block)),
            ),
        )

    return flatten(let(let(values, split_into_blocks), scan_blocks))


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array that is sent to Spark in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def range_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the boundaries at or below ``key`` using binary search. ``boundaries`` must be sorted ascending."""
    bounds = long_array(boundaries)
    steps = long_array(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= key, index + step).otherwise(index)

    return aggregate(steps, lit(0), advance)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
