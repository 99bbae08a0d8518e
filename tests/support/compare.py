"""Helpers for comparing job output with reference SQL results or expected rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimgauge.crosscheck import prepend_dependency_ctes

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``source_dir``."""
    conn = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def fetch_sql_rows(sql: str, source_dir: str) -> list[tuple]:
    with connect(source_dir) as conn:
        return conn.sql(prepend_dependency_ctes(sql)).fetchall()


def fetch_sql_dataframe(sql: str, source_dir: str) -> pd.DataFrame:
    with connect(source_dir) as conn:
        return conn.sql(prepend_dependency_ctes(sql)).df()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, including duplicates, in any order."""
    actual = df.toArrow()
    expected_rows = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected
    ]
    assert_tables_equal(
        actual, pa.Table.from_pylist(expected_rows, _make_nullable(actual.schema))
    )


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as ``sql`` run against the source tables."""
    with connect(source_dir) as conn:
        expected = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_tables_equal(df.toArrow(), expected.to_arrow_table())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the rows match in any order, including duplicates. Only floating-point columns use a tolerance."""
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    schema = _make_nullable(actual.schema)
    actual = _sort_table(actual.cast(schema))
    expected = _sort_table(expected.cast(schema))
    for name in schema.names:
        mismatches = np.flatnonzero(~_values_match(actual[name], expected[name]))[:3]
        assert not len(
            mismatches
        ), f"{name} differs: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([(field.name, field.type) for field in schema])


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        equal = np.isclose(actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-7)
    else:
        equal = pc.equal(actual, expected).fill_null(False).to_numpy()
    return equal | (actual.is_null().to_numpy() & expected.is_null().to_numpy())
