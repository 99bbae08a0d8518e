"""Reference SQL queries for cross-checking job results on a second engine.

Each package keeps its queries in a ``sql`` folder. They are deliberately straightforward DuckDB queries
over the source tables and share no logic with the Spark jobs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
RUN_DATE = "DATE '2023-07-15'"
EARLIER_RUN_DATE = "DATE '2023-06-15'"


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_query(name: str) -> str:
    """Load the named query with its dependencies as CTEs."""
    return prepend_dependency_ctes(_read_sql(name))


def build_previous_month_query(
    name: str, tables: Iterable[str], *, earlier_ages: bool = False
) -> str:
    """Build the named query with ``tables``, and optionally ages, as of one month before the run date."""
    sql = (
        load_query(name).replace(RUN_DATE, EARLIER_RUN_DATE)
        if earlier_ages
        else load_query(name)
    )
    for table in tables:
        shadowed_sql = f"WITH {table} AS (FROM wound_back_{table}) FROM (\n{sql}\n)"
        sql = f"WITH wound_back_{table} AS (\n{load_query(f'earlier_{table}')}) FROM ({shadowed_sql})"
    return sql


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the queries named in a ``-- uses: a, b`` line to ``sql`` as CTEs."""
    dependencies = dict.fromkeys(_resolve_dependencies(sql))
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{_read_sql(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


def _read_sql(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the transitive dependencies of ``sql``, each listed after its own dependencies."""
    direct_deps = [
        name for line in USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_sql(name)), name)
    ]
