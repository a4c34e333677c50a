"""Reference SQL for validating query results on a single machine.

The statements use DuckDB's dialect, live in each package's ``sql`` directory, and expect the tables
as views. They favour simplicity, using the pairwise joins and recursion that the Spark code avoids.
A statement can include another as a subquery with a ``${name}`` placeholder.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def list_sql_names() -> frozenset[str]:
    """Return the names of all SQL statements, including shared subqueries."""
    return frozenset(_find_sql_files())


def load_sql_definition(name: str) -> str:
    """Load a SQL statement, recursively expanding its placeholders into subqueries."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
