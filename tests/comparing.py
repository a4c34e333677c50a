"""Helpers to compare results as multisets of rows and to run the reference SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from haulbook.definitions import load_sql_definition
from haulbook.sources.schemas import CHANGED_TABLES, SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _group_by_exact_values(rows: Iterable[Mapping]) -> dict[str, list[list[float]]]:
    groups = defaultdict(list)
    for row in rows:
        fields = sorted(row.items())
        key = {
            name: "~" if isinstance(value, float) else value for name, value in fields
        }
        groups[repr(key)].append(
            [value for _, value in fields if isinstance(value, float)]
        )
    return groups


def _all_close(left: list[float], right: list[float]) -> bool:
    return all(
        math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(left, right)
    )


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert rows match in any order, including duplicates, with a float tolerance for summation order."""
    actual_groups = _group_by_exact_values(actual)
    expected_groups = _group_by_exact_values(expected)
    unexpected = []
    for key, candidates in actual_groups.items():
        remaining = expected_groups[key] = sorted(expected_groups[key])
        for floats in sorted(candidates):
            match = next(
                (i for i, other in enumerate(remaining) if _all_close(floats, other)),
                None,
            )
            if match is None:
                unexpected.append((key, floats))
            else:
                del remaining[match]
    missing = [
        (key, floats)
        for key, unmatched in expected_groups.items()
        for floats in unmatched
    ]
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected)[:2]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing)[:2]}"
    )


def assert_same_tables(actual: Mapping, expected: Mapping) -> None:
    """Assert that the four tables modified by a load have the expected columns, types and rows."""
    for name in CHANGED_TABLES:
        assert actual[name].dtypes == expected[name].dtypes
        assert_same_rows(collect_rows(actual[name]), collect_rows(expected[name]))


def run_reference_sql(
    query_name: str, folder: str
) -> tuple[list[tuple[str, str]], list[dict]]:
    """Run a query's reference SQL in DuckDB and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        result = connection.sql(load_sql_definition(query_name))
        names = result.columns
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(names, types)), [
            dict(zip(names, row)) for row in result.fetchall()
        ]


def assert_matches_reference_sql(
    result: DataFrame, query_name: str, folder: str
) -> None:
    """Assert that a result matches the columns, types and rows of its reference SQL."""
    expected_dtypes, expected_rows = run_reference_sql(query_name, folder)
    assert result.dtypes == expected_dtypes
    assert_same_rows(collect_rows(result), expected_rows)
