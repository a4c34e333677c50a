"""Pre-load profiling of the source tables: declared schemas and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.sources.schemas import SCHEMAS
from haulbook.sources.tables import Tables

_TEXT_METRICS_SQL = (
    "count_if(rtrim({0}) = '') AS empty_count, max(length({0})) AS max_length"
)
_NULL_TEXT_METRICS_SQL = (
    "CAST(NULL AS bigint) AS empty_count, CAST(NULL AS int) AS max_length"
)


def profile_table(tables: Tables, name: str) -> DataFrame:
    """Return row and null counts per declared column, plus blank count and max length for strings.

    All metrics are computed in a single scan. An empty table still yields one row per column.
    """

    def build_metrics_sql(column: str, dtype: str) -> str:
        text_sql = (
            _TEXT_METRICS_SQL.format(column)
            if dtype == "string"
            else _NULL_TEXT_METRICS_SQL
        )
        counts_sql = f"count(*) AS row_count, count(*) - count({column}) AS null_count"
        return f"struct('{name}' AS table_name, '{column}' AS column_name, {counts_sql}, {text_sql})"

    metric_cols = [
        F.expr(build_metrics_sql(column, dtype))
        for column, dtype in SCHEMAS[name].items()
    ]
    return (
        tables[name]
        .agg(F.array(*metric_cols).alias("columns"))
        .select(F.inline("columns"))
    )
