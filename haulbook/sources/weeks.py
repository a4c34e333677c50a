"""Weekly table partitioning, so that a run rewrites only the affected weeks.

With weekly partitions, the days that one haul can affect span one or two folders, and decades of
history need only a few thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.sources.snapshots import PART

_DAYS_PER_WEEK = 7
_UNDATED = "undated"

# Skip the shuffle by week if the current partitioning averages at least this many rows per file.
_FILE_ROWS = 2_000


def get_week_label(day: Column | str) -> Column:
    """Return the weekly partition label for a date. Null dates get their own label."""
    return F.coalesce(
        F.floor(F.unix_date(day) / _DAYS_PER_WEEK).cast("string"), F.lit(_UNDATED)
    )


def repartition_by_week(rows: DataFrame, day: Column | str) -> DataFrame:
    """Rebalance by week for a ``SnapshotWriter``: a small week gets one file, a large one many tasks."""
    return rows.withColumn(PART, get_week_label(day)).hint("rebalance", PART)


def needs_weekly_repartition(dates: DataFrame) -> bool:
    """Check, from a single date column, if ``repartition_by_week`` is needed to avoid small files."""
    task_weeks = dates.select(
        F.spark_partition_id().alias("task"), get_week_label(dates[0]).alias("week")
    )
    rows_per_file = task_weeks.groupBy("task", "week").count()
    return (rows_per_file.agg(F.avg("count")).first()[0] or 0) < _FILE_ROWS


def weeks_near(
    rows: DataFrame, day: Column | str, before: int = 0, after: int = 0
) -> set[str]:
    """Return week labels within the given days of each date. Only distinct dates are collected."""
    days = {
        epoch_day for (epoch_day,) in rows.select(F.unix_date(day)).distinct().collect()
    }
    weeks = {
        (epoch_day + offset) // _DAYS_PER_WEEK
        for epoch_day in days - {None}
        for offset in range(-before, after + 1)
    }
    return {*map(str, weeks), *[_UNDATED] * (None in days)}
