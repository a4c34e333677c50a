"""Exact, skew-tolerant window calculations over groups of any size.

A window partitioned by tank sends all of a terminal's rows to one task. These functions check group
sizes first. Oversized groups are range-partitioned into buckets, each bucket is scanned
independently, and one summary row per bucket carries the result across bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.sources.scratch import materialize

MAX_GROUP_ROWS_KEY = "spark.haulbook.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

RANGE_BUCKET_COL = "_slice"


def group_limit(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per group for a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups whose row count exceeds ``group_limit``."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return group_sizes.filter(F.col("_rows") > group_limit(df.sparkSession)).drop(
        "_rows"
    )


def with_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the partition id as ``RANGE_BUCKET_COL``.

    Range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    bucketed = df.repartitionByRange(*order_by).withColumn(
        RANGE_BUCKET_COL, F.spark_partition_id()
    )
    return materialize(bucketed, "slices")


class RunningAggregate(NamedTuple):
    """An aggregate over ``value`` and a function that combines two of its partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum, which is null until the first non-null value."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum, which is null until the first non-null value."""
    return RunningAggregate(value, F.max, F.greatest)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate over the group's preceding rows, excluding the current row."""
    df = materialize(df, "ordered")
    window = _preceding_rows_window(keys, order_by)
    window_cols = {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }
    hot_keys = hot_groups(df, keys)
    if hot_keys.isEmpty():
        return df.withColumns(window_cols)
    hot_keys = materialize(hot_keys, "hot-groups")
    regular, skewed = (
        skew_join(df, hot_keys, keys, how, nulls_match=True) for how in ("anti", "semi")
    )
    skewed_result = _with_bucketed_running_aggregates(
        skewed, keys, order_by, aggregates
    )
    return regular.withColumns(window_cols).unionByName(skewed_result)


def _with_bucketed_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    bucketed = with_range_buckets(df, [*keys, *order_by])
    bucket_keys = [RANGE_BUCKET_COL, *keys]
    prefix_cols = {name: f"_carried_{name}" for name in aggregates}

    preceding_buckets = _preceding_rows_window(keys, [RANGE_BUCKET_COL])
    prefix_aggregates = (
        bucketed.groupBy(*bucket_keys)
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        .select(
            *bucket_keys,
            F.count("*").over(preceding_buckets).alias("_earlier"),
            *[
                agg.aggregate(n).over(preceding_buckets).alias(prefix_cols[n])
                for n, agg in aggregates.items()
            ],
        )
        .filter(F.col("_earlier") > 0)
        .drop("_earlier")
    )
    # Only a bucket's first group can start earlier, so at most one row per partition is broadcast.
    joined = skew_join(
        bucketed, F.broadcast(prefix_aggregates), bucket_keys, "left", nulls_match=True
    )
    window = _preceding_rows_window(bucket_keys, order_by)
    result_cols = {
        name: agg.combine(
            F.col(prefix_cols[name]), agg.aggregate(agg.value).over(window)
        )
        for name, agg in aggregates.items()
    }
    return joined.withColumns(result_cols).drop(RANGE_BUCKET_COL, *prefix_cols.values())


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted = with_running_aggregates(
        df, keys, order_by, **{output_col: running_sum(F.lit(1))}
    )
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the prior row's ``order_by`` and ``columns``, or null if none.

    ``order_by`` is ascending and must be unique within a group.
    """
    return with_running_aggregates(
        df, keys, order_by, previous=running_max(F.struct(*order_by, *columns))
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    match_col: str,
    forward: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add each left row's nearest same-key match at or before ``as_of``, without a range join.

    Args:
        right: The keys and a struct column, ``match_col``, whose first field is the sort key.
            Its other fields break ties: the maximum is used going backward, the minimum forward.
        forward: Search at or after ``as_of`` instead.
        inclusive: Whether to allow matches exactly at ``as_of``.
    """
    sort_key = F.col(match_col)[right.schema[match_col].dataType.names[0]]
    candidates = right.select(*keys, match_col, sort_key.alias("_at")).dropna(
        subset=[*keys, "_at"]
    )
    combined = left.withColumn("_at", as_of).unionByName(
        candidates, allowMissingColumns=True
    )
    is_left = F.isnull(match_col)
    order_by = [
        F.desc("_at") if forward else F.asc("_at"),
        is_left if inclusive else ~is_left,
    ]
    scanned = with_running_aggregates(
        combined,
        keys,
        order_by,
        _nearest=running_min(match_col) if forward else running_max(match_col),
    )
    nearest = F.when(F.isnotnull("_at"), F.col("_nearest"))
    return (
        scanned.filter(is_left).withColumn(match_col, nearest).drop("_at", "_nearest")
    )


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median from one row per distinct ``value_col`` with its ``count``."""
    ranked = with_running_aggregates(
        counts, keys, [value_col], _below=running_sum("count")
    )
    group_sizes = ranked.groupBy(*keys).agg(F.sum("count").alias("_size"))
    count_below = F.coalesce("_below", F.lit(0))
    spans_midpoint = (F.col("_size") / 2).between(
        count_below, count_below + F.col("count")
    )
    median_rows = skew_join(
        ranked, group_sizes, keys, where=spans_midpoint, nulls_match=True
    )
    return median_rows.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )


def with_session_id(
    periods: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: Column | int,
) -> DataFrame:
    """Add a session id, ``spell``, incremented when the gap between periods exceeds ``max_gap``.

    ``periods`` must already be aggregated to one row per calendar unit, such as a day. Group size
    is then bounded by the date range rather than the raw row count, so it fits in a single window.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    is_new_session = F.col(start_col) > F.lag(end_col).over(window) + max_gap
    flagged = periods.withColumn("spell", is_new_session)
    return flagged.withColumn("spell", F.count_if("spell").over(window))
