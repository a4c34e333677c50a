"""Joins that let adaptive query execution (AQE) split skewed partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str] | Mapping[str, Column | str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a table with few rows per key.

    Spark broadcasts ``other`` if it is small enough. Otherwise AQE splits each skewed partition of
    ``df``, but only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Neither holds in the most common case, where ``other`` was just
    aggregated by the join keys. Repeating the first key inside an array gives the join its own
    partitioning without changing the result, so AQE is always able to split.

    Args:
        on: Shared join key names, or a map from key columns of ``other`` to expressions on ``df``.
        where: An additional join condition.
        nulls_match: Whether to compare join keys with null-safe equality.

    Returns:
        The columns of ``df`` in their original order, then the non-key columns of ``other``.
    """
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {name: f"_other_{name}" for name in join_keys}
    key_pairs = [
        (F.col(left) if isinstance(left, str) else left, F.col(aliases[name]))
        for name, left in join_keys.items()
    ]
    conditions = [
        left.eqNullSafe(right) if nulls_match else left == right
        for left, right in key_pairs
    ]
    conditions.append(F.array(key_pairs[0][0]) == F.array(key_pairs[0][1]))
    if where is not None:
        conditions.append(where)
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
