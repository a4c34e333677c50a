"""Date pruning, so that a load covering a few days does not shuffle years of history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_SPANS = 16


def compute_covering_spans(
    days: Sequence[int], margin: int, max_spans: int
) -> list[tuple[int, int]]:
    """Return at most ``max_spans`` ranges covering every day number plus or minus ``margin``.

    Ranges are split at the widest gaps, so a few mistyped years do not pull in all dates in between.
    """
    sorted_days = sorted(days)
    if not sorted_days:
        return []
    gaps = [
        (a, b) for a, b in zip(sorted_days, sorted_days[1:]) if b - a > 2 * margin + 1
    ]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_spans - 1])
    starts = [sorted_days[0], *(gap_end for _, gap_end in widest_gaps)]
    ends = [*(gap_start for gap_start, _ in widest_gaps), sorted_days[-1]]
    return [(start - margin, end + margin) for start, end in zip(starts, ends)]


def build_date_pruning_filter(
    batch: DataFrame, margin_days: int, date_column: str = "record_date"
) -> Column:
    """Build a predicate that matches at least every date within ``margin_days`` of a batch date.

    The predicate uses literal ranges, which prune both partitions and Parquet row groups. It never
    evaluates to null, so its negation matches all other rows, including those with a null date. The
    batch's distinct dates are collected to the driver, but their number is bounded by the calendar.
    """
    days = batch.select(F.unix_date(date_column)).dropna().distinct().collect()
    spans = compute_covering_spans(
        [epoch_day for (epoch_day,) in days], margin_days, _MAX_SPANS
    )
    predicates = [
        F.col(date_column).between(
            *(F.date_from_unix_date(F.lit(bound)) for bound in span)
        )
        for span in spans
    ]
    return F.isnotnull(date_column) & reduce(or_, predicates, F.lit(False))
