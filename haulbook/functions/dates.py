"""Accounting date expressions. Ticket timestamps are wall-clock times, so no time zone applies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.config import STANDARD_CONFIG, LoadConfig


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, comparable with ticket times in any session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def _booking_day(
    ticket_ts: str, use_same_day_rule: Column, config: LoadConfig
) -> Column:
    """Shift the haul date. Hauls before the cutoff hour on the 1st book to the previous month.

    Otherwise the same-day rule adds a day only on the 1st, and the standard rule on all other days.
    """
    haul_date = F.to_date(ticket_ts)
    is_first_day = F.dayofmonth(haul_date) == 1
    is_before_cutoff = is_first_day & (F.hour(ticket_ts) < config.month_start_hour)
    return F.date_add(
        haul_date,
        F.when(is_before_cutoff, -1)
        .when(is_first_day == use_same_day_rule, 1)
        .otherwise(0),
    )


def record_date(ticket_ts: str, config: LoadConfig = STANDARD_CONFIG) -> Column:
    """Return the standard accounting date: the day after the haul, with no day added on the 1st."""
    return _booking_day(ticket_ts, F.lit(False), config)


def same_day_record_date(
    ticket_ts: str, config: LoadConfig = STANDARD_CONFIG
) -> Column:
    """Return the accounting date in same-day states: the haul date, with the 1st moved to the 2nd."""
    return _booking_day(ticket_ts, F.lit(True), config)


def record_date_by_state(
    ticket_ts: str, state_id: Column, config: LoadConfig = STANDARD_CONFIG
) -> Column:
    """Return the accounting date under the state's rule. Unknown states use the standard rule."""
    use_same_day_rule = F.coalesce(state_id.isin(*config.same_day_states), F.lit(False))
    return _booking_day(ticket_ts, use_same_day_rule, config)
