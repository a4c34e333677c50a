"""Liquid levels from a ticket's feet, inches and fraction. ``side`` is ``open`` or ``close``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.config import LoadConfig

SIDES = ("open", "close")


class Gauge(NamedTuple):
    """A gauge reading: the fractional part in quarter inches and the total level in inches."""

    quarter: Column
    total_inches: Column


def _gauge(side: str, fraction: Column) -> Gauge:
    whole_inches = F.col(f"{side}_feet") * 12.0 + F.col(f"{side}_inch")
    return Gauge(fraction * 4, whole_inches + fraction)


def gauge_from_quarters(side: str) -> Gauge:
    """Read the numerator as quarter inches, ignoring the denominator."""
    return _gauge(side, F.col(f"{side}_numer") / 4)


def gauge_from_fraction(side: str) -> Gauge:
    """Read the fraction as written. A zero denominator gives nulls."""
    return _gauge(side, F.try_divide(f"{side}_numer", f"{side}_denom"))


def first_booking_gauge(side: str, config: LoadConfig) -> Gauge:
    """Return the gauge reading for new ledger rows and daily stock.

    Assumes quarter inches unless the ``true_gauge_fractions`` correction is enabled.
    """
    if config.corrections.true_gauge_fractions:
        return gauge_from_fraction(side)
    return gauge_from_quarters(side)
