"""Strict parsers for numbers that haulers send as text.

Spark's casts are too permissive (``NaN``, ``5d``, tabs), so values are validated with a regex.
Surrounding spaces are ignored, empty or space-only strings parse as 0, and nulls are preserved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits_up_to_pattern(limit: int) -> str:
    """Build a regex for integers from 0 to ``limit``: shorter, lower at some digit, or equal."""
    digits = str(limit)
    lower_patterns = [
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([f"[0-9]{{1,{len(digits) - 1}}}", *lower_patterns, digits])


_INTEGER_PATTERN = (
    f" *+(?:[+-]?0*(?:{_digits_up_to_pattern(2**31 - 1)})|-0*{2**31})? *+"
)
_DECIMAL_PATTERN = (
    r" *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)? *+"
)


def to_number(text: Column, data_type: str) -> Column:
    """Cast text validated by ``are_integers`` or ``is_decimal`` to the given SQL type."""
    return F.when(F.rtrim(text) == "", 0).otherwise(text.try_cast(data_type))


def are_integers(*columns: str) -> Column:
    """Check whether every column is null or a signed 32-bit integer, using one regex match."""
    joined = F.array_join(F.array(*columns), ";", null_replacement="")
    return joined.rlike(
        rf"\A(?>{_INTEGER_PATTERN};){{{len(columns) - 1}}}{_INTEGER_PATTERN}\z"
    )


def is_decimal(column: str) -> Column:
    """Check whether a column is null or a finite number in decimal or scientific notation."""
    text = F.col(column)
    is_finite = F.abs(to_number(text, "double")) < math.inf
    return F.isnull(text) | (text.rlike(rf"\A{_DECIMAL_PATTERN}\z") & is_finite)


def parse_integer(column: str) -> Column:
    """Parse a string column as ``int``, returning null for malformed values."""
    return F.when(are_integers(column), to_number(F.col(column), "int"))


def parse_decimal(column: str) -> Column:
    """Parse a string column as ``double``, returning null for malformed values."""
    return F.when(is_decimal(column), to_number(F.col(column), "double"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range ``[low, high]``. Nulls are preserved."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
