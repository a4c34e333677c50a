"""Text comparison for the accounting tables, ignoring trailing spaces and, by default, case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.config import STANDARD_CONFIG, LoadConfig


def normalize_text(text: Column | str, config: LoadConfig = STANDARD_CONFIG) -> Column:
    """Normalize text for comparison. Accents, tabs and leading spaces remain significant."""
    return F.rtrim(text) if config.case_sensitive else F.lower(F.rtrim(text))


def normalize_key(
    tank_number: Column | str, config: LoadConfig = STANDARD_CONFIG
) -> Column:
    """Build a join key from a tank number by stripping leading zeros and normalizing the text.

    All-zero values are not stripped, so ``000`` and ``0`` remain distinct.
    """
    return normalize_text(F.regexp_replace(tank_number, "^0+(?=[^0])", ""), config)


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces. Never returns null."""
    return F.isnotnull(text) & (F.rtrim(text) != "")
