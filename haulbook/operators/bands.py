"""Match staged rows to ledger rows on tank and ticket number, within a date band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.functions.accounting import is_live
from haulbook.functions.text import normalize_text

# Join key for matching ledger rows. Not unique: any number of rows can share one ticket day.
TICKET_DAY_KEY = ("ticket_key", "tank_id", "ledger_date")


def ticket_day_columns(config: LoadConfig) -> dict[str, Column]:
    """Return the ``TICKET_DAY_KEY`` expressions for a ledger row or a row about to be inserted."""
    key_exprs = (
        normalize_text("ticket_number", config),
        F.col("tank_id"),
        F.col("record_date"),
    )
    return dict(zip(TICKET_DAY_KEY, key_exprs))


def get_live_bookings(
    ledger: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return ``TICKET_DAY_KEY`` and ``ledger_net`` for live ledger rows with non-null keys."""
    keyed = ledger.filter(is_live()).withColumns(ticket_day_columns(config))
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in TICKET_DAY_KEY)
    return keyed.filter(keys_not_null).selectExpr(
        *TICKET_DAY_KEY, "net_barrels AS ledger_net"
    )


class DateBandJoin:
    """A range join on dates, implemented as an equi-join on date bins.

    Each ticket day is exploded into every bin its band overlaps, usually just one. A staged row is
    then compared only with nearby dates, even if its ticket number was reused for years.
    """

    def __init__(self, config: LoadConfig = STANDARD_CONFIG) -> None:
        band_days = config.match_band_days
        bin_size = 8 * (2 * band_days + 1)

        def to_bin(date_col: str, offset_days: int) -> Column:
            return F.floor((F.unix_date(date_col) + offset_days) / bin_size)

        band_bins = F.sequence(
            to_bin("ledger_date", -band_days), to_bin("ledger_date", band_days)
        )
        self._blocks = F.explode(band_bins)
        ticket_key = normalize_text("ticket_number", config)
        self._own_keys = {"ticket_key": ticket_key, "_block": to_bin("record_date", 0)}
        self._close_enough = (
            F.abs(F.datediff("ledger_date", "record_date")) <= band_days
        )

    def join(
        self,
        staged: DataFrame,
        ticket_days: DataFrame,
        how: str = "inner",
        where: Column | None = None,
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join staged rows to their matches in a table keyed by ``TICKET_DAY_KEY``."""
        join_keys = ["ticket_key", "tank_id", "_block", *also_on]
        condition = self._close_enough if where is None else self._close_enough & where
        binned = ticket_days.withColumn("_block", self._blocks)
        joined = skew_join(
            staged.withColumns(self._own_keys), binned, join_keys, how, condition
        )
        return joined.drop("_block")


def match_date_band(
    staged: DataFrame, ledger: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Left join staged rows to live ledger rows, adding ``ledger_date`` and ``ledger_net``."""
    return DateBandJoin(config).join(staged, get_live_bookings(ledger, config), "left")
