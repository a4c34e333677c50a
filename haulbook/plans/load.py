"""The core load transformation, which derives the updated tables from the existing ones."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.concurrent import once
from haulbook.distributed.merge import ACTION_COL, UNCHANGED
from haulbook.distributed.sieve import BloomFilter
from haulbook.operators import daily, inbox
from haulbook.operators.charts import Charts, VolumeConverter
from haulbook.operators.ledger import LedgerMerge
from haulbook.operators.pruning import build_date_pruning_filter
from haulbook.operators.seals import (
    apply_seal_events,
    extract_seal_events,
    filter_affected_seals,
)
from haulbook.operators.staging import lookup_seal_type, stage_batch
from haulbook.sources.scratch import materialize
from haulbook.sources.tables import Tables
from haulbook.sources.weeks import weeks_near

MALFORMED_NUMBER = "malformed_number"


def write_staged_batch(
    tables: Tables, config: LoadConfig, write_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stage and persist the batch that all steps read, so later arrivals wait for the next run.

    File sizes may be skewed. That is not worth a shuffle, as readers split and pack files by size.
    """
    return write_fn(stage_batch(tables, config))


class Load:
    """The table transformations for one run. The batch is staged eagerly; the rest is lazy.

    The result is equivalent to running the direct pass and then the crosswalk pass, but each table
    is read and updated only once, for both routes together. Methods are thread-safe.

    Args:
        staged: The result of ``write_staged_batch``, if the caller persists the batch itself.
        charts: A replacement for the strapping table's level-to-volume conversion.
    """

    def __init__(
        self,
        tables: Tables,
        run_time: datetime,
        config: LoadConfig = STANDARD_CONFIG,
        staged: DataFrame | None = None,
        charts: VolumeConverter | None = None,
    ) -> None:
        self.tables = tables
        self.run_time = run_time
        self.config = config
        if staged is None:
            staged = write_staged_batch(
                tables, config, lambda batch: materialize(batch, "staged")
            )
        self.staged = staged
        self._charts = charts
        # A volume date is at most one day from its record date.
        self._reach_days = max(config.match_band_days, 1)

    @once
    def near_batch(self) -> Column:
        """Return a date filter covering all ledger and daily rows the load could read or change."""
        return build_date_pruning_filter(self.staged, self._reach_days)

    @once
    def _merge(self) -> LedgerMerge:
        pruned_ledger = self.tables["run_tickets"].filter(self.near_batch())
        return LedgerMerge(pruned_ledger, self.staged, self.run_time, self.config)

    def ledger(self) -> DataFrame:
        """Return the updated ledger with ``ACTION_COL``. Rows outside the date filter skip all joins."""
        unaffected_rows = self.tables["run_tickets"].filter(~self.near_batch())
        return unaffected_rows.withColumn(ACTION_COL, F.lit(UNCHANGED)).unionByName(
            self._merge().ledger()
        )

    def run_volumes(self) -> DataFrame:
        """Return the daily run volumes around the batch dates after each ``route`` is applied."""
        return daily.daily_run_volume(
            self._merge().nets_after(self.config.routes), "route"
        )

    def closing_tickets(self) -> DataFrame:
        """Return the ticket that would update the daily row for each tank and day."""
        tickets_with_volume = daily.attach_run_volume(
            self.staged, self.run_volumes(), self.config
        )
        return daily.get_closing_tickets(tickets_with_volume, self.config)

    def daily(self) -> DataFrame:
        """Return the updated daily table with ``SET_BY_COL``."""
        charts = self._charts or Charts(self.tables["strapping"])
        tank_daily = self.tables["tank_daily"]
        date_filter = self.near_batch()
        bloom_filter = BloomFilter(self.staged.select(*daily.TANK_DAY_KEY))
        candidates, unmatched = bloom_filter.split(
            tank_daily.filter(date_filter), *daily.TANK_DAY_KEY
        )
        updated = daily.update_tank_daily(
            candidates, self.closing_tickets(), charts, self.run_time, self.config
        )
        return (
            tank_daily.filter(~date_filter)
            .unionByName(unmatched)
            .unionByName(updated, allowMissingColumns=True)
        )

    def seals(self) -> DataFrame:
        """Return the updated seal history with the ``ACTION_COL`` and ``RETIRED`` columns."""
        events = self._seal_events()
        return apply_seal_events(
            self.tables["seals"], events, self.run_time, self.config
        )

    def _seal_events(self) -> DataFrame:
        enriched = lookup_seal_type(self.staged, self.tables["seal_types"], self.config)
        return extract_seal_events(enriched, self.config)

    def weeks_concerned(self, name: str) -> set[str]:
        """Return the weeks of the ledger, daily table or seals that the load may read or change."""
        if name != "seals":
            return self._weeks_near_batch()
        affected_seals = filter_affected_seals(
            self.tables["seals"], self._seal_events(), self.config
        )
        return weeks_near(affected_seals, "date_on")

    @once
    def _weeks_near_batch(self) -> set[str]:
        dated_rows = self.staged.dropna(subset="record_date")
        return weeks_near(dated_rows, "record_date", self._reach_days, self._reach_days)

    def on(self, **tables: DataFrame) -> Load:
        """Return a load of the same batch with some tables replaced by other versions or subsets."""
        input_tables = self.tables.replace(**tables)
        return Load(input_tables, self.run_time, self.config, self.staged, self._charts)

    def inbox(self) -> DataFrame:
        """Return the inbox with the staged tickets marked as processed."""
        return inbox.mark_processed(self.tables["inbox"], self.staged)

    def quarantine(self) -> DataFrame:
        """Return the pending tickets that cannot be parsed. They remain pending."""
        pending = inbox.scan_pending(self.tables["inbox"], self.config.received_before)
        return inbox.malformed_tickets(pending).hint("rebalance")

    def update_problems(self) -> DataFrame:
        """Return conflicting ledger updates and zero denominators across all routes."""
        return self._merge().problems()


def list_problems(quarantine: DataFrame, update_problems: DataFrame) -> DataFrame:
    """Return all problems that fail a strict load, one row per ticket, tank and problem."""
    update_errors = update_problems.select(
        "record_id", "tank_id", "problem", "route"
    ).distinct()
    parse_errors = quarantine.select(
        "record_id", F.lit(MALFORMED_NUMBER).alias("problem")
    )
    return update_errors.unionByName(parse_errors, allowMissingColumns=True)
