"""Upsert staged tickets into the run-ticket ledger.

The ledger has no primary key and either side may contain any number of duplicates, so the merge
avoids a row-to-row join. It deduplicates the ledger to *ticket days* (``TICKET_DAY_KEY``),
aggregates the staged rows matching each ticket day into a few update candidates (``_offers``),
and selects among those for each ledger row. Most tickets are new and most ledger rows are not
referenced by the batch; both bypass the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.config import DIRECT, MAPPED, STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import (
    ACTION_COL,
    INSERTED,
    UNCHANGED,
    UPDATED,
    overwrite,
)
from haulbook.distributed.sieve import BloomFilter
from haulbook.functions.accounting import (
    audit_columns,
    booking_codes,
    fill_gross_barrels,
    is_live,
)
from haulbook.functions.gauges import (
    SIDES,
    Gauge,
    first_booking_gauge,
    gauge_from_fraction,
)
from haulbook.operators.bands import (
    TICKET_DAY_KEY,
    DateBandJoin,
    get_live_bookings,
    ticket_day_columns,
)
from haulbook.sources.schemas import SCHEMAS
from haulbook.sources.scratch import materialize

DOUBLE_UPDATE = "double_update"
ZERO_DENOMINATOR = "zero_denominator"

LEDGER_COLUMNS = tuple(SCHEMAS["run_tickets"])

# Updates never modify these columns. In particular, a correction keeps its original booking date.
_INSERT_ONLY_COLUMNS = (
    "tank_id",
    "ticket_number",
    "record_date",
    "ticket_date",
    "actual_estimated_flag",
    "use_hauler_barrels_flag",
    "delete_flag",
)
_UPDATED_COLUMNS = tuple(
    name for name in LEDGER_COLUMNS if name not in _INSERT_ONLY_COLUMNS
)

# Per ticket day, the crosswalk route yields one candidate and the direct route one per net volume.
# A ledger row only rejects a candidate with its own net volume, so the latest four include each
# route's winning update and a conflicting one, if any.
_MAX_UPDATE_CANDIDATES = 4

_INSERTED_BY = "_inserted_by"


def _with_ledger_columns(
    staged: DataFrame, gauges: dict[str, Gauge], run_time: datetime, config: LoadConfig
) -> DataFrame:
    return staged.withColumns(
        {
            "run_close_date": F.col("record_date"),
            "gross_barrels": fill_gross_barrels(),
            "allocated_oil_barrels": F.col("net_barrels"),
            "converted_gravity": F.col("api_gravity"),
            "actual_gravity": F.col("observed_gravity"),
            **{f"{side}_quarter": gauge.quarter for side, gauge in gauges.items()},
            **{
                f"{side}_total_inches": gauge.total_inches
                for side, gauge in gauges.items()
            },
            **booking_codes(config),
            **audit_columns(run_time, config),
        }
    )


def to_run_tickets(
    staged: DataFrame, run_time: datetime, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Populate all ``LEDGER_COLUMNS`` on the staged rows with their insert values."""
    gauges = {side: first_booking_gauge(side, config) for side in SIDES}
    return _with_ledger_columns(staged, gauges, run_time, config)


def _updates(route: Column, candidate_net: Column, ledger_net: Column) -> Column:
    """Build the update condition: any crosswalk match, or a non-null, different net volume."""
    return (route == MAPPED) | (candidate_net != ledger_net)


def _get_latest_update_candidates(
    matched: DataFrame, run_time: datetime, config: LoadConfig
) -> DataFrame:
    """Collect the relevant update candidates for each ticket day into ``_offers``, latest first.

    Unlike inserts, updates always use the gauge fractions as given.
    """
    gauges = {side: gauge_from_fraction(side) for side in SIDES}
    direct_net = F.when(F.col("route") == DIRECT, F.col("net_barrels"))
    grouped = _with_ledger_columns(matched, gauges, run_time, config).groupBy(
        *TICKET_DAY_KEY, "route", direct_net
    )
    candidates = grouped.agg(
        F.max("sequence").alias("sequence"),
        F.count("*").alias("tickets"),
        F.expr(f"max_by(struct({', '.join(_UPDATED_COLUMNS)}), sequence) AS values"),
    )
    recency = F.row_number().over(
        Window.partitionBy(*TICKET_DAY_KEY).orderBy(F.desc("sequence"))
    )
    latest = candidates.withColumn("recency", recency).filter(
        F.col("recency") <= _MAX_UPDATE_CANDIDATES
    )
    candidate = F.struct("recency", "route", "tickets", "values")
    return latest.groupBy(*TICKET_DAY_KEY).agg(
        F.sort_array(F.collect_list(candidate)).alias("_offers")
    )


def _find_overlapping_tickets(
    ledger: DataFrame, staged: DataFrame, ticket_hash: Column
) -> DataFrame:
    """Return the ticket hashes in at least two of: live ledger, direct route, crosswalk route."""
    ledger_keys = ledger.filter(is_live()).select(
        ticket_hash.alias("ticket"), F.lit(0).alias("origin")
    )
    staged_keys = staged.select(
        ticket_hash, F.when(F.col("route") == DIRECT, 1).otherwise(2)
    )
    is_shared = (F.min("origin") < F.max("origin")).alias("shared")
    return (
        ledger_keys.union(staged_keys)
        .groupBy("ticket")
        .agg(is_shared)
        .filter("shared")
        .select("ticket")
    )


class LedgerMerge:
    """Upsert a batch into the ledger: direct rows first, then crosswalk rows.

    Each route is matched against the state of the ledger before that route. Only unmatched staged
    rows are inserted. If several rows would update the same ledger row, the one with the highest
    ``sequence`` wins. Updates never change a row's join key and all write the same columns, so both
    routes can be applied in a single join with the ledger.
    """

    def __init__(
        self,
        ledger: DataFrame,
        staged: DataFrame,
        run_time: datetime,
        config: LoadConfig = STANDARD_CONFIG,
    ) -> None:
        def build_inserts(unmatched: DataFrame) -> DataFrame:
            ledger_rows = to_run_tickets(unmatched, run_time, config)
            return ledger_rows.selectExpr(*LEDGER_COLUMNS, f"route AS {_INSERTED_BY}")

        self._config = config
        self._ticket_day = ticket_day_columns(config)
        self._band = DateBandJoin(config)
        ticket_hash = F.xxhash64(
            self._ticket_day["ticket_key"], F.col("tank_id").cast("bigint")
        )
        overlap_filter = BloomFilter(
            _find_overlapping_tickets(ledger, staged, ticket_hash)
        )
        self._staged, new_tickets = overlap_filter.split(staged, ticket_hash)
        ledger, unaffected = overlap_filter.split(ledger, ticket_hash)
        matched = self._reaching(ledger, config.routes)
        candidates = materialize(
            _get_latest_update_candidates(matched, run_time, config), "offers"
        )

        matched_days = candidates.select(
            *TICKET_DAY_KEY, F.explode("_offers.route").alias("route")
        )
        unmatched = self._band.join(
            self._staged, matched_days, "anti", also_on=["route"]
        )
        self._shared = ledger.unionByName(
            build_inserts(unmatched), allowMissingColumns=True
        )
        self._unshared = unaffected.unionByName(
            build_inserts(new_tickets), allowMissingColumns=True
        )
        self._offers = candidates

    def _offered(self, *columns: str) -> DataFrame:
        """Join the rows that may match to their applicable ``_offers``, pruned to ``columns``."""
        values_sql = (
            f"struct({', '.join(f'offer.values.{name} AS {name}' for name in columns)})"
        )
        pruned_sql = f"struct(offer.route AS route, offer.tickets AS tickets, {values_sql} AS values)"
        candidates = self._offers.withColumn(
            "_offers", F.expr(f"transform(_offers, offer -> {pruned_sql})")
        )
        net = F.col("net_barrels")
        applicable = F.filter(
            "_offers",
            lambda candidate: _updates(
                candidate["route"], candidate["values"]["net_barrels"], net
            ),
        )
        joined = skew_join(
            self._shared, candidates, self._ticket_day, "left", where=is_live()
        )
        return joined.withColumns(
            {"_offers": applicable, "_winner": F.get(applicable, 0)["values"]}
        )

    def _reaching(self, ledger: DataFrame, routes: Sequence[str]) -> DataFrame:
        """Return each staged row once per matching ticket day, regardless of ledger duplicates.

        Crosswalk rows can also match the new ticket days that the direct route inserts.
        """
        existing_days = (
            get_live_bookings(ledger, self._config).drop("ledger_net").distinct()
        )
        if len(routes) == 1:
            return self._band.join(self._staged, existing_days)
        is_direct = F.col("route") == DIRECT
        direct_inserts = self._band.join(
            self._staged.filter(is_direct), existing_days, "anti"
        )
        new_days = direct_inserts.withColumns(self._ticket_day).selectExpr(
            *TICKET_DAY_KEY, "true AS new"
        )
        all_days = existing_days.unionByName(
            new_days.distinct(), allowMissingColumns=True
        )
        return self._band.join(
            self._staged, all_days, where=F.isnull("new") | ~is_direct
        )

    def ledger(self) -> DataFrame:
        """Return the full merged ledger, with each row's merge action in ``ACTION_COL``."""
        latest_update = F.col("_winner")
        insert_action = F.when(F.isnotnull(_INSERTED_BY), INSERTED)
        action = insert_action.when(F.isnotnull(latest_update), UPDATED).otherwise(
            UNCHANGED
        )
        joined = self._offered(*_UPDATED_COLUMNS)
        merged = overwrite(joined.withColumn(ACTION_COL, action), latest_update).drop(
            "_offers", "_winner"
        )
        passthrough = self._unshared.withColumn(
            ACTION_COL, insert_action.otherwise(UNCHANGED)
        )
        return merged.unionByName(passthrough).drop(_INSERTED_BY)

    def nets_after(self, routes: Sequence[str]) -> DataFrame:
        """Return the ledger's tank, date, delete flag and net volume after each ``route``."""

        def is_applied(route: Column) -> Column:
            return (route == DIRECT) | (F.col("route") == MAPPED)

        columns = ("tank_id", "record_date", "delete_flag", "net_barrels", _INSERTED_BY)
        ledger_rows = (
            self._offered("net_barrels")
            .selectExpr(*columns, "_offers")
            .unionByName(self._unshared.selectExpr(*columns), allowMissingColumns=True)
        )
        applied_updates = F.filter(
            "_offers", lambda candidate: is_applied(candidate["route"])
        )
        updated_net = F.when(
            F.size(applied_updates) > 0, applied_updates[0]["values"]["net_barrels"]
        )
        return (
            ledger_rows.withColumn("route", F.explode(F.lit(list(routes))))
            .filter(F.isnull(_INSERTED_BY) | is_applied(F.col(_INSERTED_BY)))
            .withColumn("net_barrels", updated_net.otherwise(F.col("net_barrels")))
            .drop("_offers", _INSERTED_BY)
        )

    def problems(self) -> DataFrame:
        """Return the updates that a strict load rejects, per staged row and ledger date.

        ``DOUBLE_UPDATE`` flags all rows of a route that would update the same ledger row, including
        the one applied. ``ZERO_DENOMINATOR`` flags an update with a gauge denominator of zero.
        """
        route, net = F.col("route"), F.col("net_barrels")
        ticket_count = F.aggregate(
            F.filter("_offers", lambda candidate: candidate["route"] == route)[
                "tickets"
            ],
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + x,
        )
        # A net volume differs from some value in a set if and only if it differs from the min or max.
        targets = (
            self._offered("net_barrels")
            .withColumns({**self._ticket_day, "route": F.explode("_offers.route")})
            .groupBy(*TICKET_DAY_KEY, "route", (ticket_count > 1).alias("contested"))
            .agg(F.min(net).alias("least"), F.max(net).alias("most"))
        )
        updates_any_row = _updates(route, net, F.col("least")) | _updates(
            route, net, F.col("most")
        )
        updates = self._band.join(
            self._staged, targets, "inner", updates_any_row, ["route"]
        )

        has_zero_denominator = (F.col("open_denom") == 0) | (F.col("close_denom") == 0)
        problem_codes = F.array(
            F.when(F.col("contested"), DOUBLE_UPDATE),
            F.when(has_zero_denominator, ZERO_DENOMINATOR),
        )
        key_columns = ["tank_id", "ticket_number", "ledger_date"]
        exploded = updates.select(
            "record_id",
            "route",
            F.explode(problem_codes).alias("problem"),
            *key_columns,
        )
        return exploded.dropna(subset="problem").distinct()
