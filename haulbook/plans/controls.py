"""Reconciliation reports that accountants use to sign off on a completed load."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import LoadConfig
from haulbook.functions.accounting import is_live, is_tank_seal
from haulbook.sources.snapshots import Snapshot
from haulbook.sources.tables import Tables


def get_ticket_routes(inbox: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each inbox row's status, matching route (if any) and number of matched tanks."""
    by_ticket = staged.select("record_id", "route").repartition("record_id")
    match_counts = by_ticket.groupBy("record_id", "route").agg(
        F.count("*").alias("tank_count")
    )
    tickets = inbox.select("record_id", "record_status")
    return tickets.join(match_counts, "record_id", "left").fillna({"tank_count": 0})


def compute_control_totals(tables: Tables | Snapshot, staged: DataFrame) -> DataFrame:
    """Compute per-tank counts and sums over loaded tickets and ledger, daily and seal rows.

    The four tables are unioned first, so the totals need one shuffle with partial aggregation.
    """
    row_marker, is_live_row = F.lit(True), is_live()
    is_retired = F.col("on_flag") == codes.SEAL_RETIRED
    source_dfs = [
        staged.select("tank_id", row_marker.alias("staged")),
        tables["run_tickets"].select(
            "tank_id",
            row_marker.alias("booked"),
            F.when(is_live_row, F.col("net_barrels")).alias("net"),
            F.when(is_live_row, F.col("close_total_inches")).alias("inches"),
        ),
        tables["tank_daily"].select("tank_id", "production_oil"),
        tables["seals"]
        .filter(is_tank_seal())
        .select(
            F.col("object_id").alias("tank_id"),
            row_marker.alias("seal"),
            is_retired.alias("off"),
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    )
    totals = combined.groupBy("tank_id").agg(
        F.count("staged").alias("tickets_loaded"),
        F.count("booked").alias("ledger_rows"),
        F.sum("net").alias("live_net_barrels"),
        F.sum("inches").alias("live_close_inches"),
        F.sum("production_oil").alias("production_oil"),
        F.count("seal").alias("seal_rows"),
        F.count_if("off").alias("seals_retired"),
    )
    per_tank = tables["tanks"].select("tank_id").join(totals, "tank_id", "left")
    return per_tank.fillna(
        0, ["tickets_loaded", "ledger_rows", "seal_rows", "seals_retired"]
    )


def count_lookup_misses(tables: Tables | Snapshot, config: LoadConfig) -> DataFrame:
    """Count each tank's ledger rows without a hauler and seals with the default type.

    These are the fallback values for an unrecognized spelling of a submitter or seal location.
    """
    missing_hauler = tables["run_tickets"].filter(F.col("hauler_id") == 0)
    default_type_seals = tables["seals"].filter(
        is_tank_seal() & (F.col("seal_type") == config.default_seal_type)
    )
    misses = missing_hauler.selectExpr("tank_id", "true AS booked").union(
        default_type_seals.selectExpr("object_id", "false")
    )
    counts = misses.groupBy("tank_id").agg(
        F.count_if("booked").alias("rows_without_hauler"),
        F.count_if(~F.col("booked")).alias("default_type_seals"),
    )
    return tables["tanks"].select("tank_id").join(counts, "tank_id", "left").fillna(0)
