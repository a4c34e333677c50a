"""Deduplicate ledger bookings and correct the affected daily totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import as_struct, overwrite
from haulbook.distributed.ordered import with_session_id
from haulbook.functions.accounting import (
    audit_columns,
    is_live,
    is_writable,
    oil_production,
)
from haulbook.operators.bands import (
    TICKET_DAY_KEY,
    get_live_bookings,
    ticket_day_columns,
)
from haulbook.operators.daily import TANK_DAY_KEY
from haulbook.sources.scratch import materialize

# Flag column indicating whether this repair voided the ledger row.
VOIDED_NOW = "_voided_now"

_TICKET_KEY = TICKET_DAY_KEY[:2]


def find_duplicate_days(
    ledger: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return the ticket days and ID (``_chain``) of each session with two or more live bookings."""
    day_counts = (
        get_live_bookings(ledger, config)
        .filter("ticket_key != ''")
        .groupBy(*TICKET_DAY_KEY)
        .count()
    )
    sessions = with_session_id(
        day_counts, _TICKET_KEY, "ledger_date", "ledger_date", config.match_band_days
    )
    session_counts = sessions.withColumn(
        "count", F.sum("count").over(Window.partitionBy(*_TICKET_KEY, "spell"))
    )
    return session_counts.filter("count > 1").select(
        *TICKET_DAY_KEY, F.struct(*_TICKET_KEY, "spell").alias("_chain")
    )


def void_surplus(
    ledger: DataFrame,
    duplicate_days: DataFrame,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Return the ledger with all but the last written row of each duplicate group voided.

    ``VOIDED_NOW`` flags the voided rows. Duplicates are materialized with a row ID, which is the
    only way to distinguish identical rows.
    """
    join_keys = ticket_day_columns(config)
    duplicates = skew_join(ledger, duplicate_days, join_keys, where=is_live())
    duplicates = materialize(
        duplicates.withColumn("_row", F.monotonically_increasing_id()), "duplicates"
    )
    sort_key = F.struct(
        "user_date_stamp", "user_time_stamp", "net_barrels", "record_date", "_row"
    )
    latest_ids = duplicates.groupBy("_chain").agg(
        F.max(sort_key)["_row"].alias("_keeper")
    )
    flagged = skew_join(duplicates, latest_ids, ["_chain"]).withColumn(
        VOIDED_NOW, F.expr("_row != _keeper")
    )
    void_values = as_struct(
        {"delete_flag": F.lit(codes.VOIDED), **audit_columns(run_time, config)}
    )
    repaired = overwrite(flagged, F.when(F.col(VOIDED_NOW), void_values)).drop(
        "_chain", "_row", "_keeper"
    )
    unaffected = skew_join(ledger, duplicate_days, join_keys, "anti", where=is_live())
    return unaffected.withColumn(VOIDED_NOW, F.lit(False)).unionByName(repaired)


def voided_days(repaired: DataFrame) -> DataFrame:
    """Return voided and remaining totals for each tank and day affected by ``void_surplus``."""
    net = F.col("net_barrels")
    daily_totals = repaired.groupBy(*TANK_DAY_KEY).agg(
        F.count_if(VOIDED_NOW).alias("voided_rows"),
        F.zeroifnull(F.sum(F.when(F.col(VOIDED_NOW), net))).alias("voided_barrels"),
        F.zeroifnull(F.sum(F.when(is_live(), net))).alias("run_volume"),
    )
    return daily_totals.filter("voided_rows > 0")


def correct_runs(
    daily: DataFrame,
    affected_days: DataFrame,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Return the daily table with runs and production recomputed for writable ``voided_days``."""
    volumes = affected_days.select(*TANK_DAY_KEY, F.col("run_volume").alias("_runs"))
    runs = F.col("_runs")
    totals = {
        "total_runs_oil": runs,
        "production_oil": oil_production(F.col("ending_oil"), runs),
    }
    updates = F.when(
        F.isnotnull(runs), as_struct(totals | audit_columns(run_time, config))
    )
    joined = skew_join(daily, volumes, TANK_DAY_KEY, "left", where=is_writable())
    return overwrite(joined, updates).drop("_runs")
