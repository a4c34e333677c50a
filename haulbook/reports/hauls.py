"""Ticket deduplication and continuity checks between consecutive hauls.

These reports key on the hauler's own lease and tank number, so they include unmatched tickets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.ordered import (
    with_running_aggregates,
    running_sum,
    with_previous_row,
    with_session_id,
)
from haulbook.functions.accounting import barrels_differ
from haulbook.functions.numbers import parse_decimal
from haulbook.functions.text import normalize_text, is_not_blank
from haulbook.operators.matching import SITE_KEY, has_loadable_type, with_match_keys


def current_tickets(
    inbox: DataFrame,
    extra_cols: tuple[str, ...] = (),
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Return the latest received version of each haul, with the inbox columns in ``extra_cols``.

    Haulers reuse ticket numbers, so tickets with the same lease, tank and number are versions of
    one haul only while consecutive dates are within the matching band. ``corrected`` indicates
    whether the net volume ever changed. Versions are pre-aggregated per day so that bulk resends
    do not skew a single task.
    """
    has_ticket_key = (
        is_not_blank("lease_number")
        & is_not_blank("tank_number")
        & is_not_blank("ticket_number")
    )
    tickets = inbox.filter(
        has_loadable_type(config) & F.isnotnull("ticket_ts") & has_ticket_key
    )
    tickets = with_match_keys(tickets).withColumn(
        "net_barrels", parse_decimal("net_barrels")
    )

    version = F.struct(
        "received_ts", "record_id", "ticket_ts", "net_barrels", *extra_cols
    )
    net_struct = F.struct("net_barrels")  # Wrap in a struct for null-safe comparison.
    daily_versions = tickets.groupBy(
        *SITE_KEY,
        normalize_text("ticket_number").alias("ticket"),
        F.to_date("ticket_ts").alias("day"),
    ).agg(
        F.max(version).alias("latest"),
        F.count("*").alias("versions"),
        F.min(net_struct).alias("least"),
        F.max(net_struct).alias("most"),
    )
    ticket_key = [*SITE_KEY, "ticket"]
    hauls = (
        with_session_id(
            daily_versions, ticket_key, "day", "day", config.match_band_days
        )
        .groupBy(*ticket_key, "spell")
        .agg(
            F.max("latest").alias("latest"),
            F.sum("versions").alias("versions"),
            (F.min("least") != F.max("most")).alias("corrected"),
        )
    )
    latest_cols = [
        f"latest.{name}" for name in ("ticket_ts", "net_barrels", *extra_cols)
    ]
    return hauls.select(
        "latest.record_id", *ticket_key, *latest_cols, "versions", "corrected"
    )


def _with_previous_haul(
    hauls: DataFrame, current_col: str, previous_col: str
) -> DataFrame:
    """Add the previous haul's id and ``previous_col`` per tank, dropping each tank's first haul."""
    timestamped = hauls.dropna(subset="open_ts").select(
        "record_id", *SITE_KEY, "open_ts", current_col, previous_col
    )
    lagged = with_previous_row(
        timestamped, SITE_KEY, ["open_ts", "record_id"], [previous_col]
    )
    subsequent_hauls = lagged.filter(F.isnotnull("previous"))
    return subsequent_hauls.withColumn(
        "previous_record_id", F.col("previous.record_id")
    )


def seal_custody_breaks(inbox: DataFrame) -> DataFrame:
    """Find missing or mismatched seals between consecutive hauls, which may indicate tampering."""
    hauls = _with_previous_haul(
        current_tickets(inbox, ("open_ts", "seal_off", "seal_on")),
        "seal_off",
        "seal_on",
    )
    expected_seal = F.col("previous.seal_on")
    found_seal = F.col("seal_off")
    issue = (
        F.when(~is_not_blank(expected_seal), "left_unsealed")
        .when(~is_not_blank(found_seal), "not_recorded")
        .when(normalize_text(expected_seal) != normalize_text(found_seal), "mismatch")
    )
    return hauls.select(
        "record_id",
        *SITE_KEY,
        "open_ts",
        "previous_record_id",
        expected_seal.alias("expected_seal"),
        found_seal.alias("found_seal"),
        issue.alias("issue"),
    ).dropna(subset="issue")


def meter_continuity(inbox: DataFrame) -> DataFrame:
    """Return metered hauls whose opening reading differs from the previous closing reading."""
    hauls = current_tickets(inbox, ("open_ts", "open_meter", "close_meter"))
    metered = hauls.filter((F.col("open_meter") > 0) & (F.col("close_meter") > 0))
    current_open = F.col("open_meter")
    previous_close = F.col("previous.close_meter")
    return (
        _with_previous_haul(metered, "open_meter", "close_meter")
        .filter(barrels_differ(current_open, previous_close))
        .select(
            "record_id",
            *SITE_KEY,
            "previous_record_id",
            previous_close.alias("previous_close"),
            "open_meter",
            (current_open - previous_close).alias("gap_barrels"),
            F.when(current_open > previous_close, "unticketed_flow")
            .otherwise("set_back")
            .alias("issue"),
        )
    )


def overlapping_hauls(inbox: DataFrame) -> DataFrame:
    """Return hauls that overlap in time with others at the same tank, with the overlap count.

    Two running counts over each tank's events avoid a self-join. A haul's overlap count is the
    number of hauls opened before it closed, minus those closed by the time it opened, minus itself.
    """
    hauls = current_tickets(inbox, ("open_ts", "close_ts")).filter("open_ts < close_ts")
    haul_cols = ["record_id", *SITE_KEY, "open_ts", "close_ts"]
    is_open_event = F.col("opens")
    events = hauls.selectExpr(
        *haul_cols, "stack(2, true, open_ts, false, close_ts) AS (opens, at)"
    )
    # Close events sort first on ties, so back-to-back hauls do not count as overlapping.
    running_counts = with_running_aggregates(
        events,
        SITE_KEY,
        ["at", "opens", "record_id"],
        opened=running_sum(is_open_event.cast("int")),
        closed=running_sum((~is_open_event).cast("int")),
    )
    overlap_count = (
        F.sum(F.when(is_open_event, -F.col("closed")).otherwise(F.col("opened"))) - 1
    )
    return (
        running_counts.groupBy(*haul_cols)
        .agg(overlap_count.alias("overlap_count"))
        .filter("overlap_count > 0")
    )
