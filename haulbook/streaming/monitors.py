"""Live views of the ticket feed. Results are independent of arrival order and batch boundaries.

Spark pre-aggregates each batch before updating the state, so a hot key (tank, lease or submitter)
costs one state row per task, not one per ticket.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DIRECT, MAPPED, STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.distributed.ordered import as_of_join, with_session_id
from haulbook.functions.dates import timestamp_ntz_literal
from haulbook.functions.gauges import gauge_from_quarters
from haulbook.functions.numbers import parse_decimal
from haulbook.functions.ordering import record_sort_key
from haulbook.functions.text import normalize_text, is_not_blank
from haulbook.operators.charts import Charts
from haulbook.operators.daily import TANK_DAY_KEY
from haulbook.operators.inbox import is_well_formed
from haulbook.operators.matching import SITE_KEY, has_loadable_type, with_match_keys
from haulbook.operators.staging import stage_batch
from haulbook.sources.snapshots import SnapshotWriter
from haulbook.sources.tables import Tables
from haulbook.sources.weeks import repartition_by_week, get_week_label, weeks_near
from haulbook.streaming.sinks import (
    BatchLog,
    CopyOnWriteTable,
    MergeOnReadTable,
    LiveView,
)

# Columns that describe a submission rather than the haul.
_METADATA_COLUMNS = ("record_id", "record_status", "received_ts")

_LATENESS_THRESHOLD = timedelta(hours=48)
_SESSION_GAP = timedelta(hours=2)
_MAX_SEAL_SERVICE_PERIOD = timedelta(days=14)

_SEAL_KEY = (*SITE_KEY, "seal")


def _to_interval(length: timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(int(length.total_seconds())))


def _build_upsert_view(
    updates: DataFrame, folder: str, keys: tuple[str, ...]
) -> LiveView:
    table = MergeOnReadTable(BatchLog(updates.sparkSession, folder), keys)
    return LiveView(table.log.writer(updates, table.upsert), table.read)


def daily_volume(
    tickets: DataFrame,
    tables: Tables,
    folder: str,
    config: LoadConfig = STANDARD_CONFIG,
) -> LiveView:
    """Aggregate incoming tickets and barrels per tank and accounting day, before they are booked."""
    staged = stage_batch(tables.replace(inbox=tickets), config).dropna(
        subset="record_date"
    )
    totals = staged.groupBy(*TANK_DAY_KEY).agg(
        F.count_if(F.col("route") == DIRECT).alias("direct_tickets"),
        F.count_if(F.col("route") == MAPPED).alias("mapped_tickets"),
        F.sum("net_barrels").alias("net_barrels"),
    )
    table = CopyOnWriteTable(
        BatchLog(tickets.sparkSession, folder), TANK_DAY_KEY, day="record_date"
    )
    return LiveView(table.log.writer(totals, table.upsert), table.read)


def tank_levels(
    tickets: DataFrame,
    tables: Tables,
    folder: str,
    as_of: datetime | None = None,
    config: LoadConfig = STANDARD_CONFIG,
) -> LiveView:
    """Track each tank's level, stock and seal after its latest haul.

    Future-dated hauls are ignored as typos, since they would mask all valid readings. The cutoff is
    ``as_of`` if given, otherwise the processing time of each batch.
    """
    cutoff_ts = timestamp_ntz_literal(as_of) if as_of else F.localtimestamp()
    height = gauge_from_quarters("close").total_inches
    readings = stage_batch(tables.replace(inbox=tickets), config).filter(
        (F.col("ticket_ts") <= cutoff_ts) & F.isnotnull(height)
    )
    reading = F.struct(
        "ticket_ts",
        record_sort_key("record_id").alias("tie_break"),
        "record_id",
        "record_date",
        "seal_on",
        height.alias("close_height"),
    )
    latest_per_tank = readings.groupBy("tank_id").agg(
        F.max(reading).alias("latest"), F.count("*").alias("readings")
    )
    charts = Charts(tables["strapping"])
    table = CopyOnWriteTable(BatchLog(tickets.sparkSession, folder), ["tank_id"])
    output_cols = [
        "record_id",
        "ticket_ts",
        "seal_on",
        "close_height",
        "close_barrels",
        "readings",
    ]

    def upsert_levels(
        updates: DataFrame, batch_id: int, writer: SnapshotWriter
    ) -> None:
        levels = charts.tank_volume(
            updates.select("*", "latest.*"), close_barrels="close_height"
        )
        table.upsert(levels.select("tank_id", *output_cols), batch_id, writer)

    return LiveView(table.log.writer(latest_per_tank, upsert_levels), table.read)


def deduplicate_tickets(tickets: DataFrame, folder: str) -> LiveView:
    """Keep each distinct ticket's first submission, with its submission count and last received time.

    State is keyed by a SHA-256 digest of the ticket's content, so it stays small regardless of
    string length. Adding 0 to doubles makes -0.0 and 0.0 hash to the same value.
    """
    content_cols = [
        (F.col(name) + 0).alias(name) if dtype == "double" else name
        for name, dtype in tickets.dtypes
        if name not in _METADATA_COLUMNS
    ]
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*content_cols), json_options), 256)
    ).alias("digest")
    nulls_last = F.isnull("received_ts").alias("undated")
    submission = F.struct(
        nulls_last, "received_ts", "record_id", "ticket_number", "tank_number"
    )
    deduplicated = tickets.groupBy(digest).agg(
        F.min(submission).alias("first"),
        F.count("*").alias("copies"),
        F.max("received_ts").alias("last_received_ts"),
    )
    first_cols = [
        "first.record_id",
        "first.ticket_number",
        "first.tank_number",
        "first.received_ts",
    ]
    view = _build_upsert_view(deduplicated, folder, ("digest",))
    return LiveView(
        view.writer,
        lambda: view.read().select(*first_cols, "copies", "last_received_ts"),
    )


def arrival_windows(tickets: DataFrame, folder: str) -> LiveView:
    """Count received, late and malformed tickets per submitter over sliding 24-hour windows."""
    # Compute the flags before the sliding window expands each ticket into four rows.
    flagged = tickets.select(
        "received_ts",
        normalize_text("submitter").alias("sender"),
        (
            F.col("received_ts")
            > F.col("ticket_ts") + _to_interval(_LATENESS_THRESHOLD)
        ).alias("late"),
        (~is_well_formed()).alias("malformed"),
    )
    counts = {
        "tickets": F.count("*"),
        "late_tickets": F.count_if("late"),
        "malformed_tickets": F.count_if("malformed"),
    }
    windows = (
        flagged.groupBy("sender", F.window("received_ts", "24 hours", "6 hours"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select("sender", F.col("window.start").alias("window_start"), *counts)
    )
    return _build_upsert_view(windows, folder, ("sender", "window_start"))


def haul_sessions(
    tickets: DataFrame, folder: str, config: LoadConfig = STANDARD_CONFIG
) -> LiveView:
    """Group each lease's hauls into sessions of continuous truck activity.

    Spark's session windows would sort all of a lease's tickets in one task. Instead, state is aggregated
    per lease and tumbling window. Window length equals the session gap, so a window's tickets always
    share a session. Merging adjacent windows on read gives the sessions and lets a late ticket bridge two.
    """
    hauls = tickets.filter(has_loadable_type(config) & is_not_blank("lease_number"))
    window = F.window("open_ts", f"{_SESSION_GAP.total_seconds():.0f} seconds")
    windows = hauls.groupBy(normalize_text("lease_number").alias("lease"), window).agg(
        F.min("open_ts").alias("first_open"),
        F.max("open_ts").alias("last_open"),
        F.count("*").alias("tickets"),
        F.sum(parse_decimal("net_barrels")).alias("net_barrels"),
    )
    view = _build_upsert_view(windows, folder, ("lease", "window"))

    def read_sessions() -> DataFrame:
        gap = _to_interval(_SESSION_GAP)
        sessionized = with_session_id(
            view.read(), ["lease"], "first_open", "last_open", gap
        )
        sessions = sessionized.groupBy("lease", "spell").agg(
            F.min("first_open").alias("first_open"),
            F.max("last_open").alias("last_open"),
            F.sum("tickets").alias("tickets"),
            F.sum("net_barrels").alias("net_barrels"),
        )
        return sessions.drop("spell")

    return LiveView(view.writer, read_sessions)


def seal_handovers(tickets: DataFrame, folder: str) -> LiveView:
    """Match each ticket that installed a seal to the next one that removed it, in any arrival order.

    A stream-stream join would pair every installation of a reused seal number with every removal.
    Instead, each batch appends its seal events to a log partitioned by week. An as-of join then
    rematches only that batch's seals, in only the weeks within the maximum service period of its events.
    """
    table = MergeOnReadTable(BatchLog(tickets.sparkSession, folder), ["record_id"])
    day = F.to_date("open_ts")
    max_days = _MAX_SEAL_SERVICE_PERIOD.days

    def upsert_handovers(
        sightings: DataFrame, batch_id: int, writer: SnapshotWriter
    ) -> None:
        events = writer.append("sightings", repartition_by_week(sightings, day))
        # max_days is a whole number of weeks, so scan_weeks covers every removal for install_weeks.
        install_weeks = weeks_near(events, day, before=max_days)
        scan_weeks = weeks_near(events, day, max_days, max_days)
        pruned = (
            writer.pending()
            .locations["sightings"]
            .only(lambda part: part.label in scan_weeks)
        )
        history = pruned.read(writer.spark).filter(
            ~F.col("fitted") | get_week_label(day).isin(*install_weeks)
        )
        affected_events = skew_join(
            history, events.select(*_SEAL_KEY).distinct(), _SEAL_KEY, "semi"
        )
        table.upsert(_handovers(affected_events), batch_id, writer)

    return LiveView(
        table.log.writer(_extract_seal_events(tickets), upsert_handovers), table.read
    )


def _extract_seal_events(tickets: DataFrame) -> DataFrame:
    """Explode each ticket into one row for the seal installed (``fitted``) and one for the seal removed."""
    has_site_and_time = (
        is_not_blank("lease_number")
        & is_not_blank("tank_number")
        & F.isnotnull("open_ts")
    )
    seals = F.create_map(
        F.lit(True), normalize_text("seal_on"), F.lit(False), normalize_text("seal_off")
    )
    events = with_match_keys(tickets.filter(has_site_and_time)).select(
        "record_id", "open_ts", *SITE_KEY, F.explode(seals).alias("fitted", "seal")
    )
    return events.filter(F.col("seal") != "")


def _handovers(sightings: DataFrame) -> DataFrame:
    removal = F.struct("open_ts", "record_id").alias("removal")
    removals = sightings.filter(~F.col("fitted")).select(*_SEAL_KEY, removal)
    installs = sightings.filter("fitted")
    install_ts = F.col("open_ts")
    paired = as_of_join(
        installs,
        removals,
        _SEAL_KEY,
        install_ts,
        "removal",
        forward=True,
        inclusive=False,
    )
    within_service_period = F.col("removal.open_ts") <= install_ts + _to_interval(
        _MAX_SEAL_SERVICE_PERIOD
    )
    return paired.filter(within_service_period).select(
        "record_id",
        "seal",
        F.col("removal.record_id").alias("removed_by"),
        install_ts.alias("fitted_ts"),
        F.col("removal.open_ts").alias("removed_ts"),
    )
