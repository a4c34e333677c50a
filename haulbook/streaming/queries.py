"""Named queries that replay a folder's inbox through the streaming jobs and return the final result.

For a live feed, build the same job on ``read_ticket_stream`` with a dedicated output folder, and
start its writer with any trigger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import AS_OF
from haulbook.sources.scratch import new_scratch_path
from haulbook.sources.tables import read_tables
from haulbook.streaming import monitors
from haulbook.streaming.feed import replay_inbox
from haulbook.streaming.load import continuous_load


def _replay_ticket_stream(spark: SparkSession, folder: str) -> DataFrame:
    return replay_inbox(
        read_tables(spark, folder)["inbox"], new_scratch_path(spark, "landing")
    )


def stream_load_tickets(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load the tickets in micro-batches and return each with its status, route and batch."""
    output = new_scratch_path(spark, "continuous-load")
    return continuous_load(
        _replay_ticket_stream(spark, folder), folder, output, lambda: run_time
    ).catch_up()


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return running totals of incoming tickets and barrels per tank and accounting day."""
    tables = read_tables(spark, folder)
    output = new_scratch_path(spark, "daily-volume")
    return monitors.daily_volume(
        _replay_ticket_stream(spark, folder), tables, output
    ).catch_up()


def stream_tank_levels(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return each tank's latest level, stock and seal, regardless of ticket arrival order."""
    tables = read_tables(spark, folder)
    output = new_scratch_path(spark, "tank-levels")
    return monitors.tank_levels(
        _replay_ticket_stream(spark, folder), tables, output, run_time
    ).catch_up()


def stream_drop_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate tickets resubmitted under new record ids, returning one row per distinct ticket."""
    output = new_scratch_path(spark, "resends")
    return monitors.deduplicate_tickets(
        _replay_ticket_stream(spark, folder), output
    ).catch_up()


def stream_arrival_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count received, late and malformed tickets per submitter over sliding 24-hour windows."""
    output = new_scratch_path(spark, "arrival-windows")
    return monitors.arrival_windows(
        _replay_ticket_stream(spark, folder), output
    ).catch_up()


def stream_haul_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each lease's hauls into sessions with a maximum gap of two hours."""
    output = new_scratch_path(spark, "haul-sessions")
    return monitors.haul_sessions(
        _replay_ticket_stream(spark, folder), output
    ).catch_up()


def stream_seal_handovers(spark: SparkSession, folder: str) -> DataFrame:
    """Match each ticket that installed a seal to the ticket that removed it within two weeks."""
    output = new_scratch_path(spark, "seal-handovers")
    return monitors.seal_handovers(
        _replay_ticket_stream(spark, folder), output
    ).catch_up()
