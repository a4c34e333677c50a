"""Run the entire load pipeline on each micro-batch of incoming tickets."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.operators.charts import VolumeConverter
from haulbook.plans.controls import get_ticket_routes
from haulbook.plans.jobs import begin_load, prune_to_affected_weeks, write_tables
from haulbook.sources.scratch import materialize
from haulbook.sources.snapshots import SnapshotWriter
from haulbook.sources.tables import Tables, locate_tables
from haulbook.streaming.sinks import BatchLog, LiveView


def continuous_load(
    tickets: DataFrame,
    input_folder: str,
    output_folder: str,
    clock: Callable[[], datetime] = datetime.now,
    config: LoadConfig = STANDARD_CONFIG,
    charts: VolumeConverter | None = None,
) -> LiveView:
    """Load each batch against the previous batch's snapshot, starting from the input tables.

    ``read_tables`` on the output folder returns the ledger, daily table and seals as of the latest
    batch, and an inbox of all tickets streamed so far. The view lists those tickets with their
    route and batch. Tickets that a batch leaves pending stay in the inbox for a later ``run_load``.
    The latest snapshot's ``quarantine`` and ``update_problems`` are also cumulative across batches.

    Only the first batch copies the tables. Later batches rewrite only the affected weekly partitions
    and share the rest with earlier snapshots, which avoids rewriting years of history.

    Args:
        clock: Returns the run time for each batch.
        charts: Custom gauge-to-barrels converter. If given, the strapping table is not required.
    """
    log = BatchLog(tickets.sparkSession, output_folder)
    initial_locations = locate_tables(tickets.sparkSession, input_folder)
    del initial_locations["inbox"]

    def load_batch(batch_df: DataFrame, batch_id: int, writer: SnapshotWriter) -> None:
        writer.inherit(initial_locations)
        tables = Tables(writer.pending().__getitem__).replace(
            inbox=materialize(batch_df, "batch")
        )
        load = begin_load(tables, writer, clock(), config, charts)
        inbox = write_tables(prune_to_affected_weeks(load, writer), writer)
        batch_number = F.lit(batch_id).cast("bigint")
        routes = get_ticket_routes(inbox, load.staged).withColumn(
            "batch_number", batch_number
        )
        writer.append("routes", routes)

    return LiveView(log.writer(tickets, load_batch), lambda: log.latest()["routes"])
