"""Repair job that voids duplicate bookings in stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.concurrent import run_concurrently
from haulbook.operators import repairs
from haulbook.operators.pruning import build_date_pruning_filter
from haulbook.plans.jobs import build_folder_run_details
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.snapshots import Snapshot, SnapshotWriter, find_committed_run
from haulbook.sources.tables import locate_tables, read_tables
from haulbook.sources.weeks import repartition_by_week, weeks_near

_REPAIRED_TABLES = ("run_tickets", "tank_daily")


def void_duplicates(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
) -> Snapshot:
    """Void duplicate ledger rows and correct the daily totals for the affected days.

    Like ``run_load``, this is idempotent, never modifies its input and rewrites only the affected
    weeks. The output includes a ``voided_days`` table and can be used as the next run's input.
    """
    run_details = build_folder_run_details(
        spark, input_folder, output_folder, run_time, config
    ) | {"job": "void"}
    if committed_run := find_committed_run(spark, output_folder, run_details):
        return committed_run
    tables = read_tables(spark, input_folder)
    full_ledger, _ = (tables[name] for name in _REPAIRED_TABLES)
    writer = SnapshotWriter(spark, output_folder, locate_tables(spark, input_folder))
    with scratch_scope(spark):
        duplicate_days = materialize(
            repairs.find_duplicate_days(full_ledger, config), "chains"
        )
        dates = duplicate_days.selectExpr("ledger_date AS record_date")
        date_filter = build_date_pruning_filter(dates, 0)
        select_weeks = partial(weeks_near, dates, "record_date")
        ledger, daily = (
            writer.take_out(name, select_weeks) for name in _REPAIRED_TABLES
        )

        def write_repaired_table(
            name: str, existing: DataFrame, updated: DataFrame
        ) -> None:
            merged = existing.filter(~date_filter).unionByName(
                updated.drop(repairs.VOIDED_NOW)
            )
            writer.append(name, repartition_by_week(merged, "record_date"))

        repaired_ledger = repairs.void_surplus(
            ledger.filter(date_filter), duplicate_days, run_time, config
        )
        voided_days = writer.write("voided_days", repairs.voided_days(repaired_ledger))
        repaired_daily = repairs.correct_runs(
            daily.filter(date_filter), voided_days, run_time, config
        )
        run_concurrently(
            spark,
            partial(write_repaired_table, "run_tickets", ledger, repaired_ledger),
            partial(write_repaired_table, "tank_daily", daily, repaired_daily),
        )
    return writer.commit(run_details)
