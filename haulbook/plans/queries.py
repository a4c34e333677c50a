"""Named queries that run end-to-end loads on a folder of tables.

Each query writes to a scratch folder, leaves its input unchanged, and returns rows read back from
its output. To keep the written tables, pass an output folder to the query or its underlying job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.config import (
    AS_OF,
    CORRECTED_CONFIG,
    DIRECT_ONLY_CONFIG,
    MAPPED_ONLY_CONFIG,
    LoadConfig,
)
from haulbook.distributed.concurrent import run_concurrently
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import ACTION_COL
from haulbook.functions.accounting import is_writable
from haulbook.models.tank_factor import volumes_by_factor
from haulbook.operators.charts import VolumeConverter
from haulbook.operators.daily import SET_BY_COL, TANK_DAY_KEY
from haulbook.plans.by_day import DatePartitionedLedger, publish_and_report
from haulbook.plans.changes import summarize_changes, export_changes
from haulbook.plans.controls import (
    compute_control_totals,
    count_lookup_misses,
    get_ticket_routes,
)
from haulbook.plans.in_place import create_catalog_tables, load_in_place
from haulbook.plans.jobs import read_current_tables, preflight, run_load, run_schedule
from haulbook.plans.load import Load
from haulbook.plans.repairs import void_duplicates
from haulbook.sources.schemas import SCHEMAS
from haulbook.sources.scratch import new_scratch_path
from haulbook.sources.snapshots import SnapshotWriter
from haulbook.sources.tables import read_named_tables, read_tables

SCHEDULE = (datetime(2024, 5, 10), datetime(2024, 5, 20), AS_OF)
BACKFILL_MONTH = date(2024, 4, 1)


def load_tickets(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the load and return every ticket with its new status and matching route."""
    result = run_load(spark, folder, new_scratch_path(spark, "load"), run_time)
    return get_ticket_routes(result["inbox"], result["staged"])


def _write_one_table(
    spark: SparkSession, **builders: Callable[[], DataFrame]
) -> DataFrame:
    """Commit one table (the first builder) with its reports, and return the written table."""
    writer = SnapshotWriter(spark, new_scratch_path(spark, "load"))
    write_tasks = [
        lambda name=name: writer.write(name, builders[name]()) for name in builders
    ]
    table, *_ = run_concurrently(spark, *write_tasks)
    writer.commit()
    return table


def load_tickets_ledger(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Write the post-load ledger and return it with each row's merge action."""
    load = Load(read_tables(spark, folder), run_time)
    ledger = _write_one_table(
        spark,
        run_tickets=load.ledger,
        quarantine=load.quarantine,
        update_problems=load.update_problems,
    )
    return ledger.select(*SCHEMAS["run_tickets"], ledger[ACTION_COL].alias("action"))


def load_tickets_daily(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Write the post-load daily table and return it with the route that updated each row."""
    load = Load(read_tables(spark, folder), run_time)
    daily = _write_one_table(spark, tank_daily=load.daily, quarantine=load.quarantine)
    return daily.select(*SCHEMAS["tank_daily"], daily[SET_BY_COL].alias("set_by"))


def load_tickets_seals(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Write and return the post-load seal history."""
    load = Load(read_tables(spark, folder), run_time)
    seals = _write_one_table(spark, seals=load.seals, quarantine=load.quarantine)
    return seals.select(*SCHEMAS["seals"])


def _load_and_compute_totals(
    spark: SparkSession, folder: str, run_time: datetime, **options
) -> DataFrame:
    result = run_load(
        spark, folder, new_scratch_path(spark, "load"), run_time, **options
    )
    return compute_control_totals(result, result["staged"])


def load_direct(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load only tickets matched directly by tank number and return control totals per tank."""
    return _load_and_compute_totals(spark, folder, run_time, config=DIRECT_ONLY_CONFIG)


def load_mapped(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load tickets using only the crosswalk route and return control totals per tank."""
    return _load_and_compute_totals(spark, folder, run_time, config=MAPPED_ONLY_CONFIG)


def load_with_corrections(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the load with all four corrections enabled and return control totals per tank."""
    return _load_and_compute_totals(spark, folder, run_time, config=CORRECTED_CONFIG)


def load_with_site_volume(
    spark: SparkSession,
    folder: str,
    run_time: datetime = AS_OF,
    output: str | None = None,
    converter: VolumeConverter | None = None,
) -> DataFrame:
    """Run the load with a custom volume converter instead of charts and return daily inventory.

    The default converter uses each tank's barrels per inch, fitted to the pre-load ledger.
    """
    tables = read_tables(spark, folder)
    converter = converter or volumes_by_factor(tables["run_tickets"])
    result = run_load(
        spark,
        folder,
        output or new_scratch_path(spark, "load"),
        run_time,
        charts=converter,
    )
    volume_cols = ("beginning_oil", "ending_oil", "total_runs_oil", "production_oil")
    closing_tickets = Load(tables, run_time, staged=result["staged"]).closing_tickets()
    closing_routes = closing_tickets.selectExpr(*TANK_DAY_KEY, f"route AS {SET_BY_COL}")
    daily = skew_join(
        result["tank_daily"], closing_routes, TANK_DAY_KEY, "left", where=is_writable()
    )
    return daily.select(*TANK_DAY_KEY, *volume_cols, daily[SET_BY_COL].alias("set_by"))


def load_with_collation(
    spark: SparkSession,
    folder: str,
    run_time: datetime = AS_OF,
    output: str | None = None,
    case_sensitive: bool = True,
) -> DataFrame:
    """Run the load, case-sensitive by default, and return control totals and lookup misses."""
    config = LoadConfig(case_sensitive=case_sensitive)
    result = run_load(
        spark, folder, output or new_scratch_path(spark, "load"), run_time, config
    )
    return compute_control_totals(result, result["staged"]).join(
        count_lookup_misses(result, config), "tank_id"
    )


def void_duplicate_bookings(
    spark: SparkSession,
    folder: str,
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Void duplicate ledger rows and return the corrected run volumes for the affected days."""
    result = void_duplicates(
        spark, folder, output or new_scratch_path(spark, "repair"), run_time
    )
    updated_flag = F.lit(True).alias("daily_updated")
    daily = (
        result["tank_daily"]
        .filter(is_writable())
        .select(*TANK_DAY_KEY, updated_flag, "production_oil")
    )
    return (
        result["voided_days"]
        .join(daily, list(TANK_DAY_KEY), "left")
        .fillna({"daily_updated": False})
    )


def reload_month(
    spark: SparkSession,
    folder: str,
    run_time: datetime = AS_OF,
    month: date = BACKFILL_MONTH,
) -> DataFrame:
    """Reload a month's processed tickets along with pending ones and return control totals."""
    return _load_and_compute_totals(spark, folder, run_time, reload_month=month)


def load_scheduled_runs(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = SCHEDULE
) -> DataFrame:
    """Load tickets incrementally by arrival time and return control totals after the last run."""
    runs = run_schedule(spark, folder, new_scratch_path(spark, "schedule"), run_times)
    staged = reduce(DataFrame.unionByName, [run["staged"] for run in runs])
    return compute_control_totals(runs[-1], staged)


class _SimulatedFailure(Exception):
    """Failure injected into a load to test restart recovery."""


def load_after_stop(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Simulate a failure after the ledger write, rerun the load twice and return control totals.

    The first rerun must complete the job and the second must be a no-op.
    """

    def fail_after_ledger_write(table_name: str) -> None:
        if table_name == "run_tickets":
            raise _SimulatedFailure

    output = new_scratch_path(spark, "load")
    with suppress(_SimulatedFailure):
        run_load(spark, folder, output, run_time, on_written=fail_after_ledger_write)
    run_load(spark, folder, output, run_time)
    result = run_load(spark, folder, output, run_time)
    return compute_control_totals(
        read_current_tables(spark, folder, output), result["staged"]
    )


def load_named_tables(
    spark: SparkSession,
    folder: str,
    run_time: datetime = AS_OF,
    names: Mapping[str, str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Copy the tables into the catalog, load them in place and return control totals per tank.

    For tables already in the catalog, call ``load_in_place``.

    Args:
        names: Catalog name for each copy. Defaults to generated unique names.
        output: Folder for the copies and run records. If omitted, the copies share the catalog's
            lifetime: they are stored in its warehouse, or in scratch space if it is in-memory.
    """
    prefix = f"haulbook_{uuid.uuid4().hex[:12]}"
    names = names or {name: f"{prefix}_{name}" for name in SCHEMAS}
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        output = output or new_scratch_path(spark, "catalog")
    create_catalog_tables(spark, read_tables(spark, folder), names, output)
    work_folder = f"{output}/run" if output else new_scratch_path(spark, "load")
    result = load_in_place(spark, names, work_folder, run_time)
    return compute_control_totals(read_named_tables(spark, names), result["staged"])


def load_preflight(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Dry run: return the tickets that would fail a strict load, or no rows if it would pass."""
    return preflight(read_tables(spark, folder), run_time).problems


def publish_ledger_by_day(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load into a date-partitioned ledger copy and return daily totals, flagging rewritten days."""
    tables = read_tables(spark, folder)
    partitioned_ledger = DatePartitionedLedger.create(
        tables["run_tickets"], new_scratch_path(spark, "ledger-by-day")
    )
    return publish_and_report(
        partitioned_ledger, tables, new_scratch_path(spark, "publish"), run_time
    )


def export_load_changes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the load, write verified change sets and return their row counts per table."""
    before = read_tables(spark, folder)
    after = run_load(spark, folder, new_scratch_path(spark, "load"), run_time)
    changes = export_changes(before, after, new_scratch_path(spark, "changes"))
    return summarize_changes(before, changes, after)
