"""Jobs that run a load against stored tables: once, on a schedule, as a backfill or as a dry run.

A run never modifies its input. Its output folder holds the rewritten partitions of the four changed
tables and three audit tables (``staged``, ``quarantine`` and ``update_problems``), and references
all other data in place, so it can serve as the input of the next run.

The first run on unpartitioned tables partitions the ledger, daily table and seals by week, and
separates pending tickets from the rest. Later runs rewrite only the pending tickets and the weeks
they affect.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import MAPPED, STANDARD_CONFIG, LoadConfig
from haulbook.distributed.concurrent import run_concurrently
from haulbook.distributed.merge import ACTION_COL
from haulbook.operators.charts import VolumeConverter, volume_converter_name
from haulbook.operators.daily import SET_BY_COL
from haulbook.operators.inbox import reopen_month
from haulbook.operators.seals import RETIRED
from haulbook.plans.load import Load, list_problems, write_staged_batch
from haulbook.sources import files
from haulbook.sources.schemas import (
    BOOKED_TABLES,
    BOOKING_DATE_COLUMNS,
    SCHEMAS,
    validate_schema,
)
from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.snapshots import (
    PART,
    Snapshot,
    SnapshotWriter,
    find_committed_run,
    open_snapshot,
)
from haulbook.sources.tables import Tables, read_tables
from haulbook.sources.weeks import (
    repartition_by_week,
    needs_weekly_repartition,
    get_week_label,
)

_PENDING, _SETTLED = "pending", "settled"


class LoadRejectedError(RuntimeError):
    """Raised when a strict load fails validation. No table is modified."""


@dataclass(frozen=True)
class PreflightResult:
    """The result of a dry run. ``problems`` has one row per ticket, tank and problem."""

    problems: DataFrame

    @property
    def passed(self) -> bool:
        """Whether a strict load would pass validation."""
        return self.problems.isEmpty()

    def raise_if_failed(self) -> None:
        """Raise ``LoadRejectedError`` with a count per problem type if there are any problems."""
        counts = sorted(self.problems.groupBy("problem").count().collect())
        if counts:
            raise LoadRejectedError(
                ", ".join(f"{count} x {problem}" for problem, count in counts)
            )


def preflight(
    tables: Tables, run_time: datetime, config: LoadConfig = STANDARD_CONFIG
) -> PreflightResult:
    """Dry-run a load through the ledger merge and report problems without modifying any table."""
    load = Load(tables, run_time, config)
    problems = list_problems(load.quarantine(), load.update_problems())
    return PreflightResult(materialize(problems, "preflight"))


def begin_load(
    tables: Tables,
    writer: SnapshotWriter,
    run_time: datetime,
    config: LoadConfig,
    charts: VolumeConverter | None = None,
) -> Load:
    """Validate every table that the load will read, then write its staged batch."""
    is_unused = {
        "crosswalk": MAPPED not in config.routes,
        "strapping": charts is not None,
    }
    required_tables = [name for name in SCHEMAS if not is_unused.get(name)]
    run_concurrently(
        writer.spark, *[partial(tables.__getitem__, name) for name in required_tables]
    )
    staged = write_staged_batch(tables, config, partial(writer.write, "staged"))
    return Load(tables, run_time, config, staged, charts)


def prune_to_affected_weeks(load: Load, writer: SnapshotWriter) -> Load:
    """Restrict the load to its affected weeks and remove those weeks from the writer's manifest."""
    tasks = [
        partial(writer.take_out, name, partial(load.weeks_concerned, name))
        for name in BOOKED_TABLES
    ]
    return load.on(**dict(zip(BOOKED_TABLES, run_concurrently(writer.spark, *tasks))))


def _with_part_column(load: Load, name: str, df: DataFrame) -> DataFrame:
    if date_col := BOOKING_DATE_COLUMNS.get(name):
        dates = (
            load.tables[name].select(date_col).union(load.staged.select("record_date"))
        )
        return (
            repartition_by_week(df, date_col)
            if needs_weekly_repartition(dates)
            else df.withColumn(PART, get_week_label(date_col))
        )
    status_partition = F.when(
        F.col("record_status") == codes.PENDING, _PENDING
    ).otherwise(_SETTLED)
    return df.withColumn(PART, status_partition)


def write_tables(
    load: Load, writer: SnapshotWriter, in_parts: bool = True
) -> DataFrame:
    """Append all load outputs to the writer's tables. The inbox is written last and returned.

    The caller must commit. The load cannot be reused, as its intermediate results are freed. Strict
    mode checks only this load's problems, not those the writer inherited. The ledger is written
    first, so a run that fails there does not go on to write tables that will never be read.

    Args:
        in_parts: Whether to partition the tables so later runs can replace individual partitions.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return writer.append(
            name, _with_part_column(load, name, df) if in_parts else df
        )

    def write_reports() -> DataFrame:
        return list_problems(
            writer.append("quarantine", load.quarantine()),
            writer.append("update_problems", load.update_problems()),
        )

    initial_writes = [
        lambda: write_table("run_tickets", load.ledger().drop(ACTION_COL))
    ]
    remaining_writes = [
        lambda: write_table("tank_daily", load.daily().drop(SET_BY_COL)),
        lambda: write_table("seals", load.seals().drop(ACTION_COL, RETIRED)),
    ]
    with scratch_scope(writer.spark):
        if load.config.strict:
            PreflightResult(write_reports()).raise_if_failed()
        else:
            initial_writes.append(write_reports)
        run_concurrently(writer.spark, *initial_writes)
        run_concurrently(writer.spark, *remaining_writes)
        return write_table("inbox", load.inbox())


def build_run_details(
    source: str, run_time: datetime, config: LoadConfig
) -> dict[str, str]:
    """Build the snapshot metadata that distinguishes a restart from a different run."""
    return {"input": source, "run_time": run_time.isoformat(), "config": repr(config)}


def build_folder_run_details(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    config: LoadConfig,
) -> dict[str, str]:
    """Call ``build_run_details`` after checking that the input and output folders differ."""
    source = files.qualify_path(spark, input_folder)
    if files.qualify_path(spark, output_folder) == source:
        raise ValueError(
            f"a job cannot write into its own input folder: {input_folder}"
        )
    return build_run_details(source, run_time, config)


def run_load(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
    reload_month: date | None = None,
    on_written: Callable[[str], None] | None = None,
    charts: VolumeConverter | None = None,
) -> Snapshot:
    """Load pending tickets from ``input_folder`` and commit the new tables to ``output_folder``.

    The job is idempotent. After a failure, a retry with the same arguments restarts from the
    unmodified input, so no ticket is lost or applied twice. After a successful run it is a no-op.

    Args:
        reload_month: Also reload the processed tickets that were hauled in this date's month.
        on_written: Callback invoked with each table's name as soon as it is written.
        charts: Custom gauge-to-barrels converter. If set, the strapping table is not required.
    """
    details = build_folder_run_details(
        spark, input_folder, output_folder, run_time, config
    )
    details["reload_month"] = f"{reload_month:%Y-%m}" if reload_month else ""
    details["volumes"] = volume_converter_name(charts)
    if committed_run := find_committed_run(spark, output_folder, details):
        return committed_run
    tables = read_tables(spark, input_folder)
    writer = SnapshotWriter(spark, output_folder, tables.locations, on_written)
    if reload_month:
        tickets = reopen_month(
            validate_schema("inbox", writer.take_out("inbox")), reload_month
        )
    else:
        tickets = writer.take_out("inbox", lambda: [_PENDING])
    load = begin_load(tables.replace(inbox=tickets), writer, run_time, config, charts)
    write_tables(prune_to_affected_weeks(load, writer), writer)
    return writer.commit(details)


def run_schedule(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_times: Sequence[datetime],
    config: LoadConfig = STANDARD_CONFIG,
    charts: VolumeConverter | None = None,
) -> list[Snapshot]:
    """Run one load per run time, using each run's output as the next run's input.

    Each run loads only the tickets received by its run time, except the last, which has no cutoff.
    Completed runs are skipped, so an interrupted schedule resumes where it left off.
    """
    runs = []
    for run_time in sorted(run_times):
        cutoff = None if run_time == max(run_times) else run_time
        folder = f"{output_folder}/run-{run_time:%Y%m%dT%H%M%S}"
        run_config = replace(config, received_before=cutoff)
        runs.append(
            run_load(spark, input_folder, folder, run_time, run_config, charts=charts)
        )
        input_folder = folder
    return runs


def read_current_tables(
    spark: SparkSession, input_folder: str, output_folder: str
) -> Tables:
    """Read a consistent set of tables: the run's input until it commits, then its output."""
    is_committed = open_snapshot(spark, output_folder) is not None
    return read_tables(spark, output_folder if is_committed else input_folder)
