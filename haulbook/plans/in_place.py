"""In-place loads on catalog tables, so readers see the results under the same table names."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.concurrent import run_concurrently
from haulbook.distributed.sieve import BloomFilter
from haulbook.operators.charts import VolumeConverter, volume_converter_name
from haulbook.plans.jobs import begin_load, build_run_details, write_tables
from haulbook.plans.load import Load
from haulbook.session import setting
from haulbook.sources.schemas import BOOKED_TABLES, BOOKING_DATE_COLUMNS, SCHEMAS
from haulbook.sources.scratch import materialize
from haulbook.sources.snapshots import (
    Snapshot,
    SnapshotWriter,
    find_committed_run,
    open_snapshot,
    publish_once,
)
from haulbook.sources.tables import Tables, read_named_tables
from haulbook.sources.weeks import get_week_label, weeks_near

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def create_catalog_tables(
    spark: SparkSession,
    tables: Tables,
    names: Mapping[str, str],
    folder: str | None = None,
    by_day: bool = False,
) -> None:
    """Save copies of the eight tables to the catalog, stored in ``folder`` or in the warehouse.

    Args:
        by_day: Partition the ledger, daily table and seals by date, so loads can prune historical
            partitions. The catalog then lists the partition column last.
    """

    def create_table(name: str) -> None:
        options = {"path": f"{folder}/{name}"} if folder else {}
        partition_col = BOOKING_DATE_COLUMNS.get(name) if by_day else None
        tables[name].write.saveAsTable(
            names[name], format="parquet", partitionBy=partition_col, **options
        )

    run_concurrently(spark, *[partial(create_table, name) for name in SCHEMAS])


def load_in_place(
    spark: SparkSession,
    names: Mapping[str, str],
    work_folder: str,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
    charts: VolumeConverter | None = None,
) -> Snapshot:
    """Load the pending tickets and overwrite the four changed tables.

    A table cannot be overwritten while it is being read, so the full result is first committed
    as files in ``work_folder``; no staging table is registered in the catalog. A run that fails
    during the overwrite resumes from those files on restart, rather than reapplying the same
    tickets to a partially updated ledger. Concurrent writes are not allowed during the overwrite.

    If the ledger, daily table or seal history is partitioned by its date column, only the weeks
    affected by the batch are rewritten. Spark can only overwrite other tables in full.

    Args:
        charts: Custom gauge-to-barrels converter. If set, the strapping table is not required.
    """
    details = build_run_details(repr(sorted(names.items())), run_time, config)
    details["volumes"] = volume_converter_name(charts)
    result = find_committed_run(spark, work_folder, details)
    if result is None:
        writer = SnapshotWriter(spark, work_folder)
        load = begin_load(
            read_named_tables(spark, names), writer, run_time, config, charts
        )
        partitions = {
            name: _get_affected_partitions(load, name)
            for name in _list_date_partitioned_tables(spark, names)
        }
        write_tables(load.on(**partitions), writer, in_parts=False)
        result = writer.commit(details)
    publish_once(spark, work_folder, partial(_publish, result, names, work_folder))
    return result


def _list_date_partitioned_tables(
    spark: SparkSession, names: Mapping[str, str]
) -> list[str]:
    def get_partition_columns(name: str) -> list[str]:
        columns = spark.catalog.listColumns(names[name])
        return [column.name.lower() for column in columns if column.isPartition]

    return [
        name
        for name, date_col in BOOKING_DATE_COLUMNS.items()
        if get_partition_columns(name) == [date_col]
    ]


def _get_affected_partitions(load: Load, name: str) -> DataFrame:
    """Return affected partitions, including insert-only ones, since each is overwritten in full."""
    weeks = load.weeks_concerned(name) | weeks_near(load.staged, "record_date")
    return load.tables[name].filter(
        get_week_label(BOOKING_DATE_COLUMNS[name]).isin(*weeks)
    )


def _publish(result: Snapshot, names: Mapping[str, str], work_folder: str) -> None:
    def overwrite_table(name: str, df: DataFrame) -> None:
        df.write.insertInto(names[name], overwrite=True)

    def overwrite_tables(tables: Collection[str]) -> None:
        run_concurrently(
            result.spark,
            *[partial(overwrite_table, name, result[name]) for name in tables],
        )

    partitioned_tables = _list_date_partitioned_tables(result.spark, names)
    with setting(result.spark, _OVERWRITE_MODE, "dynamic"):
        overwrite_tables(partitioned_tables)
    with setting(result.spark, _OVERWRITE_MODE, "static"):
        overwrite_tables(set(BOOKED_TABLES) - set(partitioned_tables))
        overwrite_table(
            "inbox", _reconcile_inbox(result["inbox"], names["inbox"], work_folder)
        )


def _reconcile_inbox(
    updated_inbox: DataFrame, table: str, work_folder: str
) -> DataFrame:
    """Add the tickets that arrived and drop those that were purged since the inbox was read.

    Both sets are persisted first so they survive a failure during the overwrite. Such a failure can
    leave the table empty, so only tickets missing before the first attempt count as purged.
    """
    spark = updated_inbox.sparkSession
    spark.catalog.refreshTable(table)
    current_inbox = spark.table(table)
    ids = updated_inbox.selectExpr("record_id", "false AS new").union(
        current_inbox.selectExpr("record_id", "true")
    )
    presence_flags = ids.groupBy("record_id").agg(
        F.min("new").alias("new"), F.max("new").alias("present")
    )
    unmatched_ids = materialize(
        presence_flags.filter("new OR NOT present"), "one-sided"
    )

    def persist_purged_ids() -> DataFrame:
        snapshot = open_snapshot(spark, f"{work_folder}/purged")
        if snapshot is None:
            writer = SnapshotWriter(spark, f"{work_folder}/purged")
            writer.write("ids", unmatched_ids.filter("NOT new").select("record_id"))
            snapshot = writer.commit()
        return snapshot["ids"]

    def persist_new_tickets() -> DataFrame:
        # Find the few new IDs first, so their rows can be fetched without shuffling the full inbox.
        new_ids = unmatched_ids.filter("new").select("record_id")
        folder = f"{work_folder}/arrivals"
        new_rows = BloomFilter(new_ids).join(
            current_inbox, new_ids, ["record_id"], "semi"
        )
        new_rows.write.mode("append").parquet(folder)
        return (
            spark.read.schema(updated_inbox.schema)
            .parquet(folder)
            .dropDuplicates(["record_id"])
        )

    purged_ids, new_tickets = run_concurrently(
        spark, persist_purged_ids, persist_new_tickets
    )
    return (
        BloomFilter(purged_ids)
        .join(updated_inbox, purged_ids, ["record_id"], "anti")
        .unionByName(new_tickets)
    )
