"""A ledger partitioned by accounting day, so a load overwrites only the partitions it changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import ACTION_COL, UNCHANGED
from haulbook.plans.load import Load
from haulbook.sources.scratch import materialize
from haulbook.sources.snapshots import SnapshotWriter, open_snapshot, publish_once
from haulbook.sources.tables import Tables


class DatePartitionedLedger:
    """A Parquet ledger partitioned by ``record_date``. Null dates get their own partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    @classmethod
    def create(cls, ledger: DataFrame, folder: str) -> DatePartitionedLedger:
        """Write a ledger to ``folder``, which must not already exist."""
        _day_writer(ledger).parquet(folder)
        return cls(ledger.sparkSession, folder, ledger.schema)

    def read(self) -> DataFrame:
        """Read the current ledger. Filters on ``record_date`` use partition pruning."""
        return self._spark.read.schema(self._schema).parquet(self._folder)

    def publish(self, merged_ledger: DataFrame, work_folder: str) -> None:
        """Write a ``Load.ledger`` result based on this ledger, overwriting only changed partitions.

        The new partitions are committed to ``work_folder`` before any is overwritten. After a
        failure, a retry with the same folder resumes from that snapshot and ignores
        ``merged_ledger``, which would now read a partially updated ledger; after success it is a
        no-op. The load's other tables depend on the old partitions, so write those tables first.
        """
        snapshot = open_snapshot(self._spark, work_folder)
        if snapshot is None:
            snapshot_writer = SnapshotWriter(self._spark, work_folder)
            snapshot_writer.write(
                "days", _filter_changed_days(merged_ledger).drop(ACTION_COL)
            )
            snapshot = snapshot_writer.commit()

        def overwrite_partitions() -> None:
            writer = _day_writer(snapshot["days"]).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").parquet(self._folder)

        publish_once(self._spark, work_folder, overwrite_partitions)

    def day_totals(self) -> DataFrame:
        """Return the row count, net barrels and one file name for each date partition."""
        return (
            self.read()
            .groupBy("record_date")
            .agg(
                F.count("*").alias("row_count"),
                F.sum("net_barrels").alias("net_barrels"),
                F.min("_metadata.file_name").alias("file_name"),
            )
        )


def _filter_changed_days(merged_ledger: DataFrame) -> DataFrame:
    """Keep changed partitions. Collects epoch days, as placeholder dates can exceed Python's range."""
    epoch_day = F.unix_date("record_date")
    changed_days = [
        day
        for (day,) in merged_ledger.filter(F.col(ACTION_COL) != UNCHANGED)
        .select(epoch_day)
        .distinct()
        .collect()
    ]
    changed_dates = [
        F.date_from_unix_date(F.lit(day)) for day in changed_days if day is not None
    ]
    return merged_ledger.filter(
        F.col("record_date").isin(changed_dates)
        | (F.isnull("record_date") & (None in changed_days))
    )


def _day_writer(ledger: DataFrame) -> DataFrameWriter:
    """Partition by date, rebalancing so small partitions get one file and large ones many tasks."""
    return ledger.hint("rebalance", "record_date").write.partitionBy("record_date")


def publish_and_report(
    ledger: DatePartitionedLedger,
    tables: Tables,
    work_folder: str,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Publish a load and return each day's totals with a ``rewritten`` flag.

    Every write generates new file names, so a changed name identifies a rewritten partition.
    """
    old_files = ledger.day_totals().select(
        "record_date", F.col("file_name").alias("old_name")
    )
    before = materialize(old_files, "days")
    load = Load(tables.replace(run_tickets=ledger.read()), run_time, config)
    ledger.publish(load.ledger(), work_folder)
    daily_totals = skew_join(
        ledger.day_totals(), before, ["record_date"], "left", nulls_match=True
    )
    is_rewritten = ~F.col("file_name").eqNullSafe(F.col("old_name"))
    return daily_totals.select(
        "record_date", "row_count", "net_barrels", is_rewritten.alias("rewritten")
    )
