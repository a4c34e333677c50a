"""Exactly-once sinks: each micro-batch commits one snapshot on top of the previous one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulbook.sources.scratch import materialize, scratch_scope
from haulbook.sources.snapshots import (
    Snapshot,
    SnapshotWriter,
    get_batch_folder,
    find_committed_run,
    get_latest_batch_snapshot,
    open_snapshot,
)
from haulbook.sources.weeks import repartition_by_week, weeks_near

BatchStep = Callable[[DataFrame, int, SnapshotWriter], None]

_QUERY_ID = "sql.streaming.queryId"
_ROWS = "rows"
_VERSION = "_version"


class BatchLog:
    """A streaming job's output folder, holding Spark's checkpoint and a snapshot per committed batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> Snapshot:
        """Return the snapshot of the latest committed batch."""
        snapshot = get_latest_batch_snapshot(self._spark, self._folder)
        if snapshot is None:
            raise FileNotFoundError(f"no batch has finished in {self._folder}")
        return snapshot

    def writer(self, stream: DataFrame, process_batch: BatchStep) -> DataStreamWriter:
        """Return an unstarted stream writer that applies ``process_batch`` once per micro-batch.

        Spark replays the last batch after a crash. If it was already committed, ``process_batch``
        is skipped; otherwise, the failed attempt's files were never visible. A job that has
        lost its checkpoint fails instead of treating its new batches as replays.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            folder = get_batch_folder(self._folder, batch_id)
            details = {"query": spark.sparkContext.getLocalProperty(_QUERY_ID)}
            if find_committed_run(spark, folder, details):
                # Stateful operators save their state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
                return
            previous_snapshot = open_snapshot(
                spark, get_batch_folder(self._folder, batch_id - 1)
            )
            if batch_id and not previous_snapshot:
                raise FileNotFoundError(f"the snapshot before {folder} is missing")
            snapshot_writer = SnapshotWriter(
                spark, folder, previous_snapshot and previous_snapshot.locations
            )
            with scratch_scope(spark):
                process_batch(batch_df, batch_id, snapshot_writer)
            snapshot_writer.commit(details)

        stream_writer = stream.writeStream.option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return stream_writer.outputMode("update").foreachBatch(commit_batch)


def _with_version(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(_VERSION, F.lit(batch_id).cast("bigint"))


class MergeOnReadTable:
    """A keyed table that a stream upserts into by appending a new version of each changed row.

    Each batch only appends its changes, so its cost does not grow with the table. Readers select
    the latest version per key, and compaction removes superseded versions.
    """

    def __init__(self, log: BatchLog, keys: Sequence[str]) -> None:
        self.log = log
        self._keys = keys

    def upsert(self, updates: DataFrame, batch_id: int, writer: SnapshotWriter) -> None:
        """Upsert one batch of changed rows. ``updates`` must have at most one row per key."""
        writer.append(_ROWS, _with_version(updates, batch_id), merge=self._newest)

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        snapshot = self.log.latest()
        is_compacted = len(snapshot.locations[_ROWS].folders) == 1
        return (
            snapshot[_ROWS] if is_compacted else self._newest(snapshot[_ROWS])
        ).drop(_VERSION)

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct("*"), _VERSION).alias("newest")
        return versions.groupBy(*self._keys).agg(latest_row).select("newest.*")


class CopyOnWriteTable(MergeOnReadTable):
    """A keyed table whose files hold no superseded rows, so that any Parquet reader can use them.

    Args:
        day: A date column to partition by week; must be one of the keys. If set, each batch
            rewrites only the affected partitions instead of the whole table.
    """

    def __init__(
        self, log: BatchLog, keys: Sequence[str], day: str | None = None
    ) -> None:
        super().__init__(log, keys)
        self._day = day

    def upsert(self, updates: DataFrame, batch_id: int, writer: SnapshotWriter) -> None:
        df = _with_version(updates, batch_id)
        if _ROWS in writer.pending().locations:
            df = materialize(df, "changes") if self._day else df
            get_affected_weeks = (
                partial(weeks_near, df, self._day) if self._day else None
            )
            df = self._newest(
                writer.take_out(_ROWS, get_affected_weeks).unionByName(df)
            )
        writer.append(_ROWS, repartition_by_week(df, self._day) if self._day else df)

    def read(self) -> DataFrame:
        return self.log.latest()[_ROWS].drop(_VERSION)


class LiveView(NamedTuple):
    """An unstarted stream writer and a function that reads its committed output."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop and return the result. Later calls resume from the checkpoint."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()
