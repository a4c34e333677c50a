"""Atomic snapshots of multiple Parquet tables.

Each write attempt uses its own subfolder, and a small manifest, written last, records the table
locations. A folder without a manifest is treated as empty, even if a failed attempt left files in it.
No data file is overwritten, moved or deleted, so this is safe on object stores too.

A table may consist of several labelled partitions, such as one per week. A later snapshot replaces
or adds some partitions and references the rest, so its cost is proportional to what it changes.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulbook.sources import files

MANIFEST = "manifest.json"
_BATCH_PREFIX = "batch-"

# Optional partition column. Each value is written to its own folder and becomes that folder's label.
PART = "_part"

# Compaction threshold: this many folders with the same label and tier merge into one of the next tier.
# After n appends, a table has about log n folders per label and each row is rewritten about log n times.
FOLDERS_PER_TIER = 16

_log = logging.getLogger(__name__)


class TablePart(NamedTuple):
    """One folder of a table, with its partition label and tier (number of compactions)."""

    path: str
    label: str | None = None
    tier: int = 0


@dataclass(frozen=True)
class TableLocation:
    """The folders that hold a table, and its schema if a ``SnapshotWriter`` wrote it."""

    folders: list[TablePart]
    schema: dict | None = None

    @classmethod
    def parse(cls, entry: Mapping) -> TableLocation:
        """Parse a manifest entry. Version 0.1 entries list plain ``paths`` instead of ``folders``."""
        folders = entry.get("folders") or [[path] for path in entry.get("paths", [])]
        return cls([TablePart(*folder) for folder in folders], entry["schema"])

    def only(self, predicate: Callable[[TablePart], bool]) -> TableLocation:
        """Return a location with only the folders that match ``predicate``."""
        return TableLocation(
            [folder for folder in self.folders if predicate(folder)], self.schema
        )

    def without(self, other: TableLocation) -> TableLocation:
        """Return a location that excludes the folders in ``other``."""
        excluded = set(other.folders)
        return self.only(lambda folder: folder not in excluded)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all folders into one DataFrame."""
        reader = (
            spark.read.schema(StructType.fromJson(self.schema))
            if self.schema
            else spark.read
        )
        return reader.parquet(*[folder.path for folder in self.folders])


@dataclass(frozen=True)
class Snapshot:
    """A committed set of tables and its commit metadata."""

    spark: SparkSession
    locations: Mapping[str, TableLocation]
    details: Mapping[str, str]

    def __getitem__(self, name: str) -> DataFrame:
        return self.locations[name].read(self.spark)


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the snapshot in a folder, or None if no attempt has committed there."""
    path = f"{folder}/{MANIFEST}"
    if not files.exists(spark, path):
        return None
    manifest = json.loads(files.read_text(spark, path))
    locations = {
        name: TableLocation.parse(entry) for name, entry in manifest["tables"].items()
    }
    return Snapshot(spark, locations, manifest["details"])


def find_committed_run(
    spark: SparkSession, folder: str, details: Mapping[str, str]
) -> Snapshot | None:
    """Return this run's snapshot in a folder, if any. Raise if a different run committed there."""
    snapshot = open_snapshot(spark, folder)
    if snapshot and snapshot.details != details:
        raise FileExistsError(
            f"{folder} holds the result of another run: {snapshot.details}"
        )
    return snapshot


def publish_once(spark: SparkSession, folder: str, publish: Callable[[], None]) -> None:
    """Publish a folder's snapshot, unless a marker file shows that an earlier call succeeded."""
    marker = f"{folder}/_PUBLISHED"
    if not files.exists(spark, marker):
        publish()
        files.create_text_atomically(spark, marker, "")


def get_batch_folder(folder: str, batch_id: int) -> str:
    """Return the snapshot folder for one micro-batch of a streaming job."""
    return f"{folder}/{_BATCH_PREFIX}{batch_id:010d}"


def get_latest_batch_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the snapshot of a streaming job's latest committed batch, if any."""
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.startswith(_BATCH_PREFIX)
    ]
    snapshots = (open_snapshot(spark, f"{folder}/{name}") for name in reversed(names))
    return next(filter(None, snapshots), None)


class SnapshotWriter:
    """A single attempt to write a snapshot. Different tables may be written from different threads.

    Args:
        inherited: Existing tables that the snapshot references in place, unless it replaces them.
        on_written: Called with a table's name once its files are complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inherited: Mapping[str, TableLocation] | None = None,
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = files.qualify_path(spark, folder)
        self._attempt = f"{self._folder}/attempt-{uuid.uuid4().hex}"
        self._locations = dict(inherited or {})
        self._on_written = on_written

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table and return the written rows."""
        self._locations.pop(name, None)
        return self.append(name, df)

    def append(
        self,
        name: str,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append to a table and return the newly written rows.

        Args:
            merge: Transformation applied to rows during compaction. By default, all rows are kept.
        """
        appended = self._store(f"{name}.parquet", df)
        existing_folders = (
            self._locations[name].folders if name in self._locations else []
        )
        table = TableLocation([*existing_folders, *appended.folders], appended.schema)
        self._locations[name] = self._compact(name, table, merge)
        _log.info("Wrote %s to %s", name, self._attempt)
        if self._on_written:
            self._on_written(name)
        return appended.read(self.spark)

    def _store(self, name: str, df: DataFrame) -> TableLocation:
        path = f"{self._attempt}/{name}"
        schema = df.drop(PART).schema.jsonValue()
        if PART not in df.columns:
            df.write.parquet(path)
            return TableLocation([TablePart(path)], schema)
        df.write.partitionBy(PART).parquet(path)
        partitions = [
            part for part in files.list_names(self.spark, path) if part.startswith(PART)
        ]
        return TableLocation(
            [
                TablePart(f"{path}/{part}", part.partition("=")[2])
                for part in partitions
            ],
            schema,
        )

    def _compact(
        self, name: str, table: TableLocation, merge: Callable | None
    ) -> TableLocation:
        while table.folders:
            ((group_key, count),) = Counter(
                (f.label, f.tier) for f in table.folders
            ).most_common(1)
            if count < FOLDERS_PER_TIER:
                break
            label, tier = group_key
            to_compact = table.only(
                lambda folder: (folder.label, folder.tier) == group_key
            )
            df = (
                merge(to_compact.read(self.spark))
                if merge
                else to_compact.read(self.spark)
            )
            (compacted,) = self._store(
                f"{name}-{uuid.uuid4().hex}", df.hint("rebalance")
            ).folders
            folders = [
                *table.without(to_compact).folders,
                TablePart(compacted.path, label, tier + 1),
            ]
            table = TableLocation(folders, table.schema)
        return table

    def take_out(
        self, name: str, labels: Callable[[], Collection[str]] | None = None
    ) -> DataFrame:
        """Remove the given partitions (default: all) from an inherited table and return their rows.

        The caller then appends the updated rows to complete the table. An unpartitioned table, such
        as an external one, is removed entirely without calling ``labels``, so the snapshot does not
        depend on its files.
        """
        removed = table = self._locations[name]
        if labels and all(folder.label for folder in table.folders):
            target_labels = labels()
            removed = table.only(lambda folder: folder.label in target_labels)
        self._locations[name] = table.without(removed)
        return removed.read(self.spark)

    def inherit(self, locations: Mapping[str, TableLocation]) -> None:
        """Add references to any of the given tables that this attempt does not have yet."""
        self._locations = {**locations, **self._locations}

    def pending(self) -> Snapshot:
        """Return this attempt's uncommitted tables. Other readers cannot see them before ``commit``."""
        return Snapshot(self.spark, dict(self._locations), {})

    def commit(self, details: Mapping[str, str] | None = None) -> Snapshot:
        """Commit all tables atomically. Fails if another attempt has already committed."""
        snapshot = Snapshot(self.spark, dict(self._locations), dict(details or {}))
        manifest = {
            "details": snapshot.details,
            "tables": {
                name: asdict(location) for name, location in snapshot.locations.items()
            },
        }
        files.create_text_atomically(
            self.spark, f"{self._folder}/{MANIFEST}", json.dumps(manifest)
        )
        return snapshot
