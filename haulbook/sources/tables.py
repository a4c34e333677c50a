"""Read the eight accounting tables from a folder, a catalog or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources import files
from haulbook.sources.schemas import SCHEMAS, validate_schema
from haulbook.sources.snapshots import (
    TablePart,
    TableLocation,
    get_latest_batch_snapshot,
    open_snapshot,
)


class Tables:
    """Tables by name, lazily opened and validated so that a job needs only the ones it uses.

    Attributes:
        locations: The table locations, if read directly from a folder.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        locations: Mapping[str, TableLocation] | None = None,
    ) -> None:
        self._open_table = open_table
        self.locations = locations or {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Wrap DataFrames from any source, such as JDBC."""
        return cls(dataframes.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = validate_schema(name, self._open_table(name))
        return self._opened[name]

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(lambda name: overrides[name] if name in overrides else self[name])


def locate_tables(spark: SparkSession, folder: str) -> dict[str, TableLocation]:
    """Resolve table locations from a folder's manifest, or use ``<name>.parquet`` if it has none."""
    snapshot = open_snapshot(spark, folder) or get_latest_batch_snapshot(spark, folder)
    if snapshot:
        return {
            name: location
            for name, location in snapshot.locations.items()
            if name in SCHEMAS
        }
    root = files.qualify_path(spark, folder)
    return {
        name: TableLocation([TablePart(f"{root}/{name}.parquet")]) for name in SCHEMAS
    }


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read tables from a plain Parquet folder or the output of a completed or streaming load."""
    locations = locate_tables(spark, folder)
    return Tables(lambda name: locations[name].read(spark), locations)


def read_named_tables(spark: SparkSession, catalog_names: Mapping[str, str]) -> Tables:
    """Read tables from a catalog, given each table's name in that catalog."""
    return Tables(lambda name: spark.table(catalog_names[name]))
