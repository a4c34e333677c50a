"""Change sets for a load: the rows to delete from and insert into the accounting database."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.bags import (
    MULTIPLICITY_COL,
    change_set,
    verify_change_set,
    prune_unchanged_rows,
)
from haulbook.distributed.concurrent import run_concurrently
from haulbook.sources.schemas import CHANGED_TABLES
from haulbook.sources.scratch import scratch_scope
from haulbook.sources.snapshots import Snapshot, SnapshotWriter
from haulbook.sources.tables import Tables


class ChangeSetError(RuntimeError):
    """Raised when applying a written change set to the old table does not produce the new one."""


def export_changes(before: Tables, after: Snapshot, folder: str) -> Snapshot:
    """Write a change set for each changed table, committing only if all pass verification.

    Folders shared by both versions of a table contain no changes, so only replaced ones are read.
    """
    writer = SnapshotWriter(after.spark, folder)

    def read_replaced_partitions(name: str) -> tuple[DataFrame, DataFrame]:
        if name not in before.locations:
            return before[name], after[name]
        old_location = before.locations[name]
        new_location = after.locations[name]
        return old_location.without(new_location).read(
            after.spark
        ), new_location.without(old_location).read(after.spark)

    def export_table(name: str) -> None:
        old_df, new_df = read_replaced_partitions(name)
        changes_df = writer.write(
            name, change_set(*prune_unchanged_rows(old_df, new_df))
        )
        if not verify_change_set(old_df, changes_df, new_df):
            raise ChangeSetError(
                f"the change set of {name} does not reproduce the new table"
            )

    with scratch_scope(after.spark):
        run_concurrently(
            after.spark, *[partial(export_table, name) for name in CHANGED_TABLES]
        )
    return writer.commit(after.details)


def summarize_changes(before: Tables, changes: Snapshot, after: Snapshot) -> DataFrame:
    """Return the before, removed, added and after row counts for each changed table."""

    def summarize_table(name: str) -> DataFrame:
        multiplicity = F.col(MULTIPLICITY_COL)
        change_type = F.when(multiplicity < 0, "rows_removed").otherwise("rows_added")
        row_counts = (
            changes[name]
            .select(change_type.alias("measure"), F.abs(multiplicity).alias("rows"))
            .union(before[name].select(F.lit("rows_before"), F.lit(1)))
            .union(after[name].select(F.lit("rows_after"), F.lit(1)))
        )
        totals = [
            F.sum(F.when(F.col("measure") == measure, F.col("rows"))).alias(measure)
            for measure in ("rows_before", "rows_removed", "rows_added", "rows_after")
        ]
        return row_counts.select(F.lit(name).alias("table_name"), *totals).fillna(0)

    return reduce(DataFrame.unionByName, map(summarize_table, CHANGED_TABLES))
