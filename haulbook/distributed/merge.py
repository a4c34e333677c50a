"""MERGE (upsert) for immutable tables. Each operation returns the full updated table."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.sources.scratch import materialize

# Column that records the merge action applied to each row, and its possible values.
ACTION_COL = "_action"
INSERTED = "inserted"
UPDATED = "updated"
PROTECTED = "protected"
UNCHANGED = "kept"


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows would update the same target row."""


def quote_identifier(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def as_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct column from a mapping of field names to expressions."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def overwrite(df: DataFrame, changes: Column) -> DataFrame:
    """Overwrite columns with the same-named fields of ``changes`` where that struct is not null.

    Null fields also overwrite. All fields are evaluated against the original row.
    """
    with_changes = df.withColumn("_changes", changes)
    names = with_changes.schema["_changes"].dataType.names
    values = {
        n: F.expr(
            f"nvl2(_changes, _changes.{quote_identifier(n)}, {quote_identifier(n)})"
        )
        for n in names
    }
    return with_changes.withColumns(values).drop("_changes")


def merge_tables(
    target: DataFrame,
    source: DataFrame,
    on: Column,
    update: Mapping[str, Column] | None = None,
    update_if: Column | None = None,
    insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target``, adding ``ACTION_COL``.

    Expressions reference columns as ``target.x`` and ``source.x`` and see the pre-merge target. A
    matched row that no source row may update is marked ``PROTECTED``, and its source rows are not
    inserted. All unmatched source rows are inserted, even if they share a key. Columns without an
    assignment keep their value on update and are null on insert. The source is read several times,
    so materialize it first if it is expensive to compute.

    Both sides are deduplicated on the columns referenced by the conditions before matching, so a
    hot key does not cause a join explosion. The full target is then scanned once and joined to the
    match results.

    Args:
        on: Any match condition. If it includes an equality, Spark plans a hash or sort-merge join.
        update: Column assignments for matched rows.
        update_if: An additional condition that a matched pair must satisfy to update.
        insert: Column values to insert for each unmatched source row.

    Raises:
        AmbiguousMergeError: If multiple source rows would update the same target row.
    """
    can_update = F.lit(bool(update)) & (F.lit(True) if update_if is None else update_if)
    target_keys, source_keys = (
        _referenced_columns(df, on & can_update) for df in (target, source)
    )
    distinct_target = (
        target.select(*target_keys)
        .distinct()
        .withColumn("_target_key", _key(target_keys))
    )
    distinct_source = source.groupBy(*source_keys).agg(
        F.count("*").alias("_copies"), F.any_value(F.struct("*")).alias("_source")
    )
    distinct_source = distinct_source.filter("_copies > 0").withColumn(
        "_source_key", _key(source_keys)
    )
    matches = distinct_target.alias("target").join(distinct_source.alias("source"), on)
    update_cols = [
        F.when(can_update, F.col(name)).alias(name) for name in ("_copies", "_source")
    ]
    matches = materialize(
        matches.select("_target_key", "_source_key", *update_cols), "matches"
    )

    match_results = matches.groupBy("_target_key").agg(
        F.zeroifnull(F.sum("_copies")).alias("_updates"),
        F.any_value("_source", True).alias("_source"),
    )
    if (
        conflicts := match_results.filter("_updates > 1")
        .select("_target_key", "_updates")
        .take(1)
    ):
        key, update_count = conflicts[0]
        raise AmbiguousMergeError(
            f"{update_count} source rows would update a target row with {key[1:]}"
        )

    merged = _apply_updates(target, _key(target_keys), match_results, update)
    if insert:
        matched_keys = matches.select("_source_key").distinct()
        unmatched = skew_join(
            source, matched_keys, {"_source_key": _key(source_keys)}, "anti"
        )
        insert_cols = [
            value.alias(name)
            for name, value in {**insert, ACTION_COL: F.lit(INSERTED)}.items()
        ]
        inserted = unmatched.alias("source").select(*insert_cols)
        merged = merged.unionByName(inserted, allowMissingColumns=True)
    return merged


def _referenced_columns(df: DataFrame, condition: Column) -> list[str]:
    """Return a superset of the ``df`` columns used in ``condition``. Extras only affect speed."""
    condition_text = str(condition).lower().replace("``", "`")
    has_wildcard = re.search(r"[.(,] ?\*(?!\()", condition_text)
    return [
        quote_identifier(name)
        for name in df.columns
        if has_wildcard
        or re.search(rf"(?<!\w){re.escape(name.lower())}(?!\w)", condition_text)
    ]


def _key(columns: list[str]) -> Column:
    """Build a null-safe composite key from zero or more columns."""
    return F.struct(F.lit(0).alias("_"), *columns)


def _apply_updates(
    target: DataFrame,
    key: Column,
    match_results: DataFrame,
    update: Mapping[str, Column] | None,
) -> DataFrame:
    source = match_results.select("_source.*", "_updates", "_target_key").alias(
        "source"
    )
    # Wrap keys in arrays so Spark can split hot keys. Calling ``skew_join`` would lose the aliases.
    keyed_target = target.alias("target").withColumn("_key", F.array(key))
    joined = keyed_target.join(source, F.col("_key") == F.array("_target_key"), "left")
    has_update = F.col("_updates") == 1
    action = (
        F.when(has_update, UPDATED)
        .when(~has_update, PROTECTED)
        .otherwise(UNCHANGED)
        .alias(ACTION_COL)
    )
    if not update:
        return joined.select("target.*", action)
    with_updates = joined.select(
        "target.*", action, F.when(has_update, as_struct(update)).alias("_new")
    )
    return overwrite(with_updates, F.col("_new")).drop("_new")
