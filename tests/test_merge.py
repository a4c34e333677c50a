"""Tests for the generic merge (upsert) operation."""

import pytest
from pyspark.sql import functions as F

from haulbook.distributed.merge import AmbiguousMergeError, merge_tables

MERGE_CONDITION = "target.key = source.key"


@pytest.fixture
def merge(spark):
    def run_merge(target, source, on=MERGE_CONDITION, update_if=None, **assignments):
        assignment_exprs = {
            clause: {name: F.expr(sql) for name, sql in columns.items()}
            for clause, columns in assignments.items()
        }
        merged_df = merge_tables(
            spark.createDataFrame(target, "key int, amount int, note string"),
            spark.createDataFrame(source, "key int, amount int"),
            F.expr(on),
            update_if=F.expr(update_if) if update_if else None,
            **assignment_exprs,
        )
        return sorted(map(tuple, merged_df.collect()), key=str)

    return run_merge


AMOUNT_ASSIGNMENT = {"amount": "source.amount"}
ALL_ASSIGNMENTS = {"key": "source.key", **AMOUNT_ASSIGNMENT}


def test_all_four_merge_actions(merge):
    target = [(1, 10, "open"), (2, 20, "locked"), (3, 30, "open"), (None, 0, "open")]
    source = [(1, None), (2, 21), (4, 40), (4, 41)]
    merged = merge(
        target,
        source,
        update_if="note = 'open'",
        update=AMOUNT_ASSIGNMENT,
        insert=ALL_ASSIGNMENTS,
    )
    assert merged == [
        (1, None, "open", "updated"),
        (2, 20, "locked", "protected"),
        (3, 30, "open", "kept"),
        (4, 40, None, "inserted"),
        (4, 41, None, "inserted"),
        (None, 0, "open", "kept"),
    ]


def test_one_source_row_updates_duplicate_targets_using_original_values(merge):
    swap_assignments = {"key": "target.amount", "amount": "target.key"}
    assert (
        merge([(1, 10, "")] * 2, [(1, 0)], update=swap_assignments)
        == [(10, 1, "", "updated")] * 2
    )


def test_rejects_ambiguous_updates(merge):
    with pytest.raises(AmbiguousMergeError):
        merge([(1, 10, "")], [(1, 11), (1, 12)], update=AMOUNT_ASSIGNMENT)


def test_update_condition_resolves_ambiguous_match(merge):
    amount_changed = "target.amount <> source.amount"
    merged = merge(
        [(1, 10, "")],
        [(1, 10), (1, 12)],
        update_if=amount_changed,
        update=AMOUNT_ASSIGNMENT,
    )
    assert merged == [(1, 12, "", "updated")]


def test_insert_only_with_range_condition(merge):
    range_condition = f"{MERGE_CONDITION} AND abs(target.amount - source.amount) <= 2"
    merged = merge(
        [(1, 10, "")],
        [(1, 8), (1, 12), (1, 13)],
        range_condition,
        insert=ALL_ASSIGNMENTS,
    )
    assert merged == [(1, 10, "", "protected"), (1, 13, None, "inserted")]


def test_rejects_heavily_duplicated_key_without_join_explosion(spark):
    skewed_df = spark.range(1_000_000).selectExpr("1 AS key", "id AS amount")
    with pytest.raises(AmbiguousMergeError, match="1000000 source rows"):
        merge_tables(
            skewed_df,
            skewed_df,
            F.expr(MERGE_CONDITION),
            {"amount": F.col("source.amount")},
        )


def test_null_keys_match_with_null_safe_equality(merge):
    merged = merge(
        [(None, 1, "")],
        [(None, 2)],
        "target.key <=> source.key",
        update=AMOUNT_ASSIGNMENT,
    )
    assert merged == [(None, 2, "", "updated")]
