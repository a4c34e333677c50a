"""Diff tables that have no primary key, treating them as multisets with null-safe row equality.

A change set has the table's columns plus ``MULTIPLICITY_COL``: the number of copies to insert or,
if negative, delete. Storing counts keeps a heavily duplicated row from overloading one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.merge import quote_identifier
from haulbook.distributed.sieve import BloomFilter

MULTIPLICITY_COL = "_copies"

# Use separate hash seeds for finding differences and for verifying the result.
_SEARCH_SEEDS, _CHECK_SEEDS = (1, 2), (3, 4)


def _with_multiplicity(df: DataFrame, multiplicity: int) -> DataFrame:
    return df.withColumn(MULTIPLICITY_COL, F.lit(multiplicity))


def _sum_multiplicities(*dfs: DataFrame) -> DataFrame:
    """Sum the multiplicities of identical rows, dropping rows that net to zero."""
    combined = reduce(DataFrame.unionByName, dfs)
    columns = [
        quote_identifier(name) for name in combined.columns if name != MULTIPLICITY_COL
    ]
    return (
        combined.groupBy(*columns)
        .agg(F.sum(MULTIPLICITY_COL).alias(MULTIPLICITY_COL))
        .filter(F.col(MULTIPLICITY_COL) != 0)
    )


def _row_hashes(df: DataFrame, seeds: Sequence[int]) -> list[Column]:
    """Return a full-row hash per seed. Null flags are included because Spark's hash skips nulls."""
    columns = [quote_identifier(name) for name in df.columns]
    hash_args = ", ".join([*columns, *(f"isnull({column})" for column in columns)])
    return [F.expr(f"xxhash64({seed}, {hash_args})") for seed in seeds]


def prune_unchanged_rows(
    before: DataFrame, after: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop most rows that occur equally often in both versions. Only hashes are shuffled.

    Identical rows are kept or dropped together, so pruning preserves the ``change_set`` unless a
    deleted and an inserted row collide on 95 hash bits. ``verify_change_set`` would detect that.
    """
    key_hash, weight_hash = _row_hashes(before, _SEARCH_SEEDS)
    weight = F.shiftright(weight_hash, 32).bitwiseOR(1)
    combined = _with_multiplicity(after, 1).unionByName(_with_multiplicity(before, -1))
    checksums = combined.groupBy(key_hash.alias("key")).agg(
        F.sum(weight * F.col(MULTIPLICITY_COL)).alias("balance")
    )
    candidates, _ = BloomFilter(checksums.filter("balance != 0").select("key")).split(
        combined, key_hash
    )
    old, new = (
        candidates.filter(F.col(MULTIPLICITY_COL) == sign).drop(MULTIPLICITY_COL)
        for sign in (-1, 1)
    )
    return old, new


def change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the diff between two table versions. An update appears as a delete plus an insert."""
    return _sum_multiplicities(
        _with_multiplicity(after, 1), _with_multiplicity(before, -1)
    )


def verify_change_set(before: DataFrame, changes: DataFrame, after: DataFrame) -> bool:
    """Return whether applying ``changes`` to ``before`` produces ``after``.

    Computes two 64-bit hashes of each full row and checks that their exact sums, weighted by
    multiplicity, are zero. The sums are order-independent, so no rows are shuffled.
    """
    combined = (
        _with_multiplicity(before, 1)
        .unionByName(changes)
        .unionByName(_with_multiplicity(after, -1))
    )
    hashes = _row_hashes(before, _CHECK_SEEDS)
    checksums = [
        F.sum(row_hash.cast("decimal(19, 0)") * F.col(MULTIPLICITY_COL))
        for row_hash in hashes
    ]
    return not any(combined.agg(*checksums).first())
