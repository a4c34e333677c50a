"""DataFrame and Column helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.arrays import release_memory, text_slices
from haulbook.session import setting
from haulbook.sources.scratch import new_scratch_path, scratch_scope, write_table

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def text_or_empty(column: str | Column = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def row_key() -> Column:
    """Build a key from the ID and text hash to distinguish documents with null or duplicate IDs."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return F.struct(doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("hash"))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null IDs are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: str | Column,
    slice_bytes: int,
) -> Column:
    """Apply an Arrow function to whole texts, in slices of about ``slice_bytes`` bytes.

    Spark limits batches by row count, but the memory use of these functions scales with bytes.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield func(texts[row_slice])

    return F.arrow_udf(apply, return_type)(text_or_empty(text))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding re-evaluation in nested lambdas."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, even if prefixed."""
    existing_columns = {column.lower() for column in df.columns}
    while any(column.endswith(name) for column in existing_columns):
        name += "_"
    return name


def broadcast_if_small(materialized_df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its rows total at most 64 MB.

    Broadcasting avoids shuffling the corpus text. Larger tables fall back to a shuffle join.
    """
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if total_bytes <= _BROADCAST_BYTES
        else materialized_df
    )


def repartition_by_shard(
    df: DataFrame, shard: str, shards: int, *sort_cols: str | Column
) -> DataFrame:
    """Distribute whole shards evenly across partitions by shard ID, sorting each by ``sort_cols``."""
    num_partitions = min(
        shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, shard).sortWithinPartitions(
        shard, *sort_cols
    )


def checkpoint_and_cleanup(
    spark: SparkSession, label: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``steps`` to the shared checkpoint folder and delete intermediate data.

    Shuffle files are deleted once their step writes its table, and intermediate tables at the end.
    """
    path = new_scratch_path(spark, label)
    with scratch_scope(spark), setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        return write_table(steps(), path)
