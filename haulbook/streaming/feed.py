"""Streaming source for tickets that arrive as Parquet files in a landing folder."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources import files
from haulbook.sources.schemas import SCHEMAS

INBOX_SCHEMA = ", ".join(
    f"{column} {dtype}" for column, dtype in SCHEMAS["inbox"].items()
)


def read_ticket_stream(
    spark: SparkSession, landing_folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new tickets from a landing folder, using the inbox schema."""
    reader = spark.readStream.schema(INBOX_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_folder)


def replay_inbox(
    inbox: DataFrame, landing_folder: str, min_batches: int = 3
) -> DataFrame:
    """Write a stored inbox to a new landing folder and stream it in arrival order.

    Given enough tickets, this produces at least ``min_batches`` batches, each with one file per
    core. The file source reads older files first, so modification times are set in arrival order.
    """
    spark = inbox.sparkSession
    num_partitions = min_batches * spark.sparkContext.defaultParallelism
    inbox.repartitionByRange(num_partitions, "received_ts", "record_id").write.parquet(
        landing_folder
    )
    file_names = [
        name
        for name in files.list_names(spark, landing_folder)
        if name.endswith(".parquet")
    ]
    first_mtime = int(time.time()) - len(file_names)
    for mtime, name in enumerate(file_names, first_mtime):
        files.set_modification_time(spark, f"{landing_folder}/{name}", mtime * 1000)
    return read_ticket_stream(
        spark, landing_folder, max(1, len(file_names) // min_batches)
    )
