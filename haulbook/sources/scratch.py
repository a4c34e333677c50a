"""Intermediate results, kept in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A Spark local property, so the scope propagates only to ``run_concurrently`` worker threads.
_SCOPE_PROPERTY = "haulbook.scratch"

_application_folders: dict[str, files.TemporaryFolder] = {}
_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the temp folder."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_scratch_folder(spark: SparkSession) -> str:
    if scope_path := spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY):
        return scope_path
    root = get_checkpoint_root(spark)
    with _lock:
        if root not in _application_folders:
            _application_folders[root] = files.TemporaryFolder(spark, root, "haulbook")
            _application_folders[root].remove_on_exit()
    return _application_folders[root].path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate results on exit so they do not accumulate in long jobs."""
    parent_scope_path = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    folder = files.TemporaryFolder(spark, _get_scratch_folder(spark), "scope")
    spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, folder.path)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_SCOPE_PROPERTY, parent_scope_path)
        folder.remove()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the optimizer
    accurate size statistics, so it is broadcast exactly when it is small enough.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))
