"""Named query that validates and profiles the source tables before a load."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from haulbook.distributed.concurrent import run_concurrently
from haulbook.sources.profile import profile_table
from haulbook.sources.schemas import SCHEMAS
from haulbook.sources.tables import read_tables


def profile_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the schemas of all eight tables and count each column's missing values."""
    tables = read_tables(spark, folder)
    profiles = run_concurrently(
        spark, *[partial(profile_table, tables, name) for name in SCHEMAS]
    )
    return reduce(DataFrame.unionByName, profiles)
