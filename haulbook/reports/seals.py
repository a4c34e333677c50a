"""Reports derived from the seal history: service periods, number reuse and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.distributed.graphs import find_roots
from haulbook.distributed.joins import skew_join
from haulbook.functions.accounting import is_tank_seal
from haulbook.functions.text import normalize_text, is_not_blank

_SEAL_KEY = ("tank_id", "seal")


def _normalize_seal_numbers(seals_df: DataFrame) -> DataFrame:
    """Filter to tank seals that have a number, and normalize ``seal`` and ``removed``."""
    valid_df = seals_df.filter(
        is_tank_seal() & F.isnotnull("object_id") & is_not_blank("seal_number")
    )
    return valid_df.select(
        F.col("object_id").alias("tank_id"),
        normalize_text("seal_number").alias("seal"),
        normalize_text("seal_number_removed").alias("removed"),
        "date_on",
        "on_flag",
    )


def seal_service_periods(seals_df: DataFrame) -> DataFrame:
    """Return each seal's install and removal dates; ``stale`` means replaced but not retired."""
    dated_df = _normalize_seal_numbers(seals_df).dropna(subset="date_on")
    not_retired = ~F.col("on_flag").eqNullSafe(codes.SEAL_RETIRED)
    installed_df = dated_df.groupBy(*_SEAL_KEY).agg(
        F.min("date_on").alias("date_on"), F.bool_or(not_retired).alias("flagged_on")
    )
    replaced_df = (
        dated_df.filter(F.col("removed") != F.col("seal"))
        .groupBy("tank_id", F.col("removed").alias("seal"))
        .agg(
            F.collect_set("date_on").alias("replaced_on")
        )  # Bounded: at most one entry per date.
    )
    removal_date = F.array_min(
        F.filter("replaced_on", lambda day: day >= F.col("date_on"))
    )
    periods_df = installed_df.join(replaced_df, list(_SEAL_KEY), "left").withColumn(
        "date_removed", removal_date
    )
    return periods_df.select(
        *_SEAL_KEY,
        "date_on",
        "date_removed",
        F.datediff("date_removed", "date_on").alias("days_on"),
        "flagged_on",
        (F.col("flagged_on") & F.isnotnull("date_removed")).alias("stale"),
    )


def seal_number_reuse(seals_df: DataFrame) -> DataFrame:
    """Return single-use seal numbers that are recorded for more than one tank."""
    per_tank_df = (
        _normalize_seal_numbers(seals_df)
        .groupBy(*_SEAL_KEY)
        .agg(
            F.bool_or(F.col("on_flag") == codes.SEAL_ON).alias("is_on"),
            F.count("*").alias("rows"),
            F.min("date_on").alias("first"),
            F.max("date_on").alias("last"),
        )
    )
    per_number_df = per_tank_df.groupBy("seal").agg(
        F.count("*").alias("tank_count"),
        F.count_if("is_on").alias("tanks_on"),
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_date_on"),
        F.max("last").alias("last_date_on"),
    )
    return per_number_df.filter(F.col("tank_count") > 1)


def seal_lineage(seals_df: DataFrame) -> DataFrame:
    """Return each seal's predecessor, the root of its replacement chain, and its depth.

    If a seal's rows reference different predecessors, the earliest dated row takes precedence.
    """
    normalized_df = _normalize_seal_numbers(seals_df)
    known_seals_df = (
        normalized_df.select(*_SEAL_KEY).distinct().withColumn("on_file", F.lit(True))
    )
    join_keys = {"tank_id": "tank_id", "seal": "removed"}
    candidates_df = skew_join(
        normalized_df,
        known_seals_df,
        join_keys,
        "left",
        F.col("removed") != F.col("seal"),
    )
    candidate = F.when(
        F.col("on_file"), F.struct(F.isnull("date_on"), "date_on", "removed")
    )
    edges_df = candidates_df.groupBy(*_SEAL_KEY).agg(
        F.min(candidate)["removed"].alias("previous_seal")
    )
    return find_roots(edges_df, *_SEAL_KEY, "previous_seal").withColumnRenamed(
        "root", "root_seal"
    )
