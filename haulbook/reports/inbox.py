"""Reports on the pending inbox backlog and the data quality of submitted tickets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.functions.accounting import is_oil
from haulbook.functions.dates import month_start
from haulbook.functions.gauges import SIDES
from haulbook.functions.numbers import parse_decimal, parse_integer
from haulbook.functions.text import normalize_text, is_not_blank, normalize_key
from haulbook.operators import matching
from haulbook.operators.inbox import is_well_formed, scan_pending

NO_MATCH = "no_match"

# Maximum age in days (inclusive) for each band except the last, which is unbounded.
_AGE_BANDS = {"fresh": 2, "week": 7, "month": 30}

_SAMPLE_BUCKET_BITS = 14


def pending_reasons(
    inbox: DataFrame,
    tanks: DataFrame,
    crosswalk: DataFrame,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Return the tickets that would remain pending after a load, with the first check each fails.

    Tanks are aggregated to one flag per join key (null: no tank, false: no oil tank) to avoid
    fan-out when a ticket matches multiple tanks.
    """
    tanks_by_key = matching.with_tank_key(tanks).groupBy("tank_key")
    mapped_tanks = skew_join(matching.get_tank_mappings(crosswalk), tanks, ["tank_id"])
    has_oil_tank = F.count_if(is_oil()) > 0
    direct_flags = tanks_by_key.agg(has_oil_tank.alias("numbered"))
    mapped_flags = mapped_tanks.groupBy(*matching.SITE_KEY).agg(
        has_oil_tank.alias("linked")
    )

    derived_cols = {
        "well_formed": is_well_formed(),
        "net_barrels": parse_decimal("net_barrels"),
    }
    tickets = matching.with_match_keys(scan_pending(inbox).withColumns(derived_cols))
    tickets = skew_join(
        tickets, direct_flags, ["tank_key"], "left", where=is_not_blank("tank_number")
    )
    tickets = skew_join(tickets, mapped_flags, matching.SITE_KEY, "left")
    has_route = (F.col("numbered") & matching.suits_direct_route()) | F.col("linked")
    reason = (
        F.when(~matching.has_loadable_type(config), "ticket_type")
        .when(~matching.has_usable_tank_number(config), "refused_tank_number")
        .when(~F.col("well_formed"), "malformed_number")
        .when(has_route, None)
        .when(F.col("numbered"), "net_not_positive")
        .when(F.isnotnull(F.coalesce("numbered", "linked")), "not_oil_tank")
        .otherwise(NO_MATCH)
    )
    ticket_reasons = tickets.select(
        "record_id", reason.alias("reason"), "submitter", "lease_number", "tank_number"
    )
    return ticket_reasons.filter(F.isnotnull("reason"))


def pending_backlog_aging(inbox: DataFrame, as_of_date: date) -> DataFrame:
    """Return pending ticket counts and net barrels per submitter and age band."""
    age_days = F.datediff(F.lit(as_of_date), F.to_date("received_ts"))
    band = F.when(F.isnull(age_days), "unknown")
    for name, max_age_days in _AGE_BANDS.items():
        band = band.when(age_days <= max_age_days, name)
    groups = scan_pending(inbox).groupBy(
        normalize_text("submitter").alias("sender"),
        band.otherwise("older").alias("age_band"),
    )
    return groups.agg(
        F.count("*").alias("tickets"),
        F.sum(parse_decimal("net_barrels")).alias("net_barrels"),
        F.min("received_ts").alias("oldest_received"),
    )


def gauge_fraction_drift(inbox: DataFrame) -> DataFrame:
    """Return the level error from treating fractions as quarters, per submitter and denominator."""
    fractions = [
        F.struct(
            *[
                parse_integer(f"{side}_{part}").alias(part)
                for part in ("numer", "denom")
            ]
        )
        for side in SIDES
    ]
    readings = inbox.select(
        normalize_text("submitter").alias("sender"), F.inline(F.array(*fractions))
    )
    drift = F.abs(F.col("numer") / 4 - F.try_divide("numer", "denom"))
    return (
        readings.filter(F.isnotnull("numer"))
        .groupBy("sender", "denom")
        .agg(
            F.count("*").alias("readings"),
            F.sum((drift > 0).cast("int")).alias("drifting_readings"),
            F.avg(drift).alias("mean_drift_inches"),
            F.max(drift).alias("max_drift_inches"),
        )
    )


def frequent_tank_numbers(inbox: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return tank keys found in at least ``min_percent`` percent of rows with a tank number.

    Counts are exact: partial aggregation already reduces the frequent keys the most, so an
    approximate sketch would save little.
    """
    numbered_tickets = inbox.filter(F.isnotnull("tank_number"))
    key_counts = numbered_tickets.groupBy(
        normalize_key("tank_number").alias("tank_key")
    ).count()
    total_rows = numbered_tickets.select(F.count("*")).scalar()
    frequent_keys = key_counts.filter(F.col("count") * 100 >= total_rows * min_percent)
    return frequent_keys.withColumnRenamed("count", "estimated_rows")


def audit_sample(
    inbox: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Return a sample of processed tickets, stratified by submitter and month.

    Each stratum contributes exactly ``ceil(rows / sampling_interval)`` tickets. Those with the
    lowest record id hashes are selected, so the sample is deterministic and independent of ticket
    contents. Counts per hash bucket identify the buckets that contain sampled rows; only those
    are shuffled, and each is ranked independently.
    """
    stratum_key = ["sender", "month"]
    bucket_key = ["sender", "month", "bucket"]
    record_hash = F.xxhash64(F.lit(seed), "record_id")
    tickets = inbox.filter(F.col("record_status") == codes.PROCESSED).select(
        "record_id",
        normalize_text("submitter").alias("sender"),
        month_start(F.to_date("ticket_ts")).alias("month"),
        record_hash.alias("lot"),
        F.shiftright(record_hash, 64 - _SAMPLE_BUCKET_BITS).alias("bucket"),
    )
    stratum_window = Window.partitionBy(*stratum_key)
    sampled_buckets = (
        tickets.groupBy(*bucket_key)
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead",
            F.sum("count").over(stratum_window.orderBy("bucket")) - F.col("count"),
        )
        .withColumn("sample_rows", F.ceil(F.col("stratum_rows") / sampling_interval))
        .filter(F.col("ahead") < F.col("sample_rows"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy("lot", "record_id")
    )
    return (
        skew_join(tickets, sampled_buckets, bucket_key, nulls_match=True)
        .withColumn("place", F.col("ahead") + rank_in_bucket)
        .filter(F.col("place") <= F.col("sample_rows"))
        .select("record_id", *stratum_key, "stratum_rows", "sample_rows")
    )
