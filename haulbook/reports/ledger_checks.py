"""Ledger consistency checks and reconciliation against the inbox and the daily table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.distributed.ordered import exact_median, with_session_id
from haulbook.functions.accounting import barrels_differ, is_live, is_writable
from haulbook.functions.text import normalize_text, is_not_blank
from haulbook.operators.bands import TICKET_DAY_KEY, DateBandJoin, get_live_bookings
from haulbook.operators.daily import TANK_DAY_KEY, daily_run_volume
from haulbook.operators.staging import stage_batch
from haulbook.sources.scratch import materialize
from haulbook.sources.tables import Tables

# Five standard deviations of a normal distribution, in median absolute deviations (MAD).
_OUTLIER_MAD_MULTIPLIER = 7.413
_MIN_READINGS = 10


def processed_ticket_check(
    tables: Tables, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Check that each processed ticket is in the ledger with its net volume for every matched tank.

    Ledger rows are counted per ticket day, both overall and per net volume. Each ticket joins to
    both counts, which keeps join fan-out small regardless of how often it was sent or booked.
    """
    processed = tables["inbox"].filter(F.col("record_status") == codes.PROCESSED)
    reset_to_pending = processed.withColumn("record_status", F.lit(codes.PENDING))
    staged = stage_batch(tables.replace(inbox=reset_to_pending), config)

    def explode_net_keys(net_col: str) -> Column:
        """Emit an empty wildcard key and the row's net volume, as arrays for a null-safe join."""
        return F.explode(F.array(F.array(), F.array(net_col)))

    bookings = get_live_bookings(tables["run_tickets"]).withColumn(
        "net", explode_net_keys("ledger_net")
    )
    booking_counts = bookings.groupBy(*TICKET_DAY_KEY, "net").count()
    keyed_tickets = staged.withColumn("net", explode_net_keys("net_barrels"))
    joined = DateBandJoin(config).join(
        keyed_tickets, booking_counts, "left", also_on=["net"]
    )

    match_counts = joined.select(
        "record_id", *TANK_DAY_KEY, (F.size("net") > 0).alias("own_net"), "count"
    )
    match_summary = match_counts.groupBy("record_id", *TANK_DAY_KEY).agg(
        F.sum(F.when(~F.col("own_net"), F.col("count"))).alias("ledger_rows"),
        F.bool_or(F.col("own_net") & F.isnotnull("count")).alias("booked"),
    )
    outcome = (
        F.when(F.isnull("tank_id"), "not_staged")
        .when(F.col("ledger_rows") == 0, "missing")
        .when(F.col("booked"), "booked")
        .otherwise("net_differs")
    )
    all_processed = processed.select("record_id").join(
        match_summary, "record_id", "left"
    )
    return (
        all_processed.fillna({"ledger_rows": 0})
        .withColumn("outcome", outcome)
        .drop("booked")
    )


def ledger_duplicate_groups(
    ledger: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Group duplicate bookings of a ticket and tank whose date gaps are within the matching band."""
    valid_bookings = ledger.filter(is_live() & is_not_blank("ticket_number")).dropna(
        subset=TANK_DAY_KEY
    )
    daily_totals = valid_bookings.groupBy(
        *TANK_DAY_KEY, normalize_text("ticket_number", config).alias("ticket")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("net_barrels").alias("total_net"),
        F.max("net_barrels").alias("largest_net"),
    )
    ticket_key = ["tank_id", "ticket"]
    return (
        with_session_id(
            daily_totals,
            ticket_key,
            "record_date",
            "record_date",
            config.match_band_days,
        )
        .groupBy(*ticket_key, "spell")
        .agg(
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_net").alias("total_net"),
            F.max("largest_net").alias("largest_net"),
        )
        .filter(F.col("row_count") > 1)
        .drop("spell")
    )


def daily_runs_reconciliation(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Return tank-days whose oil run volumes differ between the ledger and the daily table."""
    ledger_runs = daily_run_volume(ledger).withColumnRenamed(
        "run_volume", "ledger_runs"
    )
    daily_runs = daily.select(
        *TANK_DAY_KEY,
        F.col("total_runs_oil").alias("daily_runs"),
        is_writable().alias("writable"),
    )
    issue = (
        F.when(F.isnull("writable"), "no_daily_row")
        .when(F.isnull("tickets"), "no_tickets")
        .otherwise("differs")
    )
    return (
        ledger_runs.join(daily_runs, list(TANK_DAY_KEY), "full")
        .filter(barrels_differ(F.zeroifnull("ledger_runs"), F.zeroifnull("daily_runs")))
        .select(
            *TANK_DAY_KEY, "ledger_runs", "daily_runs", issue.alias("issue"), "writable"
        )
        .fillna({"writable": False})
    )


def quality_outliers(ledger: DataFrame) -> DataFrame:
    """Return booked hauls whose gravity is an outlier for their tank by median absolute deviation.

    Both medians are exact and computed from counts of distinct readings rather than raw rows.
    """
    group_cols = ["tank_id"]
    gravity_col = "converted_gravity"
    readings = ledger.filter(is_live()).dropna(subset=[*group_cols, gravity_col])
    gravity_counts = materialize(
        readings.groupBy(*group_cols, gravity_col).count(), "gravities"
    )
    sample_sizes = gravity_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("readings")
    )
    medians = exact_median(
        gravity_counts, group_cols, gravity_col, "median_gravity"
    ).join(sample_sizes, group_cols)
    medians = materialize(medians.filter(F.col("readings") >= _MIN_READINGS), "medians")

    abs_deviation = F.abs(F.col(gravity_col) - F.col("median_gravity"))
    by_deviation = skew_join(gravity_counts, medians, group_cols).groupBy(
        *group_cols, abs_deviation.alias("distance")
    )
    deviation_counts = by_deviation.agg(F.sum("count").alias("count"))
    tank_stats = medians.join(
        exact_median(deviation_counts, group_cols, "distance", "spread"), group_cols
    )
    outliers = skew_join(
        readings,
        tank_stats,
        group_cols,
        where=abs_deviation > F.col("spread") * _OUTLIER_MAD_MULTIPLIER,
    )
    return outliers.select(
        "tank_id",
        "ticket_number",
        "record_date",
        gravity_col,
        "median_gravity",
        "spread",
    )
