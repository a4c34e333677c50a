"""Daily stock and production, where production is the change in stock plus the hauled volume."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import as_struct, merge_tables, overwrite
from haulbook.functions.accounting import (
    audit_columns,
    literal_columns,
    is_live,
    is_writable,
    oil_production,
)
from haulbook.functions.gauges import first_booking_gauge
from haulbook.operators.charts import Charts, VolumeConverter
from haulbook.sources.scratch import materialize

TANK_DAY_KEY = ("tank_id", "record_date")

# Marker column with the route of the ticket that updated a daily row; null if none did.
SET_BY_COL = "_set_by"


def daily_run_volume(ledger: DataFrame, *extra_keys: str) -> DataFrame:
    """Count live ``tickets`` and sum their net ``run_volume`` per tank and accounting day."""
    live_tickets = ledger.filter(is_live()).dropna(subset=TANK_DAY_KEY)
    return live_tickets.groupBy(*TANK_DAY_KEY, *extra_keys).agg(
        F.count("*").alias("tickets"), F.sum("net_barrels").alias("run_volume")
    )


def attach_run_volume(
    staged: DataFrame, volumes: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Add the ``run_volume`` that each staged row would write to its daily row.

    This is the total in ``volumes`` for its route, tank and ``volume_date``, multiplied by the
    number of matching crosswalk entries unless ``ignore_match_count`` is set. Rows with no matching
    total update nothing and are dropped.
    """
    join_keys = {"tank_id": "tank_id", "record_date": "volume_date", "route": "route"}
    joined = skew_join(staged, volumes.drop("tickets"), join_keys)
    if config.corrections.ignore_match_count:
        return joined
    return joined.withColumn("run_volume", F.col("run_volume") * F.col("match_count"))


def get_closing_tickets(
    tickets: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Return the last row of ``attach_run_volume`` per tank and day, with its closing gauge.

    All of a day's tickets overwrite the same columns, and none writes a column that the update
    reads. Applying only the last is therefore equivalent to applying them all in order.
    """
    gauge = first_booking_gauge("close", config)
    closing = F.struct(
        "record_id",
        "route",
        "volume_date",
        "match_count",
        "run_volume",
        "close_feet",
        "close_inch",
        "close_numer",
        gauge.quarter.alias("close_quarter"),
        gauge.total_inches.alias("close_height"),
    )
    latest = tickets.groupBy(*TANK_DAY_KEY).agg(
        F.max_by(closing, "sequence").alias("closing")
    )
    return latest.select(*TANK_DAY_KEY, "closing.*")


def update_tank_daily(
    daily: DataFrame,
    closing_tickets: DataFrame,
    converter: VolumeConverter,
    run_time: datetime,
    config: LoadConfig = STANDARD_CONFIG,
) -> DataFrame:
    """Update daily rows from their closing tickets and return the full table with ``SET_BY_COL``.

    Missing days are not inserted and protected rows are unchanged. Ending stock is not carried
    forward to the next day; ``restate_daily_stock`` does that.
    """
    gauged = converter.tank_volume(closing_tickets, close_barrels="close_height")
    gauge_cols = (
        "close_feet",
        "close_inch",
        "close_quarter",
        "close_height",
        "close_barrels",
    )
    tickets = gauged.select(
        *TANK_DAY_KEY, F.struct("route", "run_volume", *gauge_cols).alias("_ticket")
    )
    joined = skew_join(daily, tickets, TANK_DAY_KEY, "left", where=is_writable())
    ticket = F.col("_ticket")
    updates = {
        "top_feet": ticket["close_feet"],
        "top_inch": ticket["close_inch"],
        "top_quarter": ticket["close_quarter"],
        "top_total_inches": ticket["close_height"],
        "ending_oil": ticket["close_barrels"],
        "total_runs_oil": ticket["run_volume"],
        "production_oil": oil_production(ticket["close_barrels"], ticket["run_volume"]),
        "ending_water": F.col("beginning_water"),
        "production_water": F.col("total_runs_water"),
        **literal_columns(codes.DAILY_CODES),
        **audit_columns(run_time, config),
    }
    updated = overwrite(joined, F.when(F.isnotnull(ticket), as_struct(updates)))
    return updated.withColumn(SET_BY_COL, ticket["route"]).drop("_ticket")


def refresh_run_totals(daily: DataFrame, ledger: DataFrame) -> DataFrame:
    """Upsert the ledger's run volumes into the daily table."""
    volumes = materialize(daily_run_volume(ledger), "volumes")
    key_conditions = [
        F.col(f"target.{key}") == F.col(f"source.{key}") for key in TANK_DAY_KEY
    ]
    run_volume = F.col("source.run_volume")
    totals = {
        "total_runs_oil": run_volume,
        "data_source_code": F.lit(codes.LOAD_SOURCE),
    }
    return merge_tables(
        daily,
        volumes,
        on=key_conditions[0] & key_conditions[1],
        update={
            **totals,
            "production_oil": oil_production(F.col("ending_oil"), run_volume),
        },
        update_if=is_writable(),
        insert={**totals, **{key: F.col(f"source.{key}") for key in TANK_DAY_KEY}},
    )


def restate_daily_stock(daily: DataFrame, charts: Charts) -> DataFrame:
    """Recompute writable rows from their gauge levels, carrying ending stock into the next day.

    Existing stock values are kept where the charts or the previous calendar day provide none. A
    tank has one row per day, so its window partition is bounded by the date range.
    """
    readings = daily.select(
        *TANK_DAY_KEY, "top_total_inches", F.struct("*").alias("_row")
    )
    gauged = charts.tank_volume(readings, _gauged="top_total_inches").select(
        "_row.*", "_gauged"
    )
    writable = is_writable()
    ending_oil = F.coalesce(F.when(writable, F.col("_gauged")), "ending_oil")

    day_window = Window.partitionBy("tank_id").orderBy("record_date")
    is_consecutive = (
        F.datediff("record_date", F.lag("record_date").over(day_window)) == 1
    )
    previous_ending_oil = F.when(
        writable & is_consecutive, F.lag("ending_oil").over(day_window)
    )
    production = oil_production(F.col("ending_oil"), F.col("total_runs_oil"))
    return (
        gauged.withColumn("ending_oil", ending_oil)
        .drop("_gauged")
        .withColumn("beginning_oil", F.coalesce(previous_ending_oil, "beginning_oil"))
        .withColumn(
            "production_oil",
            F.when(writable, production).otherwise(F.col("production_oil")),
        )
    )
