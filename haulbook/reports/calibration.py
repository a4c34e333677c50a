"""Reports comparing calibration charts with the gauge readings and volumes in the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.distributed.ordered import with_previous_row
from haulbook.functions.accounting import is_live
from haulbook.functions.dates import month_start
from haulbook.operators.charts import (
    Charts,
    get_valid_chart_points,
    is_chart_effective,
    summarize_charts,
)
from haulbook.operators.daily import TANK_DAY_KEY

# A ticket is short if it reports less than this fraction of the gauged volume.
_SHORT_LOAD_RATIO = 0.97

_CHART_KEY = ("tank_id", "chart_date")


def gauge_over_short(ledger: DataFrame, charts: Charts) -> DataFrame:
    """Compare ticketed gross barrels with the gauged volume removed, per hauler and month."""
    level_cols = {"before": "open_total_inches", "after": "close_total_inches"}
    ticketed = F.col("gross_barrels")
    gauged = F.col("before") - F.col("after")
    hauls = ledger.filter(is_live() & (ticketed > 0))
    hauls = hauls.select(
        *TANK_DAY_KEY, "hauler_id", "gross_barrels", *level_cols.values()
    )
    return (
        charts.tank_volume(hauls, **level_cols)
        .filter(gauged > 0)
        .groupBy("hauler_id", month_start("record_date").alias("month"))
        .agg(
            F.count("*").alias("tickets"),
            F.sum(gauged).alias("gauged_barrels"),
            F.sum(ticketed).alias("ticketed_barrels"),
            (F.sum(ticketed) / F.sum(gauged)).alias("ticketed_share"),
            F.count_if(ticketed < gauged * _SHORT_LOAD_RATIO).alias("short_tickets"),
        )
    )


def strapping_audit(strapping: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report each chart's validity period, range, volume decreases and out-of-range readings."""
    points = with_previous_row(
        get_valid_chart_points(strapping), _CHART_KEY, ["inches"], ["barrels"]
    )
    charts = summarize_charts(
        points,
        F.count("*").alias("points"),
        F.min("inches").alias("min_inches"),
        F.max("inches").alias("max_inches"),
        F.count_if(F.col("barrels") < F.col("previous.barrels")).alias("falling_steps"),
    )
    level = F.col("close_total_inches")
    readings = ledger.filter(is_live() & F.isnotnull(level)).select(
        *TANK_DAY_KEY, level
    )
    is_out_of_range = ~level.between(F.col("min_inches"), F.col("max_inches"))
    usage = (
        skew_join(readings, charts, ["tank_id"], where=is_chart_effective())
        .groupBy(*_CHART_KEY)
        .agg(
            F.count("*").alias("tickets"),
            F.count_if(is_out_of_range).alias("tickets_outside"),
        )
    )
    count_cols = ["tickets", "tickets_outside"]
    charts_with_usage = charts.join(usage, list(_CHART_KEY), "left").fillna(
        0, count_cols
    )
    return charts_with_usage.select(
        "tank_id",
        F.col("chart_date").alias("effective_date"),
        "valid_to",
        "points",
        "min_inches",
        "max_inches",
        "falling_steps",
        *count_cols,
    )
