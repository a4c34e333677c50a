"""Per-tank decline curve forecasts, used for haul planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.numbers import clip

_LEVEL_DAYS = 14
_MAX_DAILY_CHANGE = 0.05
_MAX_GROWTH = 2.0


def fit_decline(daily: DataFrame, start: date) -> DataFrame:
    """Fit ``production = level * exp(rate * days since start)`` per tank on days before ``start``.

    Outages and late gauge readings cause outliers, so the fit uses medians. The ``rate`` is the
    slope of log production between the first and last third of the producing days. The ``level``
    is the median of the latest days, each projected to ``start``. A tank has one row per day, so
    window partitions are bounded by the date range, and all windows share one shuffle.
    """
    oil, day = F.col("production_oil"), F.col("day")
    history = daily.filter((F.col("record_date") < start) & F.isnotnull(oil)).select(
        "tank_id", oil, F.datediff("record_date", F.lit(start)).alias("day")
    )
    day_window = Window.partitionBy("tank_id").orderBy("day")
    tank_window = Window.partitionBy("tank_id")
    progress = F.try_divide(
        F.count_if(oil > 0).over(day_window), F.count_if(oil > 0).over(tank_window)
    )
    days_left = F.count("*").over(tank_window) - F.row_number().over(day_window)
    ranked = history.withColumns(
        {"progress": progress, "latest": days_left < _LEVEL_DAYS}
    )

    def median_delta(value: Column) -> Column:
        is_early = (oil > 0) & (F.col("progress") <= 1 / 3)
        is_late = (oil > 0) & (F.col("progress") > 2 / 3)
        return F.median(F.when(is_late, value)) - F.median(F.when(is_early, value))

    slope = F.zeroifnull(F.try_divide(median_delta(F.log(oil)), median_delta(day)))
    fits = ranked.groupBy("tank_id").agg(
        F.count("*").alias("training_days"),
        clip(slope, -_MAX_DAILY_CHANGE, _MAX_DAILY_CHANGE).alias("rate"),
        F.collect_list(F.when(F.col("latest"), F.struct(day, oil.alias("oil")))).alias(
            "latest"
        ),
    )
    projected = F.transform(
        "latest", lambda obs: obs["oil"] * _growth_factor(-obs["day"])
    )
    level = F.get(F.sort_array(projected), F.shiftright(F.size("latest"), 1))
    return fits.select("tank_id", "training_days", "rate", level.alias("level"))


def _growth_factor(days: Column) -> Column:
    """Return ``exp(rate * days)``, capped to limit compounding growth over long gaps."""
    return F.least(F.exp(F.col("rate") * days), F.lit(_MAX_GROWTH))


def forecast_production(
    daily: DataFrame, start: date, horizon_days: int = 14, min_training_days: int = 28
) -> DataFrame:
    """Forecast each tank's daily production from ``start``, with actuals where available."""
    fits = fit_decline(daily, start).filter(F.col("training_days") >= min_training_days)
    horizon = fits.withColumn("ahead", F.explode(F.lit(list(range(horizon_days)))))
    forecasts = horizon.withColumns(
        {
            "forecast_date": F.date_add(F.lit(start), "ahead"),
            "forecast_oil": F.greatest(
                F.col("level") * _growth_factor(F.col("ahead")), F.lit(0.0)
            ),
        }
    )
    actuals = daily.filter(F.col("record_date") >= start).select(
        "tank_id",
        F.col("record_date").alias("forecast_date"),
        F.col("production_oil").alias("actual_oil"),
    )
    return forecasts.join(actuals, ["tank_id", "forecast_date"], "left").select(
        "tank_id", "forecast_date", "training_days", "actual_oil", "forecast_oil"
    )
