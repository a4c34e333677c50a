"""Time series reports on stock and production.

A tank has at most one daily row per date, so its window partition is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.accounting import barrels_differ, is_oil
from haulbook.functions.dates import month_start
from haulbook.operators.daily import TANK_DAY_KEY

# Flag a 7-day mean below this fraction of the 30-day mean, given enough days and production.
_SHARP_DROP_RATIO = 0.7
_MIN_DAYS = {7: 4, 30: 15}
_MIN_MONTH_MEAN = 1


def stock_continuity_breaks(daily_df: DataFrame) -> DataFrame:
    """Return daily rows that follow a date gap or do not begin with the previous ending stock."""
    tank_window = Window.partitionBy("tank_id").orderBy("record_date")
    previous_date = F.lag("record_date").over(tank_window)
    lagged_df = daily_df.select(
        *TANK_DAY_KEY,
        previous_date.alias("previous_date"),
        (F.datediff("record_date", previous_date) - 1).alias("missing_days"),
        F.lag("ending_oil").over(tank_window).alias("previous_ending"),
        "beginning_oil",
    )
    is_mismatch = barrels_differ(F.col("previous_ending"), F.col("beginning_oil"))
    issue = (
        F.when(F.col("missing_days") > 0, "gap")
        .when(F.isnull(is_mismatch), "unknown")
        .when(is_mismatch, "mismatch")
    )
    return lagged_df.withColumn("issue", issue).dropna(
        subset=["previous_date", "issue"]
    )


def _date_if_not_null(column: str) -> Column:
    return F.when(F.isnotnull(column), F.col("record_date"))


def monthly_tank_balance(daily_df: DataFrame) -> DataFrame:
    """Reconcile opening stock, production, runs and closing stock per tank and month."""
    monthly_df = daily_df.groupBy(
        "tank_id", month_start("record_date").alias("month")
    ).agg(
        F.count("*").alias("days"),
        F.min_by("beginning_oil", _date_if_not_null("beginning_oil")).alias(
            "opening_oil"
        ),
        F.sum("production_oil").alias("production_oil"),
        F.sum("total_runs_oil").alias("runs_oil"),
        F.max_by("ending_oil", _date_if_not_null("ending_oil")).alias("closing_oil"),
        F.sum("production_water").alias("production_water"),
        F.count_if(F.col("production_oil") < 0).alias("negative_days"),
    )
    expected_closing = (
        F.col("opening_oil") + F.col("production_oil") - F.col("runs_oil")
    )
    return monthly_df.withColumn(
        "balanced", ~barrels_differ(expected_closing, F.col("closing_oil"))
    )


def top_tanks_by_state(
    daily_df: DataFrame, tanks_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top oil tanks by production for each state and month.

    Spark applies the limit per task before the shuffle, so no task receives all of a large state.
    """
    production_df = daily_df.dropna(subset="production_oil")
    grouped = production_df.groupBy(
        "tank_id", month_start("record_date").alias("month")
    )
    # A decimal sum is exact, so rounding does not depend on row order. Values that could overflow
    # the decimal are summed as doubles.
    barrels = F.col("production_oil")
    in_range = F.abs(barrels) < 1e15
    decimal_sum = F.round(
        F.sum(F.when(in_range, barrels).otherwise(0).cast("decimal(38, 18)")), 2
    )
    out_of_range_sum = F.sum(F.when(in_range, 0).otherwise(barrels))
    totals_df = grouped.agg(
        (decimal_sum.cast("double") + out_of_range_sum).alias("production_oil")
    )
    rank_window = Window.partitionBy("state_id", "month").orderBy(
        F.desc("production_oil"), "tank_id"
    )
    return (
        totals_df.join(
            tanks_df.filter(is_oil()).select("tank_id", "tank_name", "state_id"),
            "tank_id",
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "state_id", "month", "position", "tank_id", "tank_name", "production_oil"
        )
    )


def rolling_production(daily_df: DataFrame) -> DataFrame:
    """Compute rolling 7-day and 30-day mean production per tank-day and flag sharp drops."""
    tank_window = Window.partitionBy("tank_id").orderBy(F.unix_date("record_date"))
    rolling_cols = []
    week_mean = F.col("mean_7")
    month_mean = F.col("mean_30")
    is_sharp_drop = (month_mean > _MIN_MONTH_MEAN) & (
        week_mean < month_mean * _SHARP_DROP_RATIO
    )
    for days, min_days in _MIN_DAYS.items():
        window = tank_window.rangeBetween(1 - days, Window.currentRow)
        rolling_cols.append(
            F.count("production_oil").over(window).alias(f"days_{days}")
        )
        rolling_cols.append(F.avg("production_oil").over(window).alias(f"mean_{days}"))
        is_sharp_drop &= F.col(f"days_{days}") >= min_days
    return daily_df.select(*TANK_DAY_KEY, *rolling_cols).withColumn(
        "sharp_drop", is_sharp_drop
    )
