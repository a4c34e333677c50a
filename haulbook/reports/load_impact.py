"""Reports on how a load changes the booked tables and where legacy rules give suspect results."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import MAPPED, Corrections, LoadConfig
from haulbook.distributed.concurrent import run_concurrently
from haulbook.distributed.joins import skew_join
from haulbook.distributed.merge import ACTION_COL, INSERTED, UNCHANGED, UPDATED
from haulbook.functions.accounting import barrels_differ, is_live, is_writable
from haulbook.functions.dates import month_start
from haulbook.functions.gauges import gauge_from_quarters
from haulbook.functions.ordering import processing_sort_key
from haulbook.functions.text import normalize_text, is_not_blank
from haulbook.operators.charts import Charts
from haulbook.operators.daily import TANK_DAY_KEY
from haulbook.operators.ledger import LEDGER_COLUMNS
from haulbook.operators.pruning import build_date_pruning_filter
from haulbook.operators.seals import RETIRED
from haulbook.plans.load import Load
from haulbook.reports.ledger_checks import ledger_duplicate_groups
from haulbook.sources.scratch import materialize
from haulbook.sources.tables import Tables

_MONTH_DAYS = 31


def load_adjustments(load: Load) -> DataFrame:
    """Return booked barrels before and after a load for each tank and month that it changes.

    The month before the run month is still open; earlier months are flagged as ``prior_period``.
    """
    month = month_start("record_date").alias("month")
    net_barrels = F.col("net_barrels")
    date_filter = build_date_pruning_filter(
        load.staged, load.config.match_band_days + _MONTH_DAYS
    )
    row_filter = is_live() & (date_filter | F.isnull("record_date"))
    before_df = (
        load.tables["run_tickets"]
        .filter(row_filter)
        .select("tank_id", month, net_barrels.alias("old"))
    )
    after_df = (
        load.ledger()
        .filter(row_filter)
        .select("tank_id", month, net_barrels.alias("new"), ACTION_COL)
    )
    open_month = F.add_months(month_start(F.lit(load.run_time.date())), -1)
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("tank_id", "month")
        .agg(
            F.count_if(F.col(ACTION_COL) == INSERTED).alias("inserted_rows"),
            F.count_if(F.col(ACTION_COL) == UPDATED).alias("updated_rows"),
            F.zeroifnull(F.sum("old")).alias("net_before"),
            F.zeroifnull(F.sum("new")).alias("net_after"),
        )
        .filter(F.col("inserted_rows") + F.col("updated_rows") > 0)
        .withColumn("prior_period", F.col("month") < open_month)
    )


def skipped_daily_updates(load: Load) -> DataFrame:
    """Return tickets that a load marks processed without updating a daily row, with the reason."""
    pruned_daily_df = load.tables["tank_daily"].filter(load.near_batch())
    tank_days_df = pruned_daily_df.select(
        *TANK_DAY_KEY, is_writable().alias("writable")
    )
    volume_join_keys = {
        "tank_id": "tank_id",
        "record_date": "volume_date",
        "route": "route",
    }
    with_volumes_df = skew_join(
        load.staged, load.run_volumes(), volume_join_keys, "left"
    )
    reason = (
        F.when(F.isnull("record_date"), "no_date")
        .when(F.isnull("writable"), "no_daily_row")
        .when(~F.col("writable"), "protected")
        .when(F.isnull("tickets"), "no_volume")
    )
    joined_df = skew_join(with_volumes_df, tank_days_df, TANK_DAY_KEY, "left")
    return joined_df.select(
        "record_id",
        "tank_id",
        "route",
        "record_date",
        "net_barrels",
        reason.alias("reason"),
    ).dropna(subset="reason")


def closing_order_impact(staged_df: DataFrame, charts: Charts) -> DataFrame:
    """Compare ending stock on tank-days whose last ticket differs by record id and by time."""
    ticket = F.struct(
        "record_id", gauge_from_quarters("close").total_inches.alias("height")
    )
    dated_df = staged_df.dropna(subset="record_date")
    tank_days_df = dated_df.groupBy(*TANK_DAY_KEY).agg(
        F.count("*").alias("tickets"),
        F.max_by(ticket, "sequence").alias("by_id"),
        F.max_by(ticket, F.struct("ticket_ts", "sequence")).alias("by_time"),
    )
    mismatched_df = tank_days_df.filter("by_id.record_id != by_time.record_id").select(
        *TANK_DAY_KEY,
        "tickets",
        F.col("by_id.record_id").alias("record_by_id"),
        F.col("by_time.record_id").alias("record_by_time"),
        F.col("by_id.height").alias("id_height"),
        F.col("by_time.height").alias("time_height"),
    )
    volumes_df = charts.tank_volume(
        mismatched_df, barrels_by_id="id_height", barrels_by_time="time_height"
    )
    return volumes_df.drop("id_height", "time_height", "chart_date")


def mapped_volume_impact(load: Load) -> DataFrame:
    """Return daily rows whose crosswalk run volume is from another day, multiplied, or both."""
    is_other_day = F.col("volume_date") != F.col("record_date")
    is_multiplied = F.col("match_count") > 1
    is_mapped = F.col("route") == MAPPED
    writable_days_df = load.tables["tank_daily"].filter(
        load.near_batch() & is_writable()
    )
    affected_df = (
        load.closing_tickets()
        .filter(is_mapped & (is_other_day | is_multiplied))
        .join(writable_days_df, list(TANK_DAY_KEY), "semi")
        .withColumnRenamed("run_volume", "booked_runs")
    )
    cause = (
        F.when(~is_multiplied, "other_day")
        .when(~is_other_day, "multiplied")
        .otherwise("both")
    )
    return affected_df.join(
        load.run_volumes().filter(is_mapped), list(TANK_DAY_KEY), "left"
    ).select(
        *TANK_DAY_KEY,
        "record_id",
        "volume_date",
        "match_count",
        cause.alias("cause"),
        "booked_runs",
        F.col("run_volume").alias("ledger_runs"),
    )


def seal_order_impact(load: Load) -> DataFrame:
    """Return seals that a load installs and leaves active but would retire in ticket time order."""
    corrections = replace(load.config.corrections, order_by_ticket_time=True)
    time_ordered_config = replace(load.config, corrections=corrections)
    reordered_df = load.staged.withColumn(
        "sequence", processing_sort_key(time_ordered_config)
    )
    time_ordered_load = Load(
        load.tables, load.run_time, time_ordered_config, reordered_df
    )
    actual_df, time_ordered_df = run_concurrently(
        reordered_df.sparkSession, load.seals, time_ordered_load.seals
    )
    join_keys = {
        "number": normalize_text("seal_number", load.config),
        "tank_id": F.col("object_id"),
    }
    retired_by_time_df = (
        time_ordered_df.filter(RETIRED)
        .withColumns(join_keys)
        .select(*join_keys)
        .distinct()
    )
    removals_df = (
        load.staged.filter(is_not_blank("seal_on"))
        .groupBy(normalize_text("seal_off", load.config).alias("number"), "tank_id")
        .agg(F.max_by("record_id", "sequence").alias("removed_by"))
    )
    not_retired = ~F.col("on_flag").eqNullSafe(codes.SEAL_RETIRED)
    installed_df = actual_df.filter((F.col(ACTION_COL) != UNCHANGED) & not_retired)
    affected_df = skew_join(
        skew_join(installed_df, retired_by_time_df, join_keys, "semi"),
        removals_df,
        join_keys,
        "left",
    )
    return affected_df.selectExpr(
        "object_id AS tank_id",
        "seal_number",
        "date_on",
        "ticket_number_on",
        "removed_by",
    )


def double_booking_impact(load: Load) -> DataFrame:
    """Return tickets that a load inserts more than once because they were resent while pending.

    ``surplus_barrels`` is the total inserted volume minus the largest version. Tickets without a
    number or a date can only be matched on content, so only their exact duplicates are counted.
    """
    inserted_df = materialize(
        load.ledger().filter(F.col(ACTION_COL) == INSERTED), "inserted"
    )
    missing_key_df = inserted_df.filter(
        ~is_not_blank("ticket_number") | F.isnull("record_date")
    )
    exact_duplicates_df = (
        missing_key_df.groupBy(*LEDGER_COLUMNS).count().filter(F.col("count") > 1)
    )
    exact_groups_df = exact_duplicates_df.select(
        "tank_id",
        normalize_text("ticket_number").alias("ticket"),
        F.col("record_date").alias("first_date"),
        F.col("record_date").alias("last_date"),
        F.col("count").alias("row_count"),
        (F.col("count") * F.col("net_barrels")).alias("total_net"),
        F.col("net_barrels").alias("largest_net"),
    )
    duplicate_groups_df = ledger_duplicate_groups(inserted_df, load.config).unionByName(
        exact_groups_df
    )
    return duplicate_groups_df.withColumn(
        "surplus_barrels", F.col("total_net") - F.col("largest_net")
    )


def corrections_impact(
    tables: Tables, run_time: datetime, config: LoadConfig
) -> DataFrame:
    """Return daily rows whose runs or production change under the configured corrections."""
    metrics = ("total_runs_oil", "production_oil")

    def compute_daily_metrics(prefix: str, load_config: LoadConfig) -> DataFrame:
        # Corrections never change a record date, so both loads are pruned to the same dates.
        load = Load(tables, run_time, load_config)
        pruned_daily_df = load.daily().filter(load.near_batch())
        return pruned_daily_df.selectExpr(
            *TANK_DAY_KEY, *[f"{metric} AS {prefix}_{metric}" for metric in metrics]
        )

    def metric_differs(metric: str) -> Column:
        old = F.col(f"standard_{metric}")
        new = F.col(f"corrected_{metric}")
        return barrels_differ(old, new) | (F.isnull(old) != F.isnull(new))

    standard_df, corrected_df = run_concurrently(
        tables["inbox"].sparkSession,
        lambda: compute_daily_metrics(
            "standard", replace(config, corrections=Corrections())
        ),
        lambda: compute_daily_metrics("corrected", config),
    )
    return standard_df.join(corrected_df, list(TANK_DAY_KEY)).filter(
        reduce(or_, map(metric_differs, metrics))
    )
