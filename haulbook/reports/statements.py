"""Monthly ledger aggregates for purchasers, haulers, states and the month-end close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.functions.accounting import is_live, is_oil
from haulbook.functions.dates import month_start
from haulbook.functions.text import normalize_text, is_not_blank

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 2000  # The relative rank error is at most 1 / accuracy.
_SKETCH_BITS = 15  # 32,768 buckets: a standard error of 0.6 percent.


def _net_weighted_mean(column: str) -> Column:
    weight = F.when(
        (F.col("net_barrels") > 0) & F.isnotnull(column), F.col("net_barrels")
    )
    return F.sum(weight * F.col(column)) / F.sum(weight)


def hauler_statement(ledger_df: DataFrame) -> DataFrame:
    """Aggregate oil volumes and volume-weighted quality per purchaser, hauler and month."""
    hauls_df = ledger_df.filter(is_live() & is_oil()).dropna(subset="record_date")
    return hauls_df.groupBy(
        "purchaser_id", "hauler_id", month_start("record_date").alias("month")
    ).agg(
        F.count("*").alias("tickets"),
        F.count_distinct("tank_id").alias("tank_count"),
        F.sum("gross_barrels").alias("gross_barrels"),
        F.sum("net_barrels").alias("net_barrels"),
        _net_weighted_mean("converted_gravity").alias("mean_gravity"),
        _net_weighted_mean("bsw_percent").alias("mean_bsw"),
    )


def _aggregate_by_tank(
    hauls_df: DataFrame, tanks_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate by tank and group, then add each tank's state. Pre-aggregating shrinks the join."""
    totals_df = hauls_df.groupBy("tank_id", *group_cols).agg(
        F.count("*").alias("tickets"), F.sum("net_barrels").alias("net_barrels")
    )
    return skew_join(
        totals_df, tanks_df.select("tank_id", "state_id"), ["tank_id"], "left"
    )


def _build_state_aggregates() -> list[Column]:
    return [
        F.sum("tickets").alias("tickets"),
        F.count_distinct("tank_id").alias("tank_count"),
        F.sum("net_barrels").alias("net_barrels"),
    ]


def state_run_rollup(ledger_df: DataFrame, tanks_df: DataFrame) -> DataFrame:
    """Roll up oil runs by state, month and product type; ``level`` counts a row's grouping keys."""
    group_keys = ["state_id", "month", "product_type"]
    oil_runs_df = ledger_df.filter(is_live() & is_oil())
    totals_df = _aggregate_by_tank(
        oil_runs_df, tanks_df, month_start("record_date").alias("month"), "product_type"
    )
    level = (len(group_keys) - F.bit_count(F.grouping_id())).alias("level")
    rollup_df = totals_df.rollup(*group_keys).agg(level, *_build_state_aggregates())
    return rollup_df.select(
        "level", *group_keys, "tickets", "tank_count", "net_barrels"
    )


def month_cutoff_accrual(ledger_df: DataFrame, tanks_df: DataFrame) -> DataFrame:
    """Sum barrels hauled in one month and booked in another, per state."""
    haul_month = month_start("ticket_date")
    booked_month = month_start("record_date")
    cross_month_df = ledger_df.filter(is_live() & (haul_month != booked_month))
    totals_df = _aggregate_by_tank(
        cross_month_df,
        tanks_df,
        haul_month.alias("haul_month"),
        booked_month.alias("booked_month"),
    )
    return totals_df.groupBy("state_id", "haul_month", "booked_month").agg(
        *_build_state_aggregates()
    )


def approx_load_quantiles(ledger_df: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 load sizes per hauler and month using mergeable sketches."""
    hauls_df = ledger_df.filter(is_live() & (F.col("net_barrels") > 0)).dropna(
        subset="record_date"
    )
    quantiles = F.percentile_approx(
        "net_barrels", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    grouped = hauls_df.groupBy("hauler_id", month_start("record_date").alias("month"))
    summary_df = grouped.agg(
        F.count("*").alias("tickets"), quantiles.alias("quantiles")
    )
    quantile_cols = {
        name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)
    }
    return summary_df.withColumns(quantile_cols).drop("quantiles")


def approx_distinct_tickets(ledger_df: DataFrame) -> DataFrame:
    """Estimate distinct tickets and tanks per month; the row with a null month is the grand total.

    The grand total merges the monthly HyperLogLog sketches, so the ledger is scanned once.
    """
    hauls_df = ledger_df.filter(is_live() & is_not_blank("ticket_number"))
    hauls_df = hauls_df.dropna(subset=["tank_id", "record_date"])
    ticket_hash = F.xxhash64("tank_id", normalize_text("ticket_number"))
    monthly_sketches_df = hauls_df.groupBy(
        month_start("record_date").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(ticket_hash, _SKETCH_BITS).alias("tickets"),
        F.hll_sketch_agg("tank_id", _SKETCH_BITS).alias("tanks"),
    )
    return monthly_sketches_df.rollup("month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("distinct_tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("tanks")).alias("distinct_tanks"),
    )
