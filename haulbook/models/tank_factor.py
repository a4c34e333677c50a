"""Estimate each tank's barrels per inch from its hauls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.distributed.joins import skew_join
from haulbook.functions.accounting import is_live
from haulbook.operators.charts import SiteRule, get_valid_chart_points


def _gauge_drop() -> Column:
    return F.col("open_total_inches") - F.col("close_total_inches")


def _filter_measured_hauls(ledger: DataFrame) -> DataFrame:
    return ledger.filter(is_live() & (F.col("gross_barrels") > 0) & (_gauge_drop() > 0))


def estimate_tank_factors(ledger: DataFrame, min_tickets: int = 5) -> DataFrame:
    """Fit ``barrels_per_inch`` per tank: the least-squares slope of gross barrels on gauge drop."""
    slope = F.try_divide(
        F.sum(_gauge_drop() * F.col("gross_barrels")),
        F.sum(_gauge_drop() * _gauge_drop()),
    )
    by_tank = _filter_measured_hauls(ledger).groupBy("tank_id")
    fits = by_tank.agg(F.count("*").alias("tickets"), slope.alias("barrels_per_inch"))
    return fits.filter(F.col("tickets") >= min_tickets)


def volumes_by_factor(ledger: DataFrame) -> SiteRule:
    """Build a volume rule for a site without charts: height times the tank's fitted factor."""

    def barrels(
        tank: Column, day: Column, feet: Column, inch: Column, quarters: Column
    ) -> Column:
        return (12.0 * feet + inch + quarters / 4) * F.col("barrels_per_inch")

    return SiteRule(barrels, estimate_tank_factors(ledger).drop("tickets"))


def fit_tank_factor(
    ledger: DataFrame, strapping: DataFrame, min_tickets: int = 5
) -> DataFrame:
    """Return ``estimate_tank_factors`` with RMSE, to replace a missing chart or validate one.

    Residuals need a second pass: deriving them from the first pass's sums causes catastrophic
    cancellation when the fit is good.
    """
    residual = F.col("gross_barrels") - F.col("barrels_per_inch") * _gauge_drop()
    scored = (
        skew_join(
            _filter_measured_hauls(ledger),
            estimate_tank_factors(ledger, min_tickets),
            ["tank_id"],
        )
        .groupBy("tank_id", "tickets", "barrels_per_inch")
        .agg(F.sqrt(F.avg(residual * residual)).alias("rms_error"))
    )
    chart_flags = (
        get_valid_chart_points(strapping)
        .select("tank_id", F.lit(True).alias("has_chart"))
        .distinct()
    )
    return scored.join(chart_flags, "tank_id", "left").fillna({"has_chart": False})
