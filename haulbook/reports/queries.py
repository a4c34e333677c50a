"""Named queries that run the reports on a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from haulbook.config import AS_OF, CORRECTED_CONFIG, DIRECT_ONLY_CONFIG
from haulbook.operators.charts import Charts
from haulbook.operators.staging import stage_batch
from haulbook.plans.load import Load
from haulbook.reports import (
    calibration,
    hauls,
    identity,
    inbox,
    ledger_checks,
    load_impact,
    seals,
    statements,
    stock,
)
from haulbook.sources.tables import read_tables


def pending_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickets that would remain pending after a load, with the reason."""
    tables = read_tables(spark, folder)
    return inbox.pending_reasons(tables["inbox"], tables["tanks"], tables["crosswalk"])


def pending_backlog_aging(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Aggregate pending tickets and barrels by submitter and age."""
    return inbox.pending_backlog_aging(
        read_tables(spark, folder)["inbox"], run_time.date()
    )


def gauge_fraction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the level error of reading gauge fractions as quarters, by submitter and denominator."""
    return inbox.gauge_fraction_drift(read_tables(spark, folder)["inbox"])


def frequent_tank_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return tank numbers that appear on at least 1% of all tickets."""
    return inbox.frequent_tank_numbers(read_tables(spark, folder)["inbox"])


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 2% sample of processed tickets, stratified by submitter and month."""
    return inbox.audit_sample(read_tables(spark, folder)["inbox"])


def ambiguous_tank_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return tank numbers shared by several oil tanks and the barrels they would double-book."""
    tables = read_tables(spark, folder)
    return identity.ambiguous_tank_numbers(tables["inbox"], tables["tanks"])


def crosswalk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return crosswalk ids that multiply volumes, map to multiple tanks or map to no oil tank."""
    tables = read_tables(spark, folder)
    return identity.crosswalk_audit(tables["crosswalk"], tables["tanks"])


def route_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending tickets that resolve to different tanks by tank number and by crosswalk."""
    tables = read_tables(spark, folder)
    return identity.route_disagreements(
        tables["inbox"], tables["tanks"], tables["crosswalk"]
    )


def suggest_tank_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely match for each unmatched tank number."""
    tables = read_tables(spark, folder)
    return identity.suggest_tank_numbers(
        tables["inbox"], tables["tanks"], tables["crosswalk"]
    )


def tank_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tanks that cannot be distinguished by the identifiers on a ticket."""
    tables = read_tables(spark, folder)
    return identity.tank_identity_groups(tables["tanks"], tables["crosswalk"])


def current_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each haul, dropping duplicates and superseded corrections."""
    return hauls.current_tickets(read_tables(spark, folder)["inbox"])


def seal_custody_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return hauls whose removed seal differs from the one installed by the previous haul."""
    return hauls.seal_custody_breaks(read_tables(spark, folder)["inbox"])


def meter_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Return metered hauls whose opening reading differs from the previous closing reading."""
    return hauls.meter_continuity(read_tables(spark, folder)["inbox"])


def overlapping_hauls(spark: SparkSession, folder: str) -> DataFrame:
    """Return hauls with unreliable gauges because another truck was loading at the same time."""
    return hauls.overlapping_hauls(read_tables(spark, folder)["inbox"])


def processed_ticket_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each ticket marked as processed exists in the ledger."""
    return ledger_checks.processed_ticket_check(read_tables(spark, folder))


def ledger_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickets that are booked more than once on a tank within a few days."""
    return ledger_checks.ledger_duplicate_groups(
        read_tables(spark, folder)["run_tickets"]
    )


def daily_runs_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return tank-days whose oil runs in the daily table do not match the ledger."""
    tables = read_tables(spark, folder)
    return ledger_checks.daily_runs_reconciliation(
        tables["run_tickets"], tables["tank_daily"]
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked hauls whose gravity is an outlier for their tank."""
    return ledger_checks.quality_outliers(read_tables(spark, folder)["run_tickets"])


def hauler_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly run statement for each purchaser and hauler."""
    return statements.hauler_statement(read_tables(spark, folder)["run_tickets"])


def state_run_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up oil runs by state, month and product type with subtotals, for state filings."""
    tables = read_tables(spark, folder)
    return statements.state_run_rollup(tables["run_tickets"], tables["tanks"])


def month_cutoff_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Sum barrels hauled in one month but booked in another, for month-end accruals."""
    tables = read_tables(spark, folder)
    return statements.month_cutoff_accrual(tables["run_tickets"], tables["tanks"])


def approx_load_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate load size quantiles per hauler and month."""
    return statements.approx_load_quantiles(read_tables(spark, folder)["run_tickets"])


def approx_distinct_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct ticket and tank counts, per month and overall."""
    return statements.approx_distinct_tickets(read_tables(spark, folder)["run_tickets"])


def stock_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find date gaps and days whose beginning stock differs from the previous ending stock."""
    return stock.stock_continuity_breaks(read_tables(spark, folder)["tank_daily"])


def monthly_tank_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build each tank's month-end stock statement and check whether it balances."""
    return stock.monthly_tank_balance(read_tables(spark, folder)["tank_daily"])


def top_tanks_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten oil tanks by production for each state and month."""
    tables = read_tables(spark, folder)
    return stock.top_tanks_by_state(tables["tank_daily"], tables["tanks"])


def rolling_production(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tank's rolling 7-day and 30-day mean production and flag sharp drops."""
    return stock.rolling_production(read_tables(spark, folder)["tank_daily"])


def gauge_over_short(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ticketed and gauged barrels per hauler and month to detect short loads."""
    tables = read_tables(spark, folder)
    return calibration.gauge_over_short(
        tables["run_tickets"], Charts(tables["strapping"])
    )


def strapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each calibration chart's effective period, range, errors and out-of-range gauges."""
    tables = read_tables(spark, folder)
    return calibration.strapping_audit(tables["strapping"], tables["run_tickets"])


def seal_service_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each seal's service period and flag replaced seals that are still marked active."""
    return seals.seal_service_periods(read_tables(spark, folder)["seals"])


def seal_number_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Return single-use seal numbers that are recorded for more than one tank."""
    return seals.seal_number_reuse(read_tables(spark, folder)["seals"])


def seal_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each seal through its predecessors to the root of its replacement chain."""
    return seals.seal_lineage(read_tables(spark, folder)["seals"])


def load_adjustments(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Report how a load would change booked barrels per tank and month, including closed months."""
    return load_impact.load_adjustments(Load(read_tables(spark, folder), run_time))


def skipped_daily_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickets that a load would mark processed without updating a daily row."""
    return load_impact.skipped_daily_updates(Load(read_tables(spark, folder), AS_OF))


def closing_order_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return tank-days whose direct-route ending stock does not come from the latest ticket."""
    tables = read_tables(spark, folder)
    staged_df = stage_batch(tables, DIRECT_ONLY_CONFIG)
    return load_impact.closing_order_impact(staged_df, Charts(tables["strapping"]))


def mapped_volume_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily rows whose crosswalk run volume would be from another day or multiplied."""
    return load_impact.mapped_volume_impact(Load(read_tables(spark, folder), AS_OF))


def seal_order_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return seals that a load would leave active only because it orders tickets by record id."""
    return load_impact.seal_order_impact(Load(read_tables(spark, folder), AS_OF))


def double_booking_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickets that a single load would insert more than once, with the surplus barrels."""
    return load_impact.double_booking_impact(Load(read_tables(spark, folder), AS_OF))


def corrections_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily runs and production that would change with all four corrections enabled."""
    return load_impact.corrections_impact(
        read_tables(spark, folder), AS_OF, CORRECTED_CONFIG
    )
