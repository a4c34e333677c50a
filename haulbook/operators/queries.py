"""Named queries that each run one step of the load against a folder of tables.

Queries that write a table use the ``output`` folder, or scratch storage if none is given.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.config import (
    AS_OF,
    DIRECT_ONLY_CONFIG,
    MAPPED_ONLY_CONFIG,
    STANDARD_CONFIG,
    LoadConfig,
)
from haulbook.distributed.merge import ACTION_COL, UNCHANGED
from haulbook.functions.accounting import is_writable
from haulbook.functions.dates import record_date, same_day_record_date
from haulbook.functions.gauges import SIDES, gauge_from_fraction, gauge_from_quarters
from haulbook.operators import bands, daily, inbox, ledger, matching, seals, staging
from haulbook.operators.charts import Charts
from haulbook.plans.load import Load
from haulbook.sources.schemas import GAUGE_FIELDS, SCHEMAS
from haulbook.sources.scratch import materialize, new_scratch_path, write_table
from haulbook.sources.tables import read_tables

_log = logging.getLogger(__name__)

_STOCK_COLUMNS = ("beginning_oil", "ending_oil", "total_runs_oil", "production_oil")


def _write_output(df: DataFrame, name: str, output: str | None) -> DataFrame:
    path = (
        f"{output}/{name}.parquet"
        if output
        else new_scratch_path(df.sparkSession, name)
    )
    _log.info("Writing %s to %s", name, path)
    return write_table(df, path)


def parse_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each ticket's dates, volumes and gauges, and flag whether all are well formed."""
    return inbox.cast_ticket_fields(read_tables(spark, folder)["inbox"]).select(
        "record_id",
        "ticket_date",
        "open_date",
        "close_date",
        "open_odometer",
        "close_odometer",
        "gross_barrels",
        "net_barrels",
        "bsw_percent",
        *GAUGE_FIELDS,
        "well_formed",
    )


def quarantine_bad_numbers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write malformed pending tickets to a quarantine table and return each invalid field."""
    rejected = inbox.malformed_tickets(
        inbox.scan_pending(read_tables(spark, folder)["inbox"])
    )
    return inbox.find_malformed_values(_write_output(rejected, "quarantine", output))


def ticket_record_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's accounting date under both the standard and same-day rules."""
    return read_tables(spark, folder)["inbox"].select(
        "record_id",
        record_date("ticket_ts").alias("standard_date"),
        same_day_record_date("ticket_ts").alias("state_date"),
    )


def filter_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eligible pending tickets with their join keys and direct-route eligibility."""
    tickets = matching.filter_eligible(read_tables(spark, folder)["inbox"])
    is_direct_eligible = F.coalesce(matching.suits_direct_route(), F.lit(False)).alias(
        "suits_direct_route"
    )
    return tickets.select(
        "record_id", *matching.SITE_KEY, "net_barrels", is_direct_eligible
    )


def gauge_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's opening and closing levels under both the insert and update rules."""

    def build_readings(side: str) -> Column:
        insert_gauge = gauge_from_quarters(side)
        update_gauge = gauge_from_fraction(side)
        return F.struct(
            F.lit(side).alias("side"),
            insert_gauge.quarter.alias("insert_quarter"),
            insert_gauge.total_inches.alias("insert_inches"),
            update_gauge.quarter.alias("update_quarter"),
            update_gauge.total_inches.alias("update_inches"),
        )

    tickets = inbox.cast_ticket_fields(read_tables(spark, folder)["inbox"])
    return tickets.select("record_id", F.inline(F.array(*map(build_readings, SIDES))))


def match_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Match pending tickets to oil tanks by tank number."""
    tables = read_tables(spark, folder)
    matched = matching.match_direct(
        matching.filter_eligible(tables["inbox"]), tables["tanks"]
    )
    return matched.select("record_id", "tank_id", "tank_key", "net_barrels")


def match_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Match pending tickets to oil tanks through the crosswalk and count the matching entries."""
    tables = read_tables(spark, folder)
    tickets = matching.filter_eligible(tables["inbox"])
    matched = matching.match_crosswalk(tickets, tables["crosswalk"], tables["tanks"])
    return matched.select("record_id", "tank_id", "match_count", "net_barrels")


def _materialize_staged_batch(
    spark: SparkSession, folder: str, config: LoadConfig, *extra_columns: str
) -> DataFrame:
    tables = read_tables(spark, folder)
    batch = staging.lookup_seal_type(
        staging.stage_batch(tables, config), tables["seal_types"]
    )
    projected = batch.select(
        "record_id",
        "tank_id",
        "ticket_number",
        "ticket_date",
        "record_date",
        "volume_date",
        "match_count",
        "tank_name",
        "product_code",
        "product_type",
        "oil_water_run_flag",
        "hauler_id",
        "seal_type",
        "seal_off",
        "seal_on",
        "gross_barrels",
        "net_barrels",
        *GAUGE_FIELDS,
        *extra_columns,
    )
    return materialize(projected, "staged")


def stage_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the direct route's batch with its accounting date, product, hauler and seal type."""
    return _materialize_staged_batch(spark, folder, DIRECT_ONLY_CONFIG)


def stage_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the crosswalk route's batch, using the date rule for each tank's state."""
    return _materialize_staged_batch(spark, folder, MAPPED_ONLY_CONFIG)


def stage_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the batch for both routes, using the crosswalk for tickets with no direct match."""
    return _materialize_staged_batch(spark, folder, STANDARD_CONFIG, "route")


def sequence_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the processing order of directly matched tickets per tank, marking each day's last."""
    return staging.sequence_records(
        staging.stage_batch(read_tables(spark, folder), DIRECT_ONLY_CONFIG)
    )


def new_ledger_rows(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the ledger row that would be inserted for each directly matched ticket."""
    staged = staging.stage_batch(read_tables(spark, folder), DIRECT_ONLY_CONFIG)
    return ledger.to_run_tickets(staged, run_time).select(
        "record_id", *ledger.LEDGER_COLUMNS
    )


def match_date_band(spark: SparkSession, folder: str) -> DataFrame:
    """Join each directly matched ticket to its live ledger rows, if any."""
    tables = read_tables(spark, folder)
    joined = bands.match_date_band(
        staging.stage_batch(tables, DIRECT_ONLY_CONFIG), tables["run_tickets"]
    )
    net_differs = F.isnotnull("ledger_net") & (
        F.col("ledger_net") != F.col("net_barrels")
    )
    return joined.select(
        "record_id",
        "tank_id",
        "ledger_date",
        "ledger_net",
        F.datediff("ledger_date", "record_date").alias("day_offset"),
        F.when(F.isnotnull("ledger_date"), net_differs).alias("net_differs"),
    )


def _build_merged_ledger(load: Load, output: str | None) -> DataFrame:
    _write_output(load.update_problems(), "update_problems", output)
    return load.ledger().select(
        *ledger.LEDGER_COLUMNS, F.col(ACTION_COL).alias("action")
    )


def upsert_changed_tickets(
    spark: SparkSession,
    folder: str,
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return the ledger after the direct upsert, which updates a row only if its net volume differs."""
    return _build_merged_ledger(
        Load(read_tables(spark, folder), run_time, DIRECT_ONLY_CONFIG), output
    )


def upsert_all_tickets(
    spark: SparkSession,
    folder: str,
    run_time: datetime = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return the ledger after the crosswalk upsert, which updates every matched row."""
    return _build_merged_ledger(
        Load(read_tables(spark, folder), run_time, MAPPED_ONLY_CONFIG), output
    )


def daily_run_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the ledger's net barrels hauled per tank and accounting day."""
    return daily.daily_run_volume(read_tables(spark, folder)["run_tickets"])


def attach_run_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run volume that each ticket from either route would write to its daily row."""
    load = Load(read_tables(spark, folder), AS_OF)
    return daily.attach_run_volume(load.staged, load.run_volumes()).select(
        "record_id",
        *daily.TANK_DAY_KEY,
        "route",
        "volume_date",
        "match_count",
        "run_volume",
    )


def closing_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last ticket applied to each tank and day, across both routes."""
    closing = Load(read_tables(spark, folder), AS_OF).closing_tickets()
    return closing.select(
        *daily.TANK_DAY_KEY, "record_id", "route", "close_height", "run_volume"
    )


def gauge_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each directly matched ticket's opening and closing gauges to barrels in the tank."""
    tables = read_tables(spark, folder)
    heights = {
        f"{side}_height": gauge_from_quarters(side).total_inches for side in SIDES
    }
    volumes = {f"{side}_barrels": f"{side}_height" for side in SIDES}
    staged = staging.stage_batch(tables, DIRECT_ONLY_CONFIG).withColumns(heights)
    readings = staged.select("record_id", *daily.TANK_DAY_KEY, *heights)
    converted = Charts(tables["strapping"]).tank_volume(readings, **volumes)
    return converted.select("record_id", "tank_id", "chart_date", *heights, *volumes)


def _build_updated_daily(load: Load) -> DataFrame:
    return load.daily().select(
        *SCHEMAS["tank_daily"], F.isnotnull(daily.SET_BY_COL).alias("updated")
    )


def update_daily_direct(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the daily table after the direct route updates stock, runs and production."""
    return _build_updated_daily(
        Load(read_tables(spark, folder), run_time, DIRECT_ONLY_CONFIG)
    )


def update_daily_mapped(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the daily table after the crosswalk route updates stock, runs and production."""
    return _build_updated_daily(
        Load(read_tables(spark, folder), run_time, MAPPED_ONLY_CONFIG)
    )


def apply_seal_events(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the seal history after applying the direct route's installs and removals."""
    return (
        Load(read_tables(spark, folder), run_time, DIRECT_ONLY_CONFIG)
        .seals()
        .select(*SCHEMAS["seals"])
    )


def unseen_seals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tickets from either route whose new seal number is not in their tank's history."""
    tables = read_tables(spark, folder)
    staged = staging.lookup_seal_type(staging.stage_batch(tables), tables["seal_types"])
    unseen = seals.unseen_seals(seals.extract_seal_events(staged), tables["seals"])
    return unseen.select("record_id", "tank_id", "seal.seal_number", "seal.seal_type")


def install_seals(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the final state of the seals inserted or renumbered by either route."""
    history = Load(read_tables(spark, folder), run_time).seals()
    action = F.col(ACTION_COL)
    return history.filter(action != UNCHANGED).select(
        *SCHEMAS["seals"], action.alias("action")
    )


def retire_seals(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the final state of the seals removed by either route."""
    history = Load(read_tables(spark, folder), run_time).seals()
    return history.filter(seals.RETIRED).select(*SCHEMAS["seals"])


def split_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each pending ticket as matched by the direct pass or left for the crosswalk pass."""
    tables = read_tables(spark, folder)
    staged = materialize(
        staging.stage_batch(tables, DIRECT_ONLY_CONFIG).select("record_id"), "staged"
    )
    matched, unmatched = inbox.split_inbox(tables["inbox"], staged)
    flagged = matched.withColumn("taken", F.lit(True)).union(
        unmatched.withColumn("taken", F.lit(False))
    )
    return flagged.select("record_id", "lease_number", "tank_number", "taken")


def mark_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full inbox with the tickets from both routes marked as processed."""
    tables = read_tables(spark, folder)
    marked = inbox.mark_processed(tables["inbox"], staging.stage_batch(tables))
    return marked.select(*SCHEMAS["inbox"])


def merge_daily_totals(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the daily table with run totals refreshed from the ledger and missing days added."""
    tables = read_tables(spark, folder)
    merged = daily.refresh_run_totals(tables["tank_daily"], tables["run_tickets"])
    return _write_output(merged, "tank_daily", output).select(
        *daily.TANK_DAY_KEY,
        "data_source_code",
        *_STOCK_COLUMNS,
        F.col(ACTION_COL).alias("action"),
    )


def restate_daily_stock(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the daily table with all stock recomputed from strapping charts and carried forward."""
    tables = read_tables(spark, folder)
    restated = daily.restate_daily_stock(
        tables["tank_daily"], Charts(tables["strapping"])
    )
    written = _write_output(restated, "tank_daily", output)
    return written.select(
        *daily.TANK_DAY_KEY, is_writable().alias("restated"), *_STOCK_COLUMNS
    )
