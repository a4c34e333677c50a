"""Batch staging for a load: one enriched row per ticket and matched tank."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.config import DIRECT, MAPPED, STANDARD_CONFIG, LoadConfig
from haulbook.distributed.joins import skew_join
from haulbook.distributed.ordered import with_row_number
from haulbook.functions.accounting import classify_run, resolve_hauler
from haulbook.functions.dates import record_date, record_date_by_state
from haulbook.functions.ordering import processing_sort_key
from haulbook.functions.text import normalize_text
from haulbook.operators import matching
from haulbook.sources.schemas import DECIMAL_FIELDS, GAUGE_FIELDS
from haulbook.sources.tables import Tables

_PASSTHROUGH_COLUMNS = (
    "record_id",
    "tank_id",
    "route",
    "match_count",
    "ticket_number",
    "ticket_ts",
    "ticket_date",
    "tank_name",
    "product_code",
    "product_type",
    *DECIMAL_FIELDS,
    *GAUGE_FIELDS,
    "open_odometer",
    "close_odometer",
    "api_gravity",
    "observed_gravity",
    "observed_temperature",
    "open_temperature",
    "close_temperature",
    "seal_off",
    "seal_on",
    "seal_location",
)


def stage_batch(tables: Tables, config: LoadConfig = STANDARD_CONFIG) -> DataFrame:
    """Match pending tickets to tanks on the configured routes and derive their accounting columns.

    ``record_date`` is the accounting day; it depends on the tank's state only on the crosswalk
    route. ``volume_date`` is the day whose ledger total the daily update reads, which is the
    standard date in every state. ``sequence`` is the processing order.
    """
    tickets = matching.filter_eligible(tables["inbox"], config)
    if config.routes == (DIRECT,):
        matched = matching.match_direct(tickets, tables["tanks"], config)
    else:
        match_fn = (
            matching.match_crosswalk
            if config.routes == (MAPPED,)
            else matching.match_either
        )
        lookups = {name: tables[name] for name in ("crosswalk", "tanks")}
        matched = matching.match_by_site(
            tickets, partial(match_fn, **lookups, config=config)
        )

    applicable_state = F.when(F.col("route") == MAPPED, F.col("state_id"))
    accounting_date = record_date_by_state("ticket_ts", applicable_state, config)
    use_record_date = config.corrections.volume_on_record_date
    return matched.select(
        *_PASSTHROUGH_COLUMNS,
        accounting_date.alias("record_date"),
        (
            accounting_date if use_record_date else record_date("ticket_ts", config)
        ).alias("volume_date"),
        classify_run().alias("oil_water_run_flag"),
        resolve_hauler(config).alias("hauler_id"),
        processing_sort_key(config).alias("sequence"),
    )


def lookup_seal_type(
    staged: DataFrame, seal_types: DataFrame, config: LoadConfig = STANDARD_CONFIG
) -> DataFrame:
    """Look up ``seal_type`` by seal location, stripping the quotes that haulers sometimes send.

    Duplicate descriptions in the lookup table resolve to the smallest code.
    """
    by_description = seal_types.groupBy(
        normalize_text("description", config).alias("description")
    )
    type_lookup = by_description.agg(F.min("seal_type").alias("seal_type"))
    location = normalize_text(F.replace(F.col("seal_location"), F.lit('"')), config)
    enriched = skew_join(staged, type_lookup, {"description": location}, "left")
    return enriched.fillna({"seal_type": config.default_seal_type})


def sequence_records(staged: DataFrame) -> DataFrame:
    """Return each staged row's ``position`` within its tank and its ``last_of_day`` flag."""
    rows = staged.select("record_id", "tank_id", "record_date", "sequence")
    numbered = with_row_number(rows, ["tank_id"], ["sequence"])
    tank_day_key = ["tank_id", "record_date"]
    max_sequences = numbered.groupBy(*tank_day_key).agg(
        F.max("sequence").alias("closer")
    )
    is_last = F.col("sequence").eqNullSafe(F.col("closer"))
    return skew_join(numbered, max_sequences, tank_day_key, "left").select(
        "record_id", *tank_day_key, "position", is_last.alias("last_of_day")
    )
