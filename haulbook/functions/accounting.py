"""Row-level accounting rules: row filters, derived values and booking codes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook import codes
from haulbook.config import LoadConfig
from haulbook.functions.text import normalize_text

BARREL_TOLERANCE = 0.005


def is_live() -> Column:
    """Check whether a ledger row is active. Filters out voided rows and null delete flags."""
    return F.col("delete_flag") != codes.VOIDED


def is_oil() -> Column:
    """Check whether the product of a tank or ledger row is oil."""
    return F.col("product_code") == codes.OIL


def is_writable() -> Column:
    """Check whether the load may overwrite a daily row. An unknown source gives false, not null."""
    return F.coalesce(
        F.col("data_source_code").isin(*codes.WRITABLE_SOURCES), F.lit(False)
    )


def is_tank_seal() -> Column:
    """Check whether a seal history row belongs to a tank rather than to other equipment."""
    return F.col("object_type") == codes.TANK_OBJECT_TYPE


def classify_run() -> Column:
    """Return the run flag: the tank's product type if it is oil or water, otherwise null."""
    product_type = F.col("product_type")
    return F.when(product_type.isin(*codes.RUN_PRODUCT_TYPES), product_type)


def resolve_hauler(config: LoadConfig) -> Column:
    """Return the tank's hauler ID, falling back to the submitter's configured hauler, then to 0."""
    tank_hauler_id = F.col("hauler_id")
    normalized_submitter = normalize_text("submitter", config)
    hauler = F.when(tank_hauler_id != 0, tank_hauler_id)
    for submitter, hauler_id in config.submitter_haulers:
        hauler = hauler.when(
            normalized_submitter == normalize_text(F.lit(submitter), config), hauler_id
        )
    return hauler.otherwise(0)


def fill_gross_barrels() -> Column:
    """Return gross barrels, falling back to net barrels when gross is 0. Nulls are preserved."""
    gross = F.col("gross_barrels")
    return F.when(gross == 0, F.col("net_barrels")).otherwise(gross)


def oil_production(ending_oil: Column, run_barrels: Column) -> Column:
    """Compute a tank's daily oil production as the change in stock plus the volume hauled."""
    return ending_oil - F.col("beginning_oil") + run_barrels


def literal_columns(values: Mapping[str, object]) -> dict[str, Column]:
    """Convert a mapping of constants to literal columns."""
    return {name: F.lit(value) for name, value in values.items()}


def booking_codes(config: LoadConfig) -> dict[str, Column]:
    """Return the constant columns for ledger rows booked by the load."""
    return {
        **literal_columns(codes.LEDGER_CODES),
        "purchaser_id": F.lit(config.purchaser_id).cast("bigint"),
        "delete_flag": F.lit(config.new_delete_flag),
    }


def audit_columns(run_time: datetime, config: LoadConfig) -> dict[str, Column]:
    """Return the audit columns set on every row that a run writes."""
    return {
        "user_date_stamp": F.lit(run_time.date().isoformat()).cast("date"),
        "user_time_stamp": F.lit(run_time.time().isoformat("milliseconds")),
        "user_id": F.lit(config.user_id).cast("bigint"),
    }


def barrels_differ(left: Column, right: Column) -> Column:
    """Check whether two volumes differ by more than the two-decimal rounding tolerance."""
    return F.abs(left - right) > BARREL_TOLERANCE
