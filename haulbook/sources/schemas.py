"""Required columns for each table. Extra columns are allowed, and the load passes them through."""

from __future__ import annotations

from pyspark.sql import DataFrame

AUDIT_COLUMNS = {
    "user_date_stamp": "date",
    "user_time_stamp": "string",
    "user_id": "bigint",
}

# Numeric inbox fields that are stored as strings.
DECIMAL_FIELDS = ("bsw_percent", "gross_barrels", "net_barrels")
GAUGE_FIELDS = (
    "open_feet",
    "open_inch",
    "open_numer",
    "open_denom",
    "close_feet",
    "close_inch",
    "close_numer",
    "close_denom",
)

SCHEMAS: dict[str, dict[str, str]] = {
    "inbox": {
        "record_id": "string",
        "record_status": "int",
        "ticket_type": "int",
        "ticket_number": "string",
        "submitter": "string",
        "tank_number": "string",
        "lease_number": "string",
        "ticket_ts": "timestamp_ntz",
        "open_ts": "timestamp_ntz",
        "close_ts": "timestamp_ntz",
        "open_meter": "double",
        "close_meter": "double",
        "api_gravity": "double",
        "observed_gravity": "double",
        "observed_temperature": "double",
        "open_temperature": "double",
        "close_temperature": "double",
        **dict.fromkeys(DECIMAL_FIELDS + GAUGE_FIELDS, "string"),
        "seal_off": "string",
        "seal_on": "string",
        "seal_location": "string",
        "received_ts": "timestamp_ntz",
    },
    "tanks": {
        "tank_id": "bigint",
        "tank_name": "string",
        "hauler_tank_number": "string",
        "product_code": "int",
        "product_type": "int",
        "hauler_id": "bigint",
        "state_id": "int",
    },
    "crosswalk": {
        "lease_number": "string",
        "external_id": "string",
        "kind": "string",
        "tank_id": "bigint",
    },
    "seal_types": {"description": "string", "seal_type": "int"},
    "run_tickets": {
        "tank_id": "bigint",
        "ticket_number": "string",
        "record_date": "date",
        "ticket_date": "date",
        "run_close_date": "date",
        "actual_estimated_flag": "int",
        "use_hauler_barrels_flag": "int",
        "product_code": "int",
        "product_type": "int",
        "oil_water_run_flag": "int",
        "disposition_code": "int",
        "run_or_disposition_flag": "int",
        "data_source_code": "int",
        "gross_barrels": "double",
        "net_barrels": "double",
        "allocated_oil_barrels": "double",
        "open_feet": "int",
        "open_inch": "int",
        "open_quarter": "double",
        "open_total_inches": "double",
        "close_feet": "int",
        "close_inch": "int",
        "close_quarter": "double",
        "close_total_inches": "double",
        "open_odometer": "double",
        "close_odometer": "double",
        "open_temperature": "double",
        "close_temperature": "double",
        "observed_temperature": "double",
        "converted_gravity": "double",
        "actual_gravity": "double",
        "bsw_percent": "double",
        "purchaser_id": "bigint",
        "hauler_id": "bigint",
        "seal_off": "string",
        "seal_on": "string",
        "calculation_status_flag": "int",
        "api_version": "int",
        **AUDIT_COLUMNS,
        "delete_flag": "int",
    },
    "tank_daily": {
        "tank_id": "bigint",
        "record_date": "date",
        "data_source_code": "int",
        "beginning_oil": "double",
        "ending_oil": "double",
        "production_oil": "double",
        "total_runs_oil": "double",
        "beginning_water": "double",
        "ending_water": "double",
        "production_water": "double",
        "total_runs_water": "double",
        "top_feet": "int",
        "top_inch": "int",
        "top_quarter": "double",
        "top_total_inches": "double",
        "bottom_feet": "int",
        "bottom_inch": "int",
        "bottom_quarter": "double",
        "bottom_total_inches": "double",
        "ambient_temperature": "double",
        "background_task_flag": "int",
        "calculation_status_flag": "int",
        **AUDIT_COLUMNS,
    },
    "seals": {
        "object_id": "bigint",
        "object_type": "int",
        "seal_number": "string",
        "seal_number_removed": "string",
        "seal_type": "int",
        "on_flag": "int",
        "date_on": "date",
        "time_on": "string",
        "date_off": "date",
        "ticket_number_on": "string",
        **AUDIT_COLUMNS,
    },
    "strapping": {
        "tank_id": "bigint",
        "effective_date": "date",
        "inches": "double",
        "barrels": "double",
    },
}

# A load books tickets in these tables, and also updates the inbox to mark them processed.
BOOKED_TABLES = ("run_tickets", "tank_daily", "seals")
CHANGED_TABLES = (*BOOKED_TABLES, "inbox")

# The date column used to partition each booked table.
BOOKING_DATE_COLUMNS = dict(
    zip(BOOKED_TABLES, ("record_date", "record_date", "date_on"))
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def validate_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Return the DataFrame if valid, or raise ``SchemaError`` listing each invalid table column."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = [
        f"{table_name}.{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in SCHEMAS[table_name].items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df
