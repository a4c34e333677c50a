"""Code values with a fixed meaning in the production-accounting tables."""

from datetime import date

# inbox.record_status
PENDING = 0
PROCESSED = 1

# tanks.product_code for oil, and the product types that are also valid oil_water_run_flag values.
OIL = 2
RUN_PRODUCT_TYPES = (2, 3)

# crosswalk.kind for tank entries.
TANK_KIND = "Tank"

# run_tickets.delete_flag for a voided row.
VOIDED = 1

# data_source_code: the value the load writes, and the values of daily rows it may overwrite.
LOAD_SOURCE = 17
WRITABLE_SOURCES = (0, 15, 17, 19)

# seals: object_type for tanks, both on_flag values, and the start time and end date of new seals.
TANK_OBJECT_TYPE = 3
SEAL_ON = 1
SEAL_RETIRED = 2
SEAL_TIME_ON = "00:00"
OPEN_END_DATE = date(2999, 1, 1)

# Accounting codes set on every ledger row the load writes.
LEDGER_CODES = {
    "actual_estimated_flag": 1,
    "use_hauler_barrels_flag": 2,
    "disposition_code": 9,
    "run_or_disposition_flag": 8,
    "data_source_code": LOAD_SOURCE,
    "calculation_status_flag": 2,
    "api_version": 2,
}

# Constants set on every daily row the load writes. Tickets have no water level reading.
DAILY_CODES = {
    "data_source_code": LOAD_SOURCE,
    "bottom_feet": 0,
    "bottom_inch": 0,
    "bottom_quarter": 0.0,
    "bottom_total_inches": 0.0,
    "ambient_temperature": 60.0,
    "background_task_flag": 2,
    "calculation_status_flag": 2,
}
