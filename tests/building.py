"""Builders for small test tables. All tickets, tanks and seals in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulbook.sources.schemas import SCHEMAS

RUN_TIME = datetime(2024, 6, 1, 12)
AUDIT_VALUES = {
    "user_date_stamp": date(2024, 6, 1),
    "user_time_stamp": "12:00:00.000",
    "user_id": 16,
}

# A default ticket is hauled on the 9th, so it is booked on the 10th.
HAUL_TIME = datetime(2024, 3, 9, 10)
BOOKING_DATE = date(2024, 3, 10)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_record_id(number: int) -> str:
    """Build a record id. Records with higher numbers are applied later."""
    return f"00000000-0000-0000-0000-{number:012x}"


def ticket(record: int, tank_id: int = 100, **changes) -> dict:
    """Build a valid pending ticket that matches ``tank(tank_id)`` directly."""
    defaults = {
        "record_id": make_record_id(record),
        "record_status": 0,
        "ticket_type": 1,
        "ticket_number": "T1",
        "tank_number": str(tank_id),
        "lease_number": "L1",
        "ticket_ts": HAUL_TIME,
        "gross_barrels": "101",
        "net_barrels": "100",
        **make_gauge_fields("open", 10, 3, 1, 4),
        **make_gauge_fields("close", 2, 6, 0, 4),
    }
    return defaults | changes


def mapped_ticket(record: int, tank_id: int = 100, **changes) -> dict:
    """Build a valid pending ticket that matches ``tank(tank_id)`` only through ``link(tank_id)``."""
    return ticket(record, **{"tank_number": f"X{tank_id}", **changes})


def make_gauge_fields(prefix: str, *values: int) -> dict:
    """Build a ticket's feet, inches, numerator and denominator fields as strings."""
    names = ("feet", "inch", "numer", "denom")
    return {f"{prefix}_{name}": str(value) for name, value in zip(names, values)}


def tank(tank_id: int = 100, **changes) -> dict:
    """Build an oil tank whose tank number equals its id."""
    defaults = {
        "hauler_tank_number": str(tank_id),
        "product_code": 2,
        "product_type": 2,
        "state_id": 42,
    }
    return {"tank_id": tank_id, **defaults, **changes}


def link(tank_id: int = 100, **changes) -> dict:
    """Build the crosswalk entry that ``mapped_ticket`` requires."""
    defaults = {"lease_number": "L1", "external_id": f"X{tank_id}", "kind": "Tank"}
    return {"tank_id": tank_id, **defaults, **changes}


def make_ledger_row(tank_id: int = 100, **changes) -> dict:
    """Build an active ledger row that matches a default ticket but has different net barrels."""
    defaults = {
        "ticket_number": "T1",
        "record_date": BOOKING_DATE,
        "net_barrels": 90.0,
        "delete_flag": 2,
    }
    return {"tank_id": tank_id, **defaults, **changes}


def make_daily_row(tank_id: int = 100, **changes) -> dict:
    """Build a writable daily row for a default ticket's booking date."""
    defaults = {
        "record_date": BOOKING_DATE,
        "data_source_code": 0,
        "beginning_oil": 300.0,
    }
    return {
        "tank_id": tank_id,
        **defaults,
        "beginning_water": 5.0,
        "total_runs_water": 7.0,
        **changes,
    }


def seal(tank_id: int, number: str | None, **changes) -> dict:
    """Build a seal that is still on a tank and was installed before any default ticket."""
    defaults = {
        "object_type": 3,
        "on_flag": 1,
        "date_on": date(2024, 1, 1),
        "ticket_number_on": "T0",
    }
    return {"object_id": tank_id, "seal_number": number, **defaults, **changes}


def make_strapping_rows(
    tank_id: int,
    points: dict[float, float | None],
    effective_date: date = date(2020, 1, 1),
) -> list:
    """Build the rows of one strapping chart from a mapping of inches to barrels."""
    return [
        {
            "tank_id": tank_id,
            "effective_date": effective_date,
            "inches": inches,
            "barrels": barrels,
        }
        for inches, barrels in points.items()
    ]


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows with a table's schema. Omitted columns are null; extra columns are strings."""
    extra_cols = {
        name: "string" for row in rows for name in row if name not in SCHEMAS[table]
    }
    columns = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in (SCHEMAS[table] | extra_cols).items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(columns)), path)


def write_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all eight tables and return the folder. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    """Read the rows of a stored table without Spark."""
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()
