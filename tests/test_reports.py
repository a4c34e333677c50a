"""Boundary tests for every report, using synthetic rows and hand-calculated results.

Each case is named after its query and returns the input tables and the expected rows.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from haulbook.catalog import get_named_queries
from tests.building import (
    BOOKING_DATE,
    HAUL_TIME,
    RUN_TIME,
    make_ledger_row,
    make_strapping_rows,
    make_gauge_fields,
    make_record_id,
    link,
    mapped_ticket,
    seal,
    make_daily_row,
    tank,
    ticket,
    write_folder,
)
from tests.comparing import assert_same_rows, collect_rows

QUERIES = get_named_queries()
CASES = {}

FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in (2, 3, 4, 5))


def case(worked):
    CASES[worked.__name__] = worked
    return worked


def day(offset: int) -> date:
    return BOOKING_DATE + timedelta(offset)


def hour(offset: float) -> datetime:
    return HAUL_TIME + timedelta(hours=offset)


def make_haul_ticket(record_number: int, **overrides) -> dict:
    """Build a uniquely numbered ticket that opens `record_number` hours after HAUL_TIME."""
    return ticket(
        record_number,
        **{
            "ticket_number": f"T{record_number}",
            "open_ts": hour(record_number),
            **overrides,
        },
    )


@case
def pending_reasons():
    tickets_by_reason = {
        "ticket_type": ticket(1, ticket_type=4, tank_number="1"),
        "refused_tank_number": ticket(2, tank_number="1 ", net_barrels="x"),
        "malformed_number": ticket(3, net_barrels="1,5"),
        "net_not_positive": ticket(4, net_barrels="0"),
        "not_oil_tank": ticket(5, 200, net_barrels="0"),
        "no_match": ticket(6, tank_number="001"),
    }
    inbox = [*tickets_by_reason.values(), ticket(7), mapped_ticket(8, net_barrels="0")]
    tables = {
        "inbox": inbox,
        "tanks": [tank(), tank(200, product_code=3)],
        "crosswalk": [link()],
    }
    return tables, [
        (row["record_id"], reason, None, "L1", row["tank_number"])
        for reason, row in tickets_by_reason.items()
    ]


@case
def pending_backlog_aging():
    received_ts_by_age = {
        days: RUN_TIME - timedelta(days) for days in (-1, 2, 3, 7, 8, 30, 31)
    }
    inbox = [
        ticket(n, submitter="Acme ", received_ts=ts)
        for n, ts in enumerate(received_ts_by_age.values())
    ]
    inbox += [
        ticket(20, net_barrels=None),
        ticket(21, submitter=""),
        ticket(22, record_status=1),
    ]
    return {"inbox": inbox}, [
        ("acme", "fresh", 2, 200.0, received_ts_by_age[2]),
        ("acme", "week", 2, 200.0, received_ts_by_age[7]),
        ("acme", "month", 2, 200.0, received_ts_by_age[30]),
        ("acme", "older", 1, 100.0, received_ts_by_age[31]),
        (None, "unknown", 1, None, None),
        ("", "unknown", 1, 100.0, None),
    ]


@case
def gauge_fraction_drift():
    inbox = [
        ticket(
            1,
            **make_gauge_fields("open", 1, 0, 3, 8),
            **make_gauge_fields("close", 1, 0, 0, 8),
        ),
        ticket(2, record_status=1, **make_gauge_fields("close", 1, 0, 1, 0)),
        ticket(3, open_numer=None, close_denom=None),
    ]
    invalid_denominator_rows = [
        (None, denominator, 1, None, None, None) for denominator in (0, None)
    ]
    return {"inbox": inbox}, [
        (None, 8, 2, 1, 0.1875, 0.375),
        (None, 4, 1, 0, 0.0, 0.0),
        *invalid_denominator_rows,
    ]


@case
def frequent_tank_numbers():
    numbers = ["07a", "7A ", "7a", "once"] + [""] * 296 + [None] * 900
    inbox = [ticket(n, tank_number=number) for n, number in enumerate(numbers)]
    return {"inbox": inbox}, [("7a", 3), ("", 296)]


@case
def ambiguous_tank_numbers():
    numbers = {3: "0100", 1: "100", 2: "100 ", 4: "b", 5: "B", 6: "", 7: " ", 8: "8"}
    tanks = [tank(n, hauler_tank_number=number) for n, number in numbers.items()]
    tanks.append(tank(9, hauler_tank_number="8", product_code=3))
    inbox = [ticket(1), ticket(2, net_barrels="50"), ticket(3, record_status=1)]
    expected = [("100", 3, [1, 2, 3], 2, 300.0), ("b", 2, [4, 5], 0, 0.0)]
    return {"inbox": inbox, "tanks": tanks}, expected


@case
def crosswalk_audit():
    conflicting_links = [
        link(n, external_id="07") for n in (100, 100, 101, 200, 999, None)
    ]
    crosswalk = [
        link(),
        link(kind="Meter"),
        link(200),
        link(100, external_id="7 "),
        *conflicting_links,
    ]
    tanks = [tank(), tank(101), tank(200, product_code=None)]
    expected = [("l1", "7", 7, 2, 3, 2, 1), ("l1", "x200", 1, 0, 0, 0, 1)]
    return {"crosswalk": crosswalk, "tanks": tanks}, expected


@case
def route_disagreements():
    mappings = [("100", 100), ("100", 101), ("101", 101), ("101", 101), ("102", 100)]
    tables = {
        "inbox": [ticket(n, 100 + n) for n in range(4)],
        "tanks": [tank(100 + n) for n in range(4)],
        "crosswalk": [
            link(tank_id, external_id=number) for number, tank_id in mappings
        ],
    }
    return tables, [
        (make_record_id(0), [100], [100, 101], 1, 100.0),
        (make_record_id(2), [102], [100], 0, 100.0),
    ]


@case
def suggest_tank_numbers():
    unmatched_numbers = ["AB5", "ab5 ", "ab777", "zzzz"]
    inbox = [
        ticket(n, tank_number=number) for n, number in enumerate(unmatched_numbers)
    ]
    inbox += [
        ticket(8, tank_number="AB7", record_status=1),
        ticket(9, 55, lease_number="L2"),
    ]
    return {
        "inbox": inbox,
        "crosswalk": [link(external_id="ab6"), link(external_id="556")],
    }, [
        ("l1", "ab5", 2, "ab6", 1),
        ("l1", "ab777", 1, "ab7", 2),
        ("l1", "zzzz", 1, None, None),
        ("l2", "55", 1, None, None),
    ]


@case
def tank_identity_groups():
    numbers = {1: "07", 2: "7", 3: "3", 4: "", 5: ""}
    tables = {
        "tanks": [tank(n, hauler_tank_number=number) for n, number in numbers.items()],
        "crosswalk": [link(2, external_id="Z"), link(3, external_id="z"), link(4)],
    }
    return tables, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


@case
def current_tickets():
    inbox = [
        ticket(1, received_ts=RUN_TIME),
        ticket(2, ticket_ts=hour(48), net_barrels=None),
        ticket(3, ticket_ts=hour(96), ticket_number="t1 "),
        ticket(4, ticket_ts=hour(168)),
        ticket(5, ticket_ts=hour(168)),
        ticket(6, ticket_number=" "),
    ]
    return {"inbox": inbox}, [
        (make_record_id(1), "l1", "100", "t1", HAUL_TIME, 100.0, 3, True),
        (make_record_id(5), "l1", "100", "t1", hour(168), 100.0, 2, False),
    ]


@case
def seal_custody_breaks():
    seals = [("X", "A"), ("a ", "0"), ("0", " "), (None, "B"), ("", "C"), ("D", "E")]
    inbox = [
        make_haul_ticket(n, seal_off=removed, seal_on=installed)
        for n, (removed, installed) in enumerate(seals)
    ]
    issues = {
        3: (" ", None, "left_unsealed"),
        4: ("B", "", "not_recorded"),
        5: ("C", "D", "mismatch"),
    }
    expected = [
        (make_record_id(n), "l1", "100", hour(n), make_record_id(n - 1), *details)
        for n, details in issues.items()
    ]
    return {"inbox": inbox}, expected


@case
def meter_continuity():
    readings = [(1.0, 10.0), (10.0049, 20.0), (0.0, 5.0), (20.0051, 30.0), (29.0, 40.0)]
    inbox = [
        make_haul_ticket(n, open_meter=start, close_meter=end)
        for n, (start, end) in enumerate(readings)
    ]
    return {"inbox": inbox}, [
        (
            make_record_id(3),
            "l1",
            "100",
            make_record_id(1),
            20.0,
            20.0051,
            0.0051,
            "unticketed_flow",
        ),
        (
            make_record_id(4),
            "l1",
            "100",
            make_record_id(3),
            30.0,
            29.0,
            -1.0,
            "set_back",
        ),
    ]


@case
def overlapping_hauls():
    intervals = [(0, 1), (1, 3), (1, 3), (2, 5), (4, 6), (6, 7), (2, 2)]
    inbox = [
        make_haul_ticket(n, open_ts=hour(start), close_ts=hour(end))
        for n, (start, end) in enumerate(intervals)
    ]
    overlap_counts = {1: 2, 2: 2, 3: 3, 4: 1}
    return {"inbox": inbox}, [
        (make_record_id(n), "l1", "100", *map(hour, intervals[n]), overlap_counts[n])
        for n in overlap_counts
    ]


@case
def processed_ticket_check():
    ledger = [
        make_ledger_row(record_date=day(2), net_barrels=100.0),
        make_ledger_row(),
        make_ledger_row(ticket_number="T2", record_date=day(-2)),
        make_ledger_row(ticket_number="T3", record_date=day(3), net_barrels=100.0),
        make_ledger_row(ticket_number="T3", delete_flag=None),
    ]
    inbox = [make_haul_ticket(n, record_status=1) for n in (1, 2, 3)] + [
        ticket(4, 7, record_status=1),
        ticket(5),
    ]
    return {"inbox": inbox, "tanks": [tank()], "run_tickets": ledger}, [
        (make_record_id(1), 100, BOOKING_DATE, 2, "booked"),
        (make_record_id(2), 100, BOOKING_DATE, 1, "net_differs"),
        (make_record_id(3), 100, BOOKING_DATE, 0, "missing"),
        (make_record_id(4), None, None, 0, "not_staged"),
    ]


@case
def ledger_duplicate_groups():
    ledger = [
        make_ledger_row(record_date=day(n), net_barrels=10.0 + n) for n in (0, 2, 4, 7)
    ]
    ledger += [
        make_ledger_row(ticket_number=number, net_barrels=None)
        for number in ("A", "a ", "", "")
    ]
    ledger.append(make_ledger_row(record_date=day(6), delete_flag=1))
    expected = [
        (100, "t1", day(0), day(4), 3, 36.0, 14.0),
        (100, "a", BOOKING_DATE, BOOKING_DATE, 2, None, None),
    ]
    return {"run_tickets": ledger}, expected


@case
def daily_runs_reconciliation():
    ledger = [make_ledger_row(record_date=day(n)) for n in (0, 1, 2)]
    runs_by_day = {0: 90.0049, 1: 90.0051, 3: 0.005, 4: None}
    daily = [
        make_daily_row(record_date=day(n), total_runs_oil=barrels)
        for n, barrels in runs_by_day.items()
    ]
    daily.append(
        make_daily_row(record_date=day(5), total_runs_oil=1.0, data_source_code=None)
    )
    return {"run_tickets": ledger, "tank_daily": daily}, [
        (100, day(1), 90.0, 90.0051, "differs", True),
        (100, day(2), 90.0, None, "no_daily_row", False),
        (100, day(5), None, 1.0, "no_tickets", False),
    ]


@case
def quality_outliers():
    gravities = {
        1: [39, 39, 39, 39, 39, 41, 41, 41, 47.4, 47.5],
        2: [40] * 9 + [40.1],
        3: [40] * 8 + [99],
    }
    ledger = [
        make_ledger_row(n, converted_gravity=value)
        for n in gravities
        for value in gravities[n]
    ]
    expected = [
        (1, "T1", BOOKING_DATE, 47.5, 40.0, 1.0),
        (2, "T1", BOOKING_DATE, 40.1, 40.0, 0.0),
    ]
    return {"run_tickets": ledger}, expected


@case
def hauler_statement():
    oil_fields = {"product_code": 2, "hauler_id": 0}
    ledger = [
        make_ledger_row(
            1,
            **oil_fields,
            net_barrels=10.0,
            gross_barrels=11.0,
            converted_gravity=30.0,
        ),
        make_ledger_row(
            2, **oil_fields, net_barrels=30.0, converted_gravity=40.0, bsw_percent=0.5
        ),
        make_ledger_row(None, **oil_fields, net_barrels=-5.0, converted_gravity=99.0),
        make_ledger_row(1, product_code=2, net_barrels=None),
        make_ledger_row(1, product_code=3),
    ]
    return {"run_tickets": ledger}, [
        (None, 0, MARCH, 3, 2, 11.0, 35.0, 37.5, 0.5),
        (None, None, MARCH, 1, 1, None, None, None, None),
    ]


@case
def state_run_rollup():
    ledger = [make_ledger_row(product_code=2, product_type=2)] * 2
    ledger.append(
        make_ledger_row(7, product_code=2, record_date=None, net_barrels=None)
    )
    return {"run_tickets": ledger, "tanks": [tank()]}, [
        (3, 42, MARCH, 2, 2, 1, 180.0),
        (2, 42, MARCH, None, 2, 1, 180.0),
        (1, 42, None, None, 2, 1, 180.0),
        *[(level, None, None, None, 1, 1, None) for level in (1, 2, 3)],
        (0, None, None, None, 3, 2, 180.0),
    ]


@case
def month_cutoff_accrual():
    leap_day = date(2024, 2, 29)
    ledger = [
        make_ledger_row(n, ticket_date=leap_day, record_date=MARCH)
        for n in (100, 100, 7, None)
    ]
    ledger += [
        make_ledger_row(ticket_date=MARCH, record_date=leap_day),
        make_ledger_row(ticket_date=MARCH),
        make_ledger_row(),
    ]
    return {"run_tickets": ledger, "tanks": [tank()]}, [
        (42, FEBRUARY, MARCH, 2, 1, 180.0),
        (None, FEBRUARY, MARCH, 2, 1, 180.0),
        (42, MARCH, FEBRUARY, 1, 1, 90.0),
    ]


@case
def stock_continuity_breaks():
    opening_stock_by_day = {0: 9.0, 1: 0.005, 2: 0.0051, 3: None, 6: 0.0}
    daily = [
        make_daily_row(record_date=day(n), beginning_oil=barrels, ending_oil=0.0)
        for n, barrels in opening_stock_by_day.items()
    ]
    return {"tank_daily": daily}, [
        (100, day(2), day(1), 0, 0.0, 0.0051, "mismatch"),
        (100, day(3), day(2), 0, 0.0, None, "unknown"),
        (100, day(6), day(3), 2, 0.0, 0.0, "gap"),
    ]


@case
def monthly_tank_balance():
    zero_volumes = {"beginning_oil": 0.0, "production_oil": 0.0, "total_runs_oil": 0.0}
    daily = [
        make_daily_row(
            record_date=day(0),
            beginning_oil=None,
            production_oil=-5.0,
            production_water=2.0,
        ),
        make_daily_row(
            record_date=day(1),
            production_oil=25.0,
            total_runs_oil=70.0,
            ending_oil=250.0,
        ),
        make_daily_row(record_date=day(2), beginning_oil=250.0),
        make_daily_row(record_date=APRIL),
        make_daily_row(1, **zero_volumes, ending_oil=0.005),
        make_daily_row(2, **zero_volumes, ending_oil=0.0051),
    ]
    return {"tank_daily": daily}, [
        (100, MARCH, 3, 300.0, 20.0, 70.0, 250.0, 2.0, 1, True),
        (100, APRIL, 1, 300.0, None, None, None, None, 0, None),
        (1, MARCH, 1, 0.0, 0.0, 0.0, 0.005, None, 0, True),
        (2, MARCH, 1, 0.0, 0.0, 0.0, 0.0051, None, 0, False),
    ]


@case
def top_tanks_by_state():
    barrels = {1: 1.00499996, 2: 1.01, 3: 1.005, 4: -0.125} | dict.fromkeys(
        range(10, 21), 5.0
    )
    tables = {
        "tank_daily": [
            make_daily_row(n, production_oil=value) for n, value in barrels.items()
        ],
        "tanks": [tank(n, state_id=42 if n < 10 else None) for n in barrels],
    }
    ranked = [(2, 1.01), (3, 1.01), (1, 1.0), (4, -0.13)]
    expected = [
        (42, MARCH, rank, n, None, total) for rank, (n, total) in enumerate(ranked, 1)
    ]
    return tables, expected + [
        (None, MARCH, n - 9, n, None, 5.0) for n in range(10, 20)
    ]


@case
def rolling_production():
    sparse_series = {0: 3.0, 6: None, 7: -1.0, 30: 5.0}
    declining_series = dict.fromkeys(range(11), 15.0) | dict.fromkeys(
        range(20, 24), 0.0
    )
    daily = [
        make_daily_row(1, record_date=day(n), production_oil=value)
        for n, value in sparse_series.items()
    ]
    daily += [
        make_daily_row(2, record_date=day(n), production_oil=value)
        for n, value in declining_series.items()
    ]
    return {"tank_daily": daily}, [
        (1, day(0), 1, 3.0, 1, 3.0, False),
        (1, day(6), 1, 3.0, 1, 3.0, False),
        (1, day(7), 1, -1.0, 2, 1.0, False),
        (1, day(30), 1, 5.0, 2, 2.0, False),
        *[(2, day(n), min(n + 1, 7), 15.0, n + 1, 15.0, False) for n in range(11)],
        *[
            (2, day(19 + n), n, 0.0, 11 + n, 165 / (11 + n), n == 4)
            for n in range(1, 5)
        ],
    ]


@case
def gauge_over_short():
    hauls = [(60, 97.0), (60, 96.0), (10, 50.0), (101, 50.0), (60, 0.0)]
    ledger = [
        make_ledger_row(
            open_total_inches=inches, close_total_inches=10, gross_barrels=gross
        )
        for inches, gross in hauls
    ]
    tables = {
        "run_tickets": ledger,
        "strapping": make_strapping_rows(100, {0: 0, 100: 200}),
    }
    return tables, [(None, MARCH, 2, 200.0, 193.0, 0.965, 1)]


@case
def strapping_audit():
    strapping = make_strapping_rows(
        100, {1: 9, 2: None, 3: 8, 4: 8, 5: 7}, day(0)
    ) + make_strapping_rows(100, {0: 0}, day(2))
    closing_gauges = [(-1, 3), (0, 1), (1, 5), (1, 5.25), (1, None)]
    ledger = [
        make_ledger_row(record_date=day(n), close_total_inches=inches)
        for n, inches in closing_gauges
    ]
    return {
        "strapping": strapping + make_strapping_rows(100, {0: None}, day(1)),
        "run_tickets": ledger,
    }, [
        (100, day(0), day(1), 4, 1.0, 5.0, 2, 3, 1),
        (100, day(2), None, 1, 0.0, 0.0, 0, 0, 0),
    ]


@case
def seal_service_periods():
    seals = [
        seal(1, "A", date_on=day(0), on_flag=2),
        seal(1, "a ", date_on=day(1), on_flag=None, seal_number_removed="A"),
        seal(1, "B", date_on=day(3), on_flag=2, seal_number_removed="a"),
        seal(1, "C", date_on=day(-1), seal_number_removed="A"),
        seal(1, "D", date_on=day(3), seal_number_removed="B", object_type=1),
    ]
    return {"seals": seals}, [
        (1, "a", day(0), day(3), 3, True, True),
        (1, "b", day(3), None, None, False, False),
        (1, "c", day(-1), None, None, True, False),
    ]


@case
def seal_number_reuse():
    seals = [
        seal(1, "0", date_on=day(0)),
        seal(1, "0", date_on=day(5)),
        seal(3, "00"),
        seal(3, "00"),
    ]
    seals += [seal(2, "0 ", on_flag=None, date_on=None), seal(1, " "), seal(2, " ")]
    return {"seals": seals}, [("0", 2, 1, 3, day(0), day(5))]


@case
def seal_lineage():
    predecessors = {
        "A": "A",
        "B": "a",
        "C": "B",
        "X": "Y",
        "Y": "X",
        "Z": "X",
        "N": "unknown",
    }
    seals = [
        seal(1, number, seal_number_removed=previous)
        for number, previous in predecessors.items()
    ]
    seals += [
        seal(1, "C", seal_number_removed="X"),
        seal(1, "C", seal_number_removed="A", date_on=None),
    ]
    rooted_rows = [
        ("a", None, "a", 0),
        ("b", "a", "a", 1),
        ("c", "b", "a", 2),
        ("n", None, "n", 0),
    ]
    cyclic_rows = [
        (number, previous, None, None) for number, previous in ("xy", "yx", "zx")
    ]
    return {"seals": seals}, [(1, *row) for row in rooted_rows + cyclic_rows]


@case
def load_adjustments():
    inbox = [
        make_haul_ticket(1),
        make_haul_ticket(2),
        make_haul_ticket(3, ticket_ts=datetime(2024, 4, 30)),
        make_haul_ticket(4, ticket_ts=None),
    ]
    ledger = [
        make_ledger_row(),
        make_ledger_row(record_date=day(20)),
        make_ledger_row(record_date=APRIL),
    ]
    return {"inbox": inbox, "tanks": [tank()], "run_tickets": ledger}, [
        (100, MARCH, 1, 1, 180.0, 290.0, True),
        (100, MAY, 1, 0, 0.0, 100.0, False),
        (100, None, 1, 0, 0.0, 100.0, None),
    ]


@case
def skipped_daily_updates():
    inbox = [
        make_haul_ticket(1),
        make_haul_ticket(2),
        make_haul_ticket(3, ticket_ts=None),
        ticket(4, 101),
        ticket(5, 102),
    ]
    tables = {
        "inbox": [*inbox, mapped_ticket(6, 103)],
        "tanks": [tank(), tank(101), tank(102), tank(103, state_id=30)],
        "crosswalk": [link(103)],
        "tank_daily": [
            make_daily_row(),
            make_daily_row(102, data_source_code=None),
            make_daily_row(103, record_date=day(-1)),
        ],
    }
    return tables, [
        (make_record_id(3), 100, "direct", None, 100.0, "no_date"),
        (make_record_id(4), 101, "direct", BOOKING_DATE, 100.0, "no_daily_row"),
        (make_record_id(5), 102, "direct", BOOKING_DATE, 100.0, "protected"),
        (make_record_id(6), 103, "mapped", day(-1), 100.0, "no_volume"),
    ]


@case
def closing_order_impact():
    inbox = [
        ticket(1, ticket_ts=hour(1), **make_gauge_fields("close", 1, 0, 0, 4)),
        ticket(2),
    ]
    tables = {
        "inbox": [*inbox, ticket(3, 101), ticket(4, 101)],
        "tanks": [tank(), tank(101)],
        "strapping": make_strapping_rows(100, {0: 0, 100: 200}),
    }
    return tables, [
        (100, BOOKING_DATE, 2, make_record_id(2), make_record_id(1), 60.0, 24.0)
    ]


def _make_crosswalk_route_tables() -> dict:
    """Build input tables for tickets matched through the crosswalk.

    Tank 1 has a duplicate crosswalk entry, tank 2 is in the same-day booking state,
    tank 3 meets both conditions and tank 4 meets neither.
    """
    same_day_tank_ids = (2, 3)
    return {
        "inbox": [mapped_ticket(n, n) for n in (1, 2, 3, 4)],
        "tanks": [
            tank(n, state_id=30 if n in same_day_tank_ids else 42) for n in (1, 2, 3, 4)
        ],
        "crosswalk": [link(n) for n in (1, 1, 2, 3, 3, 4)],
        "run_tickets": [
            make_ledger_row(n, ticket_number="other") for n in same_day_tank_ids
        ],
        "tank_daily": [
            make_daily_row(n, record_date=day(-(n in same_day_tank_ids)))
            for n in (1, 2, 3, 4)
        ],
        "strapping": make_strapping_rows(1, {0: 0, 100: 1000}),
    }


@case
def mapped_volume_impact():
    return _make_crosswalk_route_tables(), [
        (
            1,
            BOOKING_DATE,
            make_record_id(1),
            BOOKING_DATE,
            2,
            "multiplied",
            200.0,
            100.0,
        ),
        (2, day(-1), make_record_id(2), BOOKING_DATE, 1, "other_day", 90.0, 100.0),
        (3, day(-1), make_record_id(3), BOOKING_DATE, 2, "both", 180.0, 100.0),
    ]


@case
def corrections_impact():
    return _make_crosswalk_route_tables(), [
        (1, BOOKING_DATE, 200.0, 200.0, 100.0, 100.0),
        (2, day(-1), 90.0, None, 100.0, None),
        (3, day(-1), 180.0, None, 100.0, None),
    ]


@case
def seal_order_impact():
    """Seal S1 stays active on every tank; chronological order would remove it only on tank 100."""
    install_fields = {"seal_on": "S1"}
    replace_fields = {"ticket_number": "T2", "seal_off": "S1", "seal_on": "S2"}
    inbox = [
        ticket(1, 100, **replace_fields, ticket_ts=hour(1)),
        ticket(2, 100, **install_fields),
        ticket(3, 101, **replace_fields, ticket_ts=hour(-1)),
        ticket(4, 101, **install_fields),
        mapped_ticket(5, 102, **install_fields),
        ticket(6, 102, **replace_fields, ticket_ts=hour(1)),
    ]
    tables = {
        "inbox": inbox,
        "tanks": [tank(), tank(101), tank(102)],
        "crosswalk": [link(102)],
    }
    return tables, [(100, "S1", BOOKING_DATE, "T1", make_record_id(1))]


@case
def double_booking_impact():
    resubmissions = [
        {},
        {"ticket_number": ""},
        {"ticket_number": None},
        {"ticket_ts": None},
    ] * 2
    inbox = [ticket(n, **overrides) for n, overrides in enumerate(resubmissions)]
    inbox += [
        ticket(8, net_barrels="120"),
        ticket(9, ticket_number=None, net_barrels="7"),
    ]
    return {"inbox": inbox, "tanks": [tank()]}, [
        (100, "t1", BOOKING_DATE, BOOKING_DATE, 3, 320.0, 120.0, 200.0),
        (100, "", BOOKING_DATE, BOOKING_DATE, 2, 200.0, 100.0, 100.0),
        (100, None, BOOKING_DATE, BOOKING_DATE, 2, 200.0, 100.0, 100.0),
        (100, "t1", None, None, 2, 200.0, 100.0, 100.0),
    ]


@case
def void_duplicate_bookings():
    ledger = [
        make_ledger_row(),
        make_ledger_row(),
        make_ledger_row(ticket_number="T2", net_barrels=5.0),
    ]
    ledger += [
        make_ledger_row(record_date=day(2), net_barrels=1.0, user_date_stamp=MAY)
    ]
    ledger += [
        make_ledger_row(record_date=day(5)),
        *[make_ledger_row(101, net_barrels=None)] * 3,
    ]
    daily = [
        make_daily_row(ending_oil=310.0),
        make_daily_row(101, data_source_code=3, production_oil=1.0),
    ]
    expected = [
        (100, BOOKING_DATE, 2, 180.0, 5.0, True, 15.0),
        (101, BOOKING_DATE, 2, 0.0, 0.0, False, None),
    ]
    return {"run_tickets": ledger, "tank_daily": daily}, expected


@case
def fit_tank_factor():
    hauls = [
        (10, 21.0),
        (10, 19.0),
        (10, 22.0),
        (10, 18.0),
        (20, 40.0),
        (0, 9.0),
        (10, 0.0),
    ]
    ledger = [
        make_ledger_row(
            n,
            open_total_inches=5 + level_drop,
            close_total_inches=5,
            gross_barrels=gross,
        )
        for n, tank_hauls in ((1, hauls), (2, hauls), (3, hauls[1:]))
        for level_drop, gross in tank_hauls
    ]
    tables = {
        "run_tickets": ledger,
        "strapping": make_strapping_rows(1, {0: 0}) + make_strapping_rows(2, {0: None}),
    }
    return tables, [(1, 5, 2.0, 2**0.5, True), (2, 5, 2.0, 2**0.5, False)]


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected queries concurrently, since each spends most of its time waiting."""
    names = [
        item.callspec.params["report"]
        for item in request.session.items
        if _is_report_case(item)
    ]
    data_dirs = {
        name: write_folder(tmp_path_factory.mktemp(name), **CASES[name]()[0])
        for name in names
    }

    def run_query(name):
        result_df = QUERIES[name](spark, data_dirs[name])
        return result_df.columns, collect_rows(result_df)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def _is_report_case(item) -> bool:
    return item.originalname == test_a_report_gives_the_rows_worked_by_hand.__name__


@pytest.mark.parametrize("report", CASES)
def test_a_report_gives_the_rows_worked_by_hand(results, report):
    columns, rows = results[report].result()
    assert_same_rows(
        rows, [dict(zip(columns, row, strict=True)) for row in CASES[report]()[1]]
    )


def test_profile_counts_nulls_and_blanks_and_measures_length_in_code_points(
    spark, tmp_path
):
    seal_types = [
        {"description": text, "extra": "x"} for text in ("é😀\t", "  ", "", None)
    ]
    profile_df = QUERIES["profile_source_tables"](
        spark, write_folder(tmp_path, seal_types=seal_types)
    )
    stats_by_column = {row[:2]: row[2:] for row in profile_df.collect()}
    assert stats_by_column["seal_types", "description"] == (4, 1, 2, 3)
    assert stats_by_column["seal_types", "seal_type"] == (4, 4, None, None)
    assert stats_by_column["tanks", "tank_name"] == (0, 0, 0, None)
    assert ("seal_types", "extra") not in stats_by_column
