"""Tests for the ledger merge. Each case uses its own tank ID, so a single load runs them all."""

from datetime import date, timedelta
from typing import NamedTuple

import pytest

from haulbook import DIRECT, MAPPED, Load, LoadConfig, read_tables
from haulbook.distributed.merge import ACTION_COL
from tests.building import (
    BOOKING_DATE,
    HAUL_TIME,
    RUN_TIME,
    AUDIT_VALUES,
    make_ledger_row,
    make_gauge_fields,
    link,
    mapped_ticket,
    tank,
    ticket,
    write_folder,
)
from tests.comparing import collect_rows


class MergeCase(NamedTuple):
    """Existing ledger rows, incoming net volumes in order, and expected (action, net) per route."""

    ledger: list[dict]
    nets: list[int]
    direct: list[tuple]
    mapped: list[tuple] | None = None
    rivals: tuple[int, int] = (0, 0)


def offset_record_date(days):
    return {"record_date": BOOKING_DATE + timedelta(days)}


EXPECTED_AFTER_INSERT = [("inserted", 100), ("kept", 90)]
CASES = {
    "unknown ticket": MergeCase([], [100], [("inserted", 100)]),
    "two days either way": MergeCase(
        [offset_record_date(-2), offset_record_date(2)], [100], [("updated", 100)] * 2
    ),
    "three days before": MergeCase(
        [offset_record_date(-3)], [100], EXPECTED_AFTER_INSERT
    ),
    "three days after": MergeCase(
        [offset_record_date(3)], [100], EXPECTED_AFTER_INSERT
    ),
    "undated row": MergeCase([{"record_date": None}], [100], EXPECTED_AFTER_INSERT),
    "voided row": MergeCase([{"delete_flag": 1}], [100], EXPECTED_AFTER_INSERT),
    "row without a flag": MergeCase(
        [{"delete_flag": None}], [100], EXPECTED_AFTER_INSERT
    ),
    "number in other case": MergeCase(
        [{"ticket_number": "t1  "}], [100], [("updated", 100)]
    ),
    "same net": MergeCase([{}], [90], [("kept", 90)], [("updated", 90)]),
    "unknown net": MergeCase(
        [{"net_barrels": None}], [100], [("kept", None)], [("updated", 100)]
    ),
    "sent twice before booking": MergeCase([], [100, 100], [("inserted", 100)] * 2),
    "two corrections": MergeCase([{}], [100, 110], [("updated", 110)], rivals=(2, 2)),
    "a correction, then a resend": MergeCase(
        [{}], [100, 90, 90], [("updated", 100)], [("updated", 90)], rivals=(0, 3)
    ),
    "each row prefers the other net": MergeCase(
        [{}, {"net_barrels": 100.0}],
        [90, 100],
        [("updated", 90), ("updated", 100)],
        [("updated", 100)] * 2,
        rivals=(0, 2),
    ),
    "many nets": MergeCase(
        [{}], [1, 2, 3, 4, 5, 6, 90], [("updated", 6)], [("updated", 90)], rivals=(6, 7)
    ),
}
TANK_ID_BY_CASE = {case: 100 + index for index, case in enumerate(CASES)}


def make_load(spark, folder, config=LoadConfig(), **tables):
    lookup_tables = {
        "tanks": [tank(n) for n in TANK_ID_BY_CASE.values()],
        "crosswalk": map(link, TANK_ID_BY_CASE.values()),
    }
    write_folder(
        folder, **{name: list(rows) for name, rows in (lookup_tables | tables).items()}
    )
    return Load(read_tables(spark, str(folder)), RUN_TIME, config)


@pytest.fixture(scope="module", params=[DIRECT, MAPPED])
def merged(request, spark, tmp_path_factory):
    make_ticket = ticket if request.param == DIRECT else mapped_ticket
    inbox, ledger = [], []
    for name, case in CASES.items():
        ledger += [make_ledger_row(TANK_ID_BY_CASE[name], **row) for row in case.ledger]
        for net in case.nets:
            inbox.append(
                make_ticket(len(inbox), TANK_ID_BY_CASE[name], net_barrels=str(net))
            )
    load = make_load(
        spark, tmp_path_factory.mktemp("ledger"), inbox=inbox, run_tickets=ledger
    )
    return request.param, load.ledger().collect(), load.update_problems().collect()


@pytest.mark.parametrize("name", CASES)
def test_merge(merged, name):
    route, ledger, problems = merged
    case = CASES[name]
    rows = [
        (row[ACTION_COL], row.net_barrels)
        for row in ledger
        if row.tank_id == TANK_ID_BY_CASE[name]
    ]
    assert sorted(rows) == (
        case.mapped if route == MAPPED and case.mapped else case.direct
    )
    reported_problems = [
        row.problem for row in problems if row.tank_id == TANK_ID_BY_CASE[name]
    ]
    assert reported_problems == ["double_update"] * case.rivals[route == MAPPED]


def test_update_preserves_record_date_and_uses_gauge_denominator(spark, tmp_path):
    original_dates = {"record_date": date(2024, 3, 8), "ticket_date": date(2024, 3, 7)}
    existing_row = make_ledger_row(
        ticket_number="t1 ", delete_flag=0, seal_on="S1", **original_dates
    )
    correction = ticket(
        1,
        **make_gauge_fields("open", 10, 3, 3, 8),
        **make_gauge_fields("close", 2, 6, 1, 0),
    )
    load = make_load(spark, tmp_path, inbox=[correction], run_tickets=[existing_row])
    expected = {
        **original_dates,
        **AUDIT_VALUES,
        "ticket_number": "t1 ",
        "delete_flag": 0,
        "run_close_date": BOOKING_DATE,
        "open_quarter": 1.5,
        "open_total_inches": 123.375,
        "close_total_inches": None,
        "seal_on": None,
    }
    (row,) = collect_rows(load.ledger())
    assert {name: row[name] for name in expected} == expected
    assert [row.problem for row in load.update_problems().collect()] == [
        "zero_denominator"
    ]


def test_crosswalk_route_updates_row_inserted_by_direct_route(spark, tmp_path):
    later_ts = HAUL_TIME + timedelta(2)
    inbox = [ticket(2), mapped_ticket(1, net_barrels="0", ticket_ts=later_ts)]
    (row,) = make_load(spark, tmp_path, inbox=inbox).ledger().collect()
    assert (row[ACTION_COL], row.record_date, row.net_barrels) == (
        "inserted",
        BOOKING_DATE,
        0,
    )


def test_matched_direct_ticket_adds_no_target_row_for_crosswalk_route(spark, tmp_path):
    inbox = [ticket(1), mapped_ticket(2, ticket_ts=HAUL_TIME + timedelta(2))]
    load = make_load(
        spark,
        tmp_path,
        inbox=inbox,
        run_tickets=[make_ledger_row(**offset_record_date(-2))],
    )
    assert sorted(row[ACTION_COL] for row in load.ledger().collect()) == [
        "inserted",
        "updated",
    ]


@pytest.mark.parametrize("band", [0, 2, 5])
def test_match_band_boundaries_across_a_quarter(spark, tmp_path, band):
    inbox, ledger = [], []
    for haul_ts in (HAUL_TIME + timedelta(days) for days in range(100)):
        for offset in (-band - 1, -band, band, band + 1) if haul_ts.day > 1 else ():
            day = haul_ts.date() + timedelta(1 + offset)
            ledger.append(
                make_ledger_row(
                    ticket_number=f"T{len(inbox)}", record_date=day, user_id=offset
                )
            )
            inbox.append(
                ticket(len(inbox), ticket_number=f"T{len(inbox)}", ticket_ts=haul_ts)
            )
    config = LoadConfig(match_band_days=band)
    rows = (
        make_load(spark, tmp_path, config, inbox=inbox, run_tickets=ledger)
        .ledger()
        .collect()
    )
    unmatched_offsets = [abs(row.user_id) for row in rows if row[ACTION_COL] == "kept"]
    assert unmatched_offsets == [band + 1] * (len(ledger) // 2)


def test_heavily_duplicated_ticket_avoids_join_explosion(spark, tmp_path):
    num_copies = 30_000
    inbox = [ticket(n, net_barrels=str(100 + n)) for n in range(num_copies)]
    load = make_load(
        spark, tmp_path, inbox=inbox, run_tickets=[make_ledger_row()] * num_copies
    )
    action_counts = load.ledger().groupBy(ACTION_COL, "net_barrels").count().collect()
    assert list(map(tuple, action_counts)) == [("updated", 99 + num_copies, num_copies)]
    assert load.update_problems().count() == num_copies
