"""Tests for ticket routing and tank matching during staging."""

from datetime import datetime

import pytest

from haulbook import LoadConfig, read_tables
from haulbook.operators.staging import lookup_seal_type, stage_batch
from tests.building import make_record_id, link, tank, ticket, write_folder

TANKS = [
    tank(100),
    tank(101, hauler_tank_number="1"),
    tank(102, hauler_tank_number="07"),
    tank(103, hauler_tank_number="007"),
    tank(104, product_code=1),
    tank(105, hauler_tank_number=""),
]
CROSSWALK = [
    link(101, external_id="100"),
    link(100, external_id="M", kind="Meter"),
    link(100, external_id="0K"),
    link(100, external_id="k ", kind="TANK "),
    link(100, external_id=""),
    link(999, external_id="GONE"),
]

# Each case holds ticket field overrides and the expected (route, tank_id, match_count) rows.
CASES = {
    "both routes fit": ({}, [("direct", 100, 1)]),
    "zero net falls to the crosswalk": ({"net_barrels": "0"}, [("mapped", 101, 1)]),
    "null net falls to the crosswalk": ({"net_barrels": None}, [("mapped", 101, 1)]),
    "placeholder number": ({"tank_number": "1 "}, []),
    "padded placeholder": ({"tank_number": "001"}, [("direct", 101, 1)]),
    "shared number": ({"tank_number": "7"}, [("direct", 102, 1), ("direct", 103, 1)]),
    "not an oil tank": ({"tank_number": "104"}, []),
    "blank number": ({"tank_number": " "}, [("mapped", 100, 1)]),
    "meter entry": ({"tank_number": "M"}, []),
    "equivalent entries": (
        {"tank_number": "K", "lease_number": "l1 "},
        [("mapped", 100, 2)],
    ),
    "padded lease": ({"tank_number": "K", "lease_number": "0L1"}, []),
    "entry without a tank": ({"tank_number": "GONE"}, []),
    "skipped type": ({"ticket_type": 4}, []),
    "unknown type": ({"ticket_type": None}, []),
    "already processed": ({"record_status": 1}, []),
    "malformed gauge": ({"close_inch": "3.0"}, []),
}


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    inbox = [
        ticket(n, ticket_number=case, **CASES[case][0]) for n, case in enumerate(CASES)
    ]
    input_dir = tmp_path_factory.mktemp("staging")
    write_folder(input_dir, inbox=inbox, tanks=TANKS, crosswalk=CROSSWALK)
    return stage_batch(read_tables(spark, str(input_dir))).collect()


@pytest.mark.parametrize("case", CASES)
def test_ticket_matches_expected_route_and_tanks(staged, case):
    rows = [row for row in staged if row.ticket_number == case]
    assert (
        sorted((row.route, row.tank_id, row.match_count) for row in rows)
        == CASES[case][1]
    )


def test_stages_only_tickets_received_strictly_before_cutoff(spark, tmp_path):
    cutoff = datetime(2024, 5, 10)
    received_times = [datetime(2024, 5, 9, 23, 59), cutoff, None]
    inbox = [ticket(n, received_ts=ts) for n, ts in enumerate(received_times)]
    tables = read_tables(spark, write_folder(tmp_path, inbox=inbox, tanks=[tank()]))
    staged_df = stage_batch(tables, LoadConfig(received_before=cutoff))
    assert [row.record_id for row in staged_df.collect()] == [make_record_id(0)]


def test_seal_type_lookup_does_not_duplicate_rows(spark):
    seal_types = [("Drain", 20), ("DRAIN ", 10), ("Drain", None), ("Spare", None)]
    expected = {'"Drain"': 10, "Spare": 50, "Hatch": 50, None: 50}
    staged_df = spark.createDataFrame(
        [(location,) for location in expected], "seal_location string"
    )
    seal_types_df = spark.createDataFrame(
        seal_types, "description string, seal_type int"
    )
    assert sorted(
        map(tuple, lookup_seal_type(staged_df, seal_types_df).collect()), key=str
    ) == sorted(expected.items(), key=str)


@pytest.mark.parametrize(
    "wrong",
    [{"routes": ("mapped", "direct")}, {"match_band_days": -1}, {"new_delete_flag": 1}],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        LoadConfig(**wrong)
