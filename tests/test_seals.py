"""Tests for seal event ordering, with hand-calculated results. Each case uses its own tank."""

import random

import pytest

from haulbook import Load, read_tables
from haulbook.distributed.ordered import MAX_GROUP_ROWS_KEY
from haulbook.operators import seal_conflicts
from haulbook.operators.seal_conflicts import SLICE_STEPS_SETTING
from tests.building import BOOKING_DATE, RUN_TIME, seal, tank, ticket, write_folder
from tests.comparing import assert_same_rows, run_reference_sql

ON, OFF = 1, 2

# Every tank starts with S0 installed.
# Tickets are (ticket_number, seal_off, seal_on), in processing order.
CASES = {
    "a chain": (
        [("A", "S0", "S1"), ("B", "S1", "S2")],
        [("S0", OFF), ("S1", OFF), ("S2", ON)],
    ),
    "removal before the fit": (
        [("B", "S1", "S2"), ("A", "S0", "S1")],
        [("S0", OFF), ("S1", ON), ("S2", ON)],
    ),
    "no new seal": ([("A", "S0", " "), ("B", "S0", None)], [("S0", ON)]),
    "zero is a seal": ([("A", "s0 ", "0")], [("0", ON), ("S0", OFF)]),
    "removes its own": ([("A", "S1", "S1")], [("S0", ON), ("S1", OFF)]),
    "refits the old one": ([("A", "S0", "S0")], [("S0", OFF)]),
    "a retired number stays taken": (
        [("A", "S0", "S1"), ("B", "S1", "S0")],
        [("S0", OFF), ("S1", OFF)],
    ),
    "a correction": (
        [("A", "S0", "S1"), ("a ", "S0", "S9")],
        [("S0", OFF), ("S9", ON)],
    ),
    "a correction frees the number": (
        [("A", "S0", "S1"), ("A", "S0", "S9"), ("B", "S9", "S1")],
        [("S0", OFF), ("S1", ON), ("S9", OFF)],
    ),
    "a blocked correction frees nothing": (
        [("A", None, "S1"), ("A", None, "S0"), ("B", None, "S1")],
        [("S0", ON), ("S1", ON)],
    ),
    "retirement survives renumbering": (
        [("A", None, "S1"), ("B", "S1", "S2"), ("A", None, "S9")],
        [("S0", ON), ("S2", ON), ("S9", OFF)],
    ),
    "a freed number retires nothing": (
        [("A", None, "S1"), ("A", "S1", "S9"), ("B", "S1", "S2")],
        [("S0", ON), ("S2", ON), ("S9", ON)],
    ),
    "tickets without numbers never correct": (
        [(None, None, "S1"), (None, None, "S2")],
        [("S0", ON), ("S1", ON), ("S2", ON)],
    ),
}
TANK_ID_BY_CASE = {case: 100 + index for index, case in enumerate(CASES)}


def load_seal_history(spark, input_dir, events, seals):
    inbox = [
        ticket(
            record_number,
            tank_id,
            ticket_number=ticket_number,
            seal_off=seal_off,
            seal_on=seal_on,
        )
        for record_number, (tank_id, ticket_number, seal_off, seal_on) in enumerate(
            events
        )
    ]
    write_folder(
        input_dir,
        inbox=inbox,
        tanks=[tank(n) for n in TANK_ID_BY_CASE.values()],
        seals=seals,
    )
    return Load(read_tables(spark, str(input_dir)), RUN_TIME).seals().collect()


@pytest.fixture(params=[10_000, 1], ids=["whole tanks", "in slices"])
def either_method(request, configure):
    configure(MAX_GROUP_ROWS_KEY, request.param)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.usefixtures("either_method")
def test_events_are_applied_in_order(spark, tmp_path):
    events = [
        (TANK_ID_BY_CASE[name], *event) for name in CASES for event in CASES[name][0]
    ]
    history = load_seal_history(
        spark, tmp_path, events, [seal(n, "S0") for n in TANK_ID_BY_CASE.values()]
    )
    actual = {
        name: sorted(
            (row.seal_number, row.on_flag)
            for row in history
            if row.object_id == tank_id
        )
        for name, tank_id in TANK_ID_BY_CASE.items()
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}


@pytest.mark.usefixtures("either_method")
def test_ticket_renumbers_previously_entered_seals(spark, tmp_path):
    existing_fields = {
        "date_on": BOOKING_DATE,
        "ticket_number_on": "a",
        "time_on": "09:15",
    }
    seals = [
        seal(100, "WRONG", **existing_fields),
        seal(100, None, **existing_fields),
        seal(100, "PUMP", **existing_fields, object_type=1),
    ]
    events = [(100, "A", "PUMP", "S1"), (100, "B", None, "WRONG")]
    history = load_seal_history(spark, tmp_path, events, seals)
    assert sorted(
        (row.seal_number, row.time_on, row.on_flag, row.user_id) for row in history
    ) == [
        ("PUMP", "09:15", ON, None),
        ("S1", "09:15", ON, 16),
        ("S1", "09:15", ON, 16),
        ("WRONG", "00:00", ON, 16),
    ]


# Each correction reuses the seal number released by the previous correction.
INSTALL_EVENTS = [(100, f"T{n}", None, f"S{n}") for n in range(1, 501)]
CORRECTION_EVENTS = [(100, f"T{n}", None, f"S{n - 1}") for n in range(1, 501)]


@pytest.mark.usefixtures("either_method")
def test_long_correction_chain_reuses_released_seal_numbers(spark, configure, tmp_path):
    configure(SLICE_STEPS_SETTING, 125)
    history = load_seal_history(spark, tmp_path, INSTALL_EVENTS + CORRECTION_EVENTS, [])
    actual = sorted((row.ticket_number_on, row.seal_number) for row in history)
    assert actual == sorted(
        (ticket_number, seal_on) for _, ticket_number, _, seal_on in CORRECTION_EVENTS
    )


def test_replay_is_incremental_and_independent_of_partition_count(
    spark, configure, monkeypatch, tmp_path
):
    """The existing seal S0 blocks the first correction, which in turn blocks all later ones."""
    configure(MAX_GROUP_ROWS_KEY, 250)
    original_replay = seal_conflicts._replay
    replay_counts = {4: [], 64: []}

    def replay_spy(steps_df):
        replay_counts[num_partitions].append(
            dict(steps_df.groupBy("tank_id").count().collect())
        )
        return original_replay(steps_df)

    monkeypatch.setattr(seal_conflicts, "_replay", replay_spy)
    events = [
        *INSTALL_EVENTS,
        *CORRECTION_EVENTS,
        (101, "A", None, "S1"),
        (101, "A", None, "S2"),
    ]
    expected = {f"T{n}": f"S{n}" for n in range(501)} | {"A": "S2"}
    for num_partitions in replay_counts:
        configure("spark.sql.shuffle.partitions", num_partitions)
        history = load_seal_history(
            spark, tmp_path / str(num_partitions), events, [seal(100, "S0")]
        )
        assert {row.ticket_number_on: row.seal_number for row in history} == expected
    unsliced_pass, first_pass, *later_passes = replay_counts[4]
    assert replay_counts[4] == replay_counts[64] and unsliced_pass == {101: 2}
    assert later_passes and all(
        set(counts) == {100} and counts[100] < first_pass[100]
        for counts in later_passes
    )


@pytest.mark.usefixtures("either_method")
def test_order_dependent_events_match_reference_sql(spark, configure, tmp_path):
    configure(SLICE_STEPS_SETTING, 250)
    rng = random.Random(0)
    seal_numbers = [f"S{n}" for n in range(50)]
    events = [
        (100, f"T{rng.randrange(35)}", None, rng.choice(seal_numbers))
        for _ in range(2000)
    ]
    events[::100] = [(100, None, rng.choice(seal_numbers), f"X{n}") for n in range(20)]
    history = load_seal_history(spark, tmp_path, events, [])
    columns, expected = run_reference_sql("load_tickets_seals", str(tmp_path))
    assert_same_rows(
        [{name: row[name] for name, _ in columns} for row in history], expected
    )
