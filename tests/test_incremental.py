"""After the initial load, a job reads and writes only the weeks affected by its batch."""

import random
from datetime import timedelta

import pytest

from haulbook import LoadConfig, read_tables, run_load, void_duplicates
from haulbook.plans import changes
from haulbook.sources.schemas import BOOKED_TABLES, BOOKING_DATE_COLUMNS
from haulbook.streaming import monitors
from haulbook.streaming.feed import read_ticket_stream
from haulbook.streaming.load import continuous_load
from haulbook.streaming.sinks import BatchLog
from tests.building import (
    BOOKING_DATE,
    HAUL_TIME,
    RUN_TIME,
    AUDIT_VALUES,
    make_ledger_row,
    make_record_id,
    seal,
    make_daily_row,
    tank,
    ticket,
    write_folder,
    write_rows,
)
from tests.comparing import assert_same_tables, collect_rows

DAYS = random.Random(0).sample(range(0, 730, 2), 365)
CORRECTION = ticket(1, ticket_number="T0", seal_off="S2", seal_on="NEW")


def read_rewritten_rows(current, previous, name):
    return current.locations[name].without(previous.locations[name]).read(current.spark)


def assert_only_nearby_days_rewritten(current, previous):
    for name, column in BOOKING_DATE_COLUMNS.items():
        days = [
            day
            for (day,) in read_rewritten_rows(current, previous, name)
            .select(column)
            .collect()
        ]
        assert days and all(abs(day - BOOKING_DATE) < timedelta(10) for day in days)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write two years of unsorted rows, one old duplicate and a pending last-day correction."""
    dates = {n: BOOKING_DATE - timedelta(n) for n in DAYS}
    return write_folder(
        tmp_path_factory.mktemp("history"),
        tanks=[tank()],
        inbox=[CORRECTION, *(ticket(10 + n, record_status=1) for n in DAYS)],
        run_tickets=[
            make_ledger_row(ticket_number=f"T{n}", record_date=dates[n])
            for n in [*DAYS, 400]
        ],
        tank_daily=[
            make_daily_row(record_date=dates[n], ending_oil=310.0) for n in DAYS
        ],
        seals=[seal(100, f"S{n}", date_on=dates[n]) for n in DAYS],
    )


@pytest.fixture(scope="module")
def laid_out(spark, history, tmp_path_factory):
    """Return the folder and snapshot of an initial load that leaves the correction pending."""
    folder = str(tmp_path_factory.mktemp("laid-out"))
    return folder, run_load(
        spark, history, folder, RUN_TIME, LoadConfig(received_before=RUN_TIME)
    )


def test_empty_batch_does_not_rewrite_booked_tables(spark, laid_out, tmp_path):
    folder, first = laid_out
    second = run_load(
        spark, folder, str(tmp_path), RUN_TIME, LoadConfig(received_before=RUN_TIME)
    )
    assert all(
        second.locations[name] == first.locations[name] for name in BOOKED_TABLES
    )
    assert read_rewritten_rows(second, first, "inbox").count() == 1


def test_single_day_batch_rewrites_and_exports_only_nearby_dates(
    spark, history, laid_out, tmp_path, monkeypatch
):
    folder, first = laid_out
    second = run_load(spark, folder, str(tmp_path / "second"), RUN_TIME)
    assert_only_nearby_days_rewritten(second, first)
    assert_same_tables(
        second, run_load(spark, history, str(tmp_path / "at once"), RUN_TIME)
    )

    compared_row_counts = []
    original_change_set = changes.change_set

    def spy_change_set(old_df, new_df):
        compared_row_counts.append(old_df.count() + new_df.count())
        return original_change_set(old_df, new_df)

    monkeypatch.setattr(changes, "change_set", spy_change_set)
    exported = changes.export_changes(
        read_tables(spark, folder), second, str(tmp_path / "changes")
    )
    assert max(compared_row_counts) < 20
    assert all(
        changes.verify_change_set(first[name], exported[name], second[name])
        for name in BOOKED_TABLES
    )


def test_streaming_batch_rewrites_only_nearby_dates(spark, laid_out, tmp_path):
    folder, first = laid_out
    write_rows(tmp_path / "in" / "first.parquet", "inbox", [CORRECTION])
    stream = read_ticket_stream(spark, f"{tmp_path}/in")
    continuous_load(stream, folder, f"{tmp_path}/out").catch_up()
    assert_only_nearby_days_rewritten(
        BatchLog(spark, f"{tmp_path}/out").latest(), first
    )


def test_void_duplicates_updates_one_row_per_table_and_is_idempotent(
    spark, laid_out, tmp_path
):
    folder, first = laid_out
    repaired = void_duplicates(spark, folder, f"{tmp_path}/once", RUN_TIME)
    expected_updates = {
        "run_tickets": {"delete_flag": 1},
        "tank_daily": {"total_runs_oil": 90, "production_oil": 100},
    }
    rerun = void_duplicates(spark, f"{tmp_path}/once", f"{tmp_path}/twice", RUN_TIME)
    for name, values in expected_updates.items():
        (old_row,) = collect_rows(first[name].exceptAll(repaired[name]))
        assert collect_rows(repaired[name].exceptAll(first[name])) == [
            old_row | values | AUDIT_VALUES
        ]
        assert read_rewritten_rows(repaired, first, name).count() <= 5
        assert rerun.locations[name] == repaired.locations[name]


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that runs a monitor on a new batch and returns its result and snapshot."""

    def run_batch(monitor, tickets):
        write_rows(
            tmp_path / "in" / f"{tickets[0]['record_id']}.parquet", "inbox", tickets
        )
        result = monitor(
            read_ticket_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
        ).catch_up()
        return result, BatchLog(spark, f"{tmp_path}/out").latest()

    return run_batch


def test_late_ticket_rewrites_only_its_week_of_daily_volumes(spark, history, deliver):
    def build_monitor(stream, folder):
        return monitors.daily_volume(stream, read_tables(spark, history), folder)

    _, first = deliver(
        build_monitor,
        [ticket(10 + n, ticket_ts=HAUL_TIME - timedelta(n)) for n in range(200)],
    )
    totals_df, second = deliver(
        build_monitor, [ticket(1, ticket_ts=HAUL_TIME - timedelta(150))]
    )
    assert 0 < read_rewritten_rows(second, first, "rows").count() <= 7
    assert totals_df.groupBy().sum("direct_tickets").first()[0] == 201


def test_seal_handovers_scan_only_weeks_around_late_ticket(deliver, monkeypatch):
    def make_seal_event(record_number, day_offset, **seals):
        return ticket(record_number, open_ts=HAUL_TIME + timedelta(day_offset), **seals)

    weekly_events = [
        make_seal_event(10 + n, 7 * n, seal_on="A", seal_off="A") for n in range(30)
    ]
    deliver(
        monitors.seal_handovers, [*weekly_events, make_seal_event(50, 86, seal_on="B")]
    )
    input_file_counts = []
    original_handovers = monitors._handovers

    def spy_handovers(events_df):
        input_file_counts.append(len(events_df.inputFiles()))
        return original_handovers(events_df)

    monkeypatch.setattr(monitors, "_handovers", spy_handovers)
    late_events = [
        make_seal_event(1, 100, seal_off="A"),
        make_seal_event(2, 100, seal_off="B"),
    ]
    handovers_df, _ = deliver(monitors.seal_handovers, late_events)
    expected = {make_record_id(10 + n): make_record_id(11 + n) for n in range(29)} | {
        make_record_id(24): make_record_id(1),
        make_record_id(50): make_record_id(2),
    }
    assert dict(handovers_df.select("record_id", "removed_by").collect()) == expected
    assert input_file_counts == [6]
