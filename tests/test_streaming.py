"""Test the streaming jobs against restarts, batch replays and out-of-order data."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from urllib.parse import unquote

import pytest

from haulbook import read_tables
from haulbook.plans.load import list_problems
from haulbook.sources import snapshots
from haulbook.sources.schemas import BOOKED_TABLES, SCHEMAS
from haulbook.sources.snapshots import SnapshotWriter
from haulbook.streaming import monitors
from haulbook.streaming.feed import read_ticket_stream
from haulbook.streaming.load import continuous_load
from haulbook.streaming.queries import stream_load_tickets
from haulbook.streaming.sinks import BatchLog, MergeOnReadTable, LiveView
from tests.building import (
    RUN_TIME,
    make_ledger_row,
    read_rows,
    seal,
    make_daily_row,
    tank,
    ticket,
    write_folder,
    write_rows,
)
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
)

MONITORS = {
    "stream_daily_volume": monitors.daily_volume,
    "stream_tank_levels": partial(monitors.tank_levels, as_of=RUN_TIME),
    "stream_drop_resends": lambda stream, _, output_dir: monitors.deduplicate_tickets(
        stream, output_dir
    ),
    "stream_arrival_windows": lambda stream, _, output_dir: monitors.arrival_windows(
        stream, output_dir
    ),
    "stream_haul_sessions": lambda stream, _, output_dir: monitors.haul_sessions(
        stream, output_dir
    ),
    "stream_seal_handovers": lambda stream, _, output_dir: monitors.seal_handovers(
        stream, output_dir
    ),
}


def split_into_three_batches(folder):
    tickets = read_rows(folder, "inbox")
    random.Random(0).shuffle(tickets)
    return [tickets[start::3] for start in range(3)]


def run_with_crashes(spark, monkeypatch, landing_dir, batches, build_job):
    """Restart the job for each batch. The second batch crashes once before commit and once after."""
    original_commit = SnapshotWriter.commit

    def crash(*_):
        raise RuntimeError("simulated crash")

    failing_commits = {1: [crash, lambda *args: crash(original_commit(*args))]}
    for batch_number, tickets in enumerate(batches):
        write_rows(landing_dir / f"{batch_number}.parquet", "inbox", tickets)
        for failing_commit in failing_commits.get(batch_number, []):
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="simulated crash"
            ):
                patch.setattr(SnapshotWriter, "commit", failing_commit)
                build_job(read_ticket_stream(spark, str(landing_dir))).catch_up()
        result_df = build_job(read_ticket_stream(spark, str(landing_dir))).catch_up()
    return result_df


@pytest.mark.parametrize("name", MONITORS)
def test_monitor_handles_crashes_and_out_of_order_data(
    spark, monkeypatch, tangled, tmp_path, name
):
    def build_job(stream):
        return MONITORS[name](
            stream, read_tables(spark, tangled), str(tmp_path / "out")
        )

    result_df = run_with_crashes(
        spark,
        monkeypatch,
        tmp_path / "in",
        split_into_three_batches(tangled),
        build_job,
    )
    assert_matches_reference_sql(result_df, name, tangled)


def test_continuous_load_matches_sequential_batch_loads(
    spark, monkeypatch, tangled, tmp_path
):
    batches = split_into_three_batches(tangled)
    output_dir = str(tmp_path / "out")

    def build_job(stream):
        return continuous_load(stream, tangled, output_dir, lambda: RUN_TIME)

    routes_df = run_with_crashes(
        spark, monkeypatch, tmp_path / "in", batches, build_job
    )
    assert sorted(routes_df.select("batch_number", "record_id").collect()) == sorted(
        (batch_number, row["record_id"])
        for batch_number, rows in enumerate(batches)
        for row in rows
    )

    expected_tables = {name: read_rows(tangled, name) for name in SCHEMAS}
    reference_queries = {
        "run_tickets": "load_tickets_ledger",
        "tank_daily": "load_tickets_daily",
        "seals": "load_tickets_seals",
    }
    expected_problems = set()
    for batch_number, tickets in enumerate(batches):
        folder = write_folder(
            tmp_path / f"step-{batch_number}", **expected_tables | {"inbox": tickets}
        )
        expected_problems |= {
            tuple(row.values())
            for row in run_reference_sql("load_preflight", folder)[1]
        }
        for table, query_name in reference_queries.items():
            _, rows = run_reference_sql(query_name, folder)
            expected_tables[table] = [
                {column: row[column] for column in SCHEMAS[table]} for row in rows
            ]
    _, expected_tables["inbox"] = run_reference_sql("mark_processed", tangled)

    actual_tables = read_tables(spark, output_dir)
    for table in SCHEMAS:
        assert_same_rows(collect_rows(actual_tables[table]), expected_tables[table])

    snapshot = BatchLog(spark, output_dir).latest()
    actual_problems = list_problems(
        snapshot["quarantine"], snapshot["update_problems"]
    ).collect()
    assert (
        len(actual_problems) == len(expected_problems)
        and set(actual_problems) == expected_problems
    )


def test_later_batch_does_not_rewrite_historical_files(spark, tmp_path):
    historical_date = date(2019, 1, 1)
    history = {
        "run_tickets": [make_ledger_row(record_date=historical_date)],
        "tank_daily": [make_daily_row(record_date=historical_date), make_daily_row()],
        "seals": [seal(100, "OLD")],
    }
    folder = write_folder(tmp_path / "tables", tanks=[tank()], **history)
    output_dir = str(tmp_path / "100% new tables")

    def load_ticket(record_number, **overrides):
        write_rows(
            tmp_path / "in" / f"{record_number}.parquet",
            "inbox",
            [ticket(record_number, **overrides)],
        )
        continuous_load(
            read_ticket_stream(spark, str(tmp_path / "in")), folder, output_dir
        ).catch_up()
        return BatchLog(spark, output_dir).latest()

    first = load_ticket(1, seal_on="S1")
    second = load_ticket(2, seal_on="S2", net_barrels="110")
    for name in BOOKED_TABLES:
        shared_files = set(first[name].inputFiles()) & set(second[name].inputFiles())
        assert spark.read.parquet(*map(unquote, shared_files)).count() == 1
    assert sorted(row.net_barrels for row in second["run_tickets"].collect()) == [
        90,
        110,
    ]
    assert {row.total_runs_oil for row in second["tank_daily"].collect()} == {None, 110}
    assert sorted(row.seal_number for row in second["seals"].collect()) == ["OLD", "S2"]


def test_routing_is_independent_of_batch_boundaries(spark, sample):
    result_df = stream_load_tickets(spark, sample)
    assert result_df.select("batch_number").distinct().count() >= 3
    assert_matches_reference_sql(result_df.drop("batch_number"), "load_tickets", sample)


def test_three_tickets_produce_three_micro_batches(spark, tmp_path):
    folder = write_folder(tmp_path, inbox=[ticket(n) for n in range(3)])
    assert (
        len({row.batch_number for row in stream_load_tickets(spark, folder).collect()})
        == 3
    )


def test_tank_levels_ignore_future_dated_tickets(spark, tmp_path):
    tables = read_tables(spark, write_folder(tmp_path / "tables", tanks=[tank()]))
    tickets = [ticket(1), ticket(2, ticket_ts=datetime.now() + timedelta(30))]
    write_rows(tmp_path / "in" / "first.parquet", "inbox", tickets)
    stream = read_ticket_stream(spark, str(tmp_path / "in"))
    (level,) = (
        monitors.tank_levels(stream, tables, str(tmp_path / "out")).catch_up().collect()
    )
    assert (level.record_id, level.readings) == (tickets[0]["record_id"], 1)


def test_late_ticket_merges_two_sessions(spark, tmp_path):
    start = datetime(2024, 3, 10, 0, 30)

    def load_and_get_session_sizes(filename, *hours):
        tickets = [
            ticket(hour, open_ts=start + timedelta(hours=hour)) for hour in hours
        ]
        write_rows(tmp_path / "in" / filename, "inbox", tickets)
        stream = read_ticket_stream(spark, str(tmp_path / "in"))
        sessions_df = monitors.haul_sessions(stream, str(tmp_path / "out")).catch_up()
        return [row.tickets for row in sessions_df.orderBy("first_open").collect()]

    assert load_and_get_session_sizes("early.parquet", 0, 4, 7) == [1, 1, 1]
    assert load_and_get_session_sizes("late.parquet", 2) == [3, 1]


def test_new_checkpoint_raises_instead_of_skipping_batches_as_replays(spark, tmp_path):
    write_rows(tmp_path / "in" / "first.parquet", "inbox", [ticket(1)])
    job = monitors.deduplicate_tickets(
        read_ticket_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    job.catch_up()
    job.writer.option("checkpointLocation", str(tmp_path / "another checkpoint"))
    with pytest.raises(Exception, match="result of another run"):
        job.catch_up()


def test_merge_on_read_table_compacts_periodically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "FOLDERS_PER_TIER", 4)
    for batch_number in range(5):
        tickets = [
            ticket(batch_number, submitter=name)
            for name in ("all", f"only {batch_number}")
        ]
        write_rows(tmp_path / "in" / f"{batch_number}.parquet", "inbox", tickets)
    counts_df = (
        read_ticket_stream(spark, str(tmp_path / "in"), 1).groupBy("submitter").count()
    )
    table = MergeOnReadTable(BatchLog(spark, str(tmp_path / "out")), ["submitter"])
    result_df = LiveView(
        table.log.writer(counts_df, table.upsert), table.read
    ).catch_up()
    assert dict(result_df.collect()) == {"all": 5} | {f"only {n}": 1 for n in range(5)}
    assert [
        len(location.folders) for location in table.log.latest().locations.values()
    ] == [2]
