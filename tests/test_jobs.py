"""Tests for the load jobs' storage guarantees: ordering, atomicity, restarts and pass-through."""

import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from haulbook import (
    Load,
    LoadConfig,
    LoadRejectedError,
    SchemaError,
    load_in_place,
    preflight,
    read_named_tables,
    read_tables,
    run_load,
    run_schedule,
)
from haulbook.distributed.bags import MULTIPLICITY_COL, verify_change_set
from haulbook.operators import queries as steps
from haulbook.plans import by_day, in_place, queries
from haulbook.plans.by_day import DatePartitionedLedger
from haulbook.plans.changes import export_changes
from haulbook.plans.jobs import read_current_tables
from haulbook.sources.schemas import CHANGED_TABLES, SCHEMAS
from tests.building import (
    RUN_TIME,
    make_ledger_row,
    make_record_id,
    read_rows,
    seal,
    make_daily_row,
    tank,
    ticket,
    write_folder,
)
from tests.comparing import (
    assert_same_rows,
    assert_same_tables,
    collect_rows,
    run_reference_sql,
)


class SimulatedFailure(Exception):
    """Raised to simulate a job crash."""


def get_file_mtimes(folder):
    paths = [path for path in Path(folder).rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("loaded"))


@pytest.fixture(scope="module")
def loaded(spark, tangled, output):
    return run_load(spark, tangled, output, RUN_TIME)


@pytest.mark.parametrize(
    "table, definition",
    [
        ("run_tickets", "load_tickets_ledger"),
        ("tank_daily", "load_tickets_daily"),
        ("seals", "load_tickets_seals"),
        ("inbox", "mark_processed"),
    ],
)
def test_written_tables_match_reference_sql(loaded, tangled, table, definition):
    _, rows = run_reference_sql(definition, tangled)
    assert loaded[table].dtypes == list(SCHEMAS[table].items())
    expected = [{column: row[column] for column in SCHEMAS[table]} for row in rows]
    assert_same_rows(collect_rows(loaded[table]), expected)


def test_malformed_tickets_are_quarantined_once_unmodified(loaded, tangled):
    malformed_ids = {
        row["record_id"]
        for row in run_reference_sql("quarantine_bad_numbers", tangled)[1]
    }
    raw_rows = [
        row for row in read_rows(tangled, "inbox") if row["record_id"] in malformed_ids
    ]
    assert raw_rows
    assert_same_rows(collect_rows(loaded["quarantine"]), raw_rows)


def test_load_is_idempotent(spark, loaded, output, tmp_path):
    rerun = run_load(spark, output, str(tmp_path), RUN_TIME + timedelta(1))
    assert rerun["staged"].isEmpty()
    assert_same_tables(rerun, loaded)


def test_load_is_independent_of_row_order(spark, loaded, tangled, tmp_path):
    tables = {name: read_rows(tangled, name) for name in SCHEMAS}
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    shuffled_folder = write_folder(tmp_path / "in", **tables)
    assert_same_tables(
        run_load(spark, shuffled_folder, str(tmp_path / "out"), RUN_TIME), loaded
    )


@pytest.mark.parametrize("last_written", ["run_tickets", "inbox"])
def test_failed_run_exposes_no_partial_writes_and_can_be_restarted(
    spark, loaded, tangled, tmp_path, last_written
):
    def fail_after_write(table):
        if table == last_written:
            raise SimulatedFailure

    output = str(tmp_path)
    input_mtimes = get_file_mtimes(tangled)
    with pytest.raises(SimulatedFailure):
        run_load(spark, tangled, output, RUN_TIME, on_written=fail_after_write)
    assert any("run_tickets" in name for name in get_file_mtimes(output))
    assert get_file_mtimes(tangled) == input_mtimes
    assert_same_tables(
        read_current_tables(spark, tangled, output), read_tables(spark, tangled)
    )

    write_order = []
    run_load(spark, tangled, output, RUN_TIME, on_written=write_order.append)
    assert write_order[-1] == "inbox"
    assert_same_tables(read_current_tables(spark, tangled, output), loaded)


def test_completed_run_is_not_repeated_or_overwritten(spark, loaded, tangled, output):
    mtimes_before = get_file_mtimes(output)
    assert run_load(spark, tangled, output, RUN_TIME) == loaded
    with pytest.raises(FileExistsError):
        run_load(spark, tangled, output, RUN_TIME + timedelta(1))
    assert get_file_mtimes(output) == mtimes_before


def test_load_rejects_input_folder_as_output(spark, tangled):
    with pytest.raises(ValueError, match="own input"):
        run_load(spark, tangled, f"{tangled}/", RUN_TIME)


def test_undeclared_columns_pass_through(spark, tmp_path):
    extra = dict.fromkeys(
        ["action", "route", "tank_key", "slot", "odd.name"], "kept as is"
    )
    folder = write_folder(
        tmp_path / "in",
        inbox=[
            ticket(1, seal_off="S0", seal_on="S1", **extra),
            ticket(2, ticket_number="T2", **extra),
        ],
        tanks=[tank(**extra)],
        run_tickets=[make_ledger_row(**extra)],
        tank_daily=[make_daily_row(**extra)],
        seals=[seal(100, "S0", **extra)],
    )
    result = run_load(spark, folder, str(tmp_path / "out"), RUN_TIME)
    null_extra = dict.fromkeys(extra)
    expected = {
        "inbox": [extra, extra],
        "run_tickets": [extra, null_extra],
        "tank_daily": [extra],
        "seals": [extra, null_extra],
    }
    for name, expected_extras in expected.items():
        rows = collect_rows(result[name])
        assert result[name].columns == [*SCHEMAS[name], *extra]
        assert all(row.get("user_id", 16) == 16 for row in rows)
        assert_same_rows(
            [{column: row[column] for column in extra} for row in rows], expected_extras
        )


@pytest.mark.parametrize("barrels", [None, pa.string()], ids=["missing", "wrong type"])
def test_invalid_schema_fails_before_any_write(spark, tmp_path, barrels):
    folder = write_folder(tmp_path / "in")
    strapping = pq.read_table(f"{folder}/strapping.parquet").drop_columns("barrels")
    if barrels:
        strapping = strapping.append_column("barrels", pa.array([], barrels))
    pq.write_table(strapping, f"{folder}/strapping.parquet")
    with pytest.raises(SchemaError, match="strapping.barrels"):
        run_load(spark, folder, str(tmp_path / "out"), RUN_TIME)
    assert not (tmp_path / "out").exists()


def test_strict_load_rejects_batch_that_fails_preflight(spark, tangled, tmp_path):
    assert not preflight(read_tables(spark, tangled), RUN_TIME).passed
    written_tables = []
    with pytest.raises(
        LoadRejectedError, match="double_update.*malformed.*zero_denominator"
    ):
        config = LoadConfig(strict=True)
        run_load(
            spark,
            tangled,
            str(tmp_path),
            RUN_TIME,
            config,
            on_written=written_tables.append,
        )
    assert not set(written_tables) & set(CHANGED_TABLES)


def test_strict_load_accepts_valid_tickets(spark, tmp_path):
    folder = write_folder(tmp_path / "in", inbox=[ticket(1)], tanks=[tank()])
    assert preflight(read_tables(spark, folder), RUN_TIME).passed
    result = run_load(
        spark, folder, str(tmp_path / "out"), RUN_TIME, LoadConfig(strict=True)
    )
    assert result["run_tickets"].count() == 1


def test_later_run_applies_correction_to_existing_ledger_row(spark, tmp_path):
    first_run_time = RUN_TIME - timedelta(5)
    inbox = [
        ticket(2, received_ts=first_run_time - timedelta(1)),
        ticket(1, net_barrels="110"),
    ]
    folder = write_folder(tmp_path / "in", inbox=inbox, tanks=[tank()])
    runs = run_schedule(
        spark, folder, str(tmp_path / "out"), [first_run_time, RUN_TIME]
    )
    rows_per_run = [
        run["run_tickets"].select("net_barrels", "user_date_stamp").collect()
        for run in runs
    ]
    assert rows_per_run == [[(100, first_run_time.date())], [(110, RUN_TIME.date())]]


@pytest.fixture
def names(spark, tangled, tmp_path):
    prefix = f"t{uuid.uuid4().hex}"
    names = {name: f"{prefix}_{name}" for name in SCHEMAS}
    in_place.create_catalog_tables(
        spark, read_tables(spark, tangled), names, str(tmp_path / "db")
    )
    return names


def test_in_place_load_leaves_no_extra_tables(spark, loaded, names, tmp_path):
    tables_before = spark.sql("SHOW TABLES").collect()
    load_in_place(spark, names, str(tmp_path / "work"), RUN_TIME)
    assert_same_tables(read_named_tables(spark, names), loaded)
    assert spark.sql("SHOW TABLES").collect() == tables_before

    mtimes_before = get_file_mtimes(tmp_path)
    load_in_place(spark, names, str(tmp_path / "work"), RUN_TIME)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_inbox_overwrite_failures_cause_no_data_loss_or_duplicates(
    spark, loaded, names, tmp_path, monkeypatch
):
    original_insert_into = DataFrameWriter.insertInto

    def run_with_inbox_failure(truncate):
        def failing_insert(writer, table, overwrite):
            if table != names["inbox"]:
                return original_insert_into(writer, table, overwrite)
            original_insert_into(loaded["inbox"].limit(0).write, table, truncate)
            raise SimulatedFailure

        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(DataFrameWriter, "insertInto", failing_insert)
            load_in_place(spark, names, str(tmp_path / "work"), RUN_TIME)

    run_with_inbox_failure(truncate=False)
    new_ticket_df = read_tables(
        spark, write_folder(tmp_path / "new", inbox=[ticket(1, 7)])
    )["inbox"]
    new_ticket_df.write.insertInto(names["inbox"])
    run_with_inbox_failure(truncate=True)

    load_in_place(spark, names, str(tmp_path / "work"), RUN_TIME)
    expected = {name: loaded[name] for name in CHANGED_TABLES}
    expected["inbox"] = loaded["inbox"].union(new_ticket_df)
    assert_same_tables(read_named_tables(spark, names), expected)


def test_concurrent_insert_is_preserved_when_delete_keeps_row_count_unchanged(
    spark, loaded, names, tangled, tmp_path, monkeypatch
):
    deleted_row = next(
        row for row in read_rows(tangled, "inbox") if row["record_status"] == 1
    )
    not_deleted = F.col("record_id") != deleted_row["record_id"]
    new_ticket_df = read_tables(
        spark, write_folder(tmp_path / "new", inbox=[ticket(1, 7)])
    )["inbox"]
    original_publish = in_place._publish

    def publish_after_concurrent_write(*args):
        modified_inbox_df = (
            read_tables(spark, tangled)["inbox"]
            .filter(not_deleted)
            .union(new_ticket_df)
        )
        modified_inbox_df.write.insertInto(names["inbox"], overwrite=True)
        original_publish(*args)

    monkeypatch.setattr(in_place, "_publish", publish_after_concurrent_write)
    load_in_place(spark, names, str(tmp_path / "work"), RUN_TIME)
    expected_df = loaded["inbox"].filter(not_deleted).union(new_ticket_df)
    assert_same_rows(
        collect_rows(spark.table(names["inbox"])), collect_rows(expected_df)
    )


def test_in_place_load_by_day_does_not_rewrite_unaffected_partitions(
    spark, loaded, tangled, tmp_path
):
    tables = read_tables(spark, tangled)
    names = {name: f"t{uuid.uuid4().hex}" for name in SCHEMAS}
    old_date = date(2019, 1, 1)
    old_rows = {
        "run_tickets": [make_ledger_row(record_date=old_date)],
        "tank_daily": [make_daily_row(record_date=old_date)],
        "seals": [seal(100, "OLD", date_on=old_date)],
    }
    history = read_tables(spark, write_folder(tmp_path / "history", **old_rows))
    with_history = tables.replace(
        **{name: tables[name].union(history[name]) for name in old_rows}
    )
    in_place.create_catalog_tables(
        spark, with_history, names, str(tmp_path / "db"), by_day=True
    )
    old_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(tmp_path).items()
        if "=2019-" in name
    }

    result = load_in_place(spark, names, str(tmp_path / "work"), RUN_TIME)
    assert result["run_tickets"].filter(F.col("record_date") == old_date).isEmpty()
    assert old_mtimes and old_mtimes.items() <= get_file_mtimes(tmp_path).items()
    actual = {
        name: spark.table(names[name]).select(*SCHEMAS[name]) for name in CHANGED_TABLES
    }
    assert_same_tables(
        actual, {name: loaded[name].union(history[name]) for name in CHANGED_TABLES}
    )


def test_load_named_tables_uses_given_names_and_output_path(spark, tmp_path):
    names = {name: f"t{uuid.uuid4().hex}" for name in SCHEMAS}
    folder = write_folder(tmp_path / "in", inbox=[ticket(1)], tanks=[tank()])
    queries.load_named_tables(spark, folder, names=names, output=str(tmp_path / "kept"))
    assert spark.table(names["run_tickets"]).count() == 1
    assert pq.read_table(tmp_path / "kept" / "run_tickets").num_rows == 1


@pytest.mark.parametrize(
    "query, table, columns",
    [
        (steps.quarantine_bad_numbers, "quarantine", SCHEMAS["inbox"]),
        (steps.upsert_changed_tickets, "update_problems", ["record_id", "problem"]),
        (steps.upsert_all_tickets, "update_problems", ["record_id", "problem"]),
        (steps.merge_daily_totals, "tank_daily", SCHEMAS["tank_daily"]),
        (steps.restate_daily_stock, "tank_daily", SCHEMAS["tank_daily"]),
    ],
)
def test_step_writes_its_table_to_output_folder(
    spark, tangled, tmp_path, query, table, columns
):
    query(spark, tangled, output=str(tmp_path))
    rows = read_rows(str(tmp_path), table)
    assert rows and set(columns) <= set(rows[0])


def test_sentinel_dates_are_published(spark, tmp_path):
    timestamps = [datetime(1, 1, 1), datetime(9999, 12, 31), None]
    inbox = [ticket(number, ticket_ts=ts) for number, ts in enumerate(timestamps)]
    folder = write_folder(
        tmp_path, inbox=inbox, tanks=[tank()], run_tickets=[make_ledger_row()]
    )
    partitions_df = queries.publish_ledger_by_day(spark, folder).select(
        F.year("record_date"), "rewritten"
    )
    assert dict(partitions_df.collect()) == {
        0: True,
        10_000: True,
        None: True,
        2024: False,
    }


def test_publish_recovers_from_partial_partition_overwrite(
    spark, loaded, tangled, tmp_path, monkeypatch
):
    tables = read_tables(spark, tangled)
    folder = str(tmp_path / "ledger")
    ledger = DatePartitionedLedger.create(tables["run_tickets"], folder)
    original_day_writer = by_day._day_writer

    def publish():
        load = Load(tables.replace(run_tickets=ledger.read()), RUN_TIME)
        ledger.publish(load.ledger(), str(tmp_path / "work"))

    def fail_after_partial_write(df):
        writer = original_day_writer(df.filter("tank_id % 2 = 0")).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(folder)
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(by_day, "_day_writer", fail_after_partial_write)
        publish()
    publish()
    assert_same_rows(collect_rows(ledger.read()), collect_rows(loaded["run_tickets"]))


def test_publish_by_day_does_not_rewrite_unaffected_partitions(
    spark, loaded, tangled, tmp_path
):
    tables = read_tables(spark, tangled)
    folder = tmp_path / "ledger"
    backdated_df = tables["run_tickets"].withColumn(
        "record_date", F.add_months("record_date", -60)
    )
    history_df = backdated_df.dropna(subset="record_date")
    ledger = DatePartitionedLedger.create(
        tables["run_tickets"].union(history_df), str(folder)
    )
    old_mtimes = {
        name: mtime
        for name, mtime in get_file_mtimes(folder).items()
        if "=2019-" in name
    }

    load = Load(tables.replace(run_tickets=ledger.read()), RUN_TIME)
    ledger.publish(load.ledger(), str(tmp_path / "work"))
    assert old_mtimes and old_mtimes.items() <= get_file_mtimes(folder).items()
    assert_same_rows(
        collect_rows(ledger.read()),
        collect_rows(loaded["run_tickets"].union(history_df)),
    )


def test_change_sets_contain_exact_diff(spark, tmp_path):
    ledger = [make_ledger_row(), make_ledger_row(), make_ledger_row(ticket_number="T2")]
    folder = write_folder(
        tmp_path / "in", inbox=[ticket(1)], tanks=[tank()], run_tickets=ledger
    )
    before = read_tables(spark, folder)
    after = run_load(spark, folder, f"{tmp_path}/out", RUN_TIME)
    changes = export_changes(before, after, str(tmp_path / "changes"))

    assert dict(
        changes["run_tickets"].select("net_barrels", MULTIPLICITY_COL).collect()
    ) == {90: -2, 100: 2}
    status_changes = (
        changes["inbox"]
        .select("record_id", "record_status", MULTIPLICITY_COL)
        .collect()
    )
    assert sorted(status_changes) == [
        (make_record_id(1), 0, -1),
        (make_record_id(1), 1, 1),
    ]
    assert changes["seals"].isEmpty()
    undercounted_df = changes["run_tickets"].withColumn(
        MULTIPLICITY_COL, F.signum(MULTIPLICITY_COL)
    )
    assert not verify_change_set(
        before["run_tickets"], undercounted_df, after["run_tickets"]
    )
