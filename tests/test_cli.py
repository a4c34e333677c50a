"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from haulbook import read_tables
from haulbook.catalog import get_named_queries
from haulbook.cli import main
from haulbook.plans.in_place import create_catalog_tables
from haulbook.sources.schemas import SCHEMAS
from haulbook.sources.snapshots import open_snapshot
from tests.building import (
    make_ledger_row,
    make_gauge_fields,
    read_rows,
    tank,
    ticket,
    write_folder,
    write_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folder(tmp_path):
    # The second ticket's net_barrels is deliberately malformed.
    inbox = [
        ticket(1, **make_gauge_fields("close", 1, 0, 1, 2)),
        ticket(2, net_barrels="1,5"),
    ]
    return write_folder(tmp_path / "in", inbox=inbox, tanks=[tank()])


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *get_named_queries()
    ]


def test_load(spark, folder, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    options = ["--run-time", "2024-06-02T03:00", "--correct", "true_gauge_fractions"]
    assert main(["load", "--input", folder, "--output", output_dir, *options]) == 0
    assert "quarantine: 1 rows" in capsys.readouterr().out
    (row,) = read_tables(spark, output_dir)["run_tickets"].collect()
    assert (row.close_total_inches, row.user_time_stamp) == (12.5, "03:00:00.000")


def test_load_with_change_sets_is_idempotent(spark, folder, tmp_path):
    changes_dir = str(tmp_path / "changes")
    options = [
        "--run-time",
        "2024-06-02",
        "--route",
        "direct",
        "--export-changes",
        changes_dir,
    ]
    for _ in range(2):
        assert (
            main(
                ["load", "--input", folder, "--output", str(tmp_path / "out"), *options]
            )
            == 0
        )
    assert open_snapshot(spark, changes_dir)["run_tickets"].count() == 1


def test_in_place(spark, tmp_path):
    tables = {
        "inbox": [ticket(1)],
        "tanks": [tank()],
        "run_tickets": [make_ledger_row(ticket_number="t1")],
    }
    table_names = {name: f"cli_{name}" for name in SCHEMAS} | {
        "run_tickets": "cli_ledger"
    }
    create_catalog_tables(
        spark, read_tables(spark, write_folder(tmp_path / "in", **tables)), table_names
    )
    options = [
        "--prefix",
        "cli_",
        "--table",
        "run_tickets=cli_ledger",
        "--case-sensitive",
    ]
    run_args = ["--work", f"{tmp_path}/work", "--run-time", "2024-06-02"]
    assert main(["in-place", *run_args, *options]) == 0
    assert sorted(row.ticket_number for row in spark.table("cli_ledger").collect()) == [
        "T1",
        "t1",
    ]


def test_query_keep_option_retains_written_table(folder, tmp_path):
    keep_dir = str(tmp_path / "kept")
    assert (
        main(["query", "quarantine_bad_numbers", "--input", folder, "--keep", keep_dir])
        == 0
    )
    assert read_rows(keep_dir, "quarantine") == read_rows(folder, "inbox")[1:]


def test_stream(spark, folder, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    write_rows(landing_dir / "first.parquet", "inbox", [ticket(3, net_barrels="55")])
    assert (
        main(
            [
                "stream",
                "--input",
                folder,
                "--landing",
                str(landing_dir),
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert [
        row.net_barrels
        for row in read_tables(spark, output_dir)["run_tickets"].collect()
    ] == [55]


def test_preflight_fails_on_malformed_number(folder, capsys):
    assert main(["preflight", "--input", folder]) == 1
    assert "1 x malformed_number" in capsys.readouterr().err


def test_query(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    assert (
        main(["query", "pending_reasons", "--input", folder, "--output", output_dir])
        == 0
    )
    assert [row.reason for row in spark.read.parquet(output_dir).collect()] == [
        "malformed_number"
    ]
