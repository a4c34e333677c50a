"""CLI: ``python -m haulbook load | in-place | stream | preflight | query | list``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from haulbook.catalog import get_named_queries
from haulbook.config import DIRECT, MAPPED, Corrections, LoadConfig
from haulbook.plans.changes import export_changes
from haulbook.plans.in_place import load_in_place
from haulbook.plans.jobs import LoadRejectedError, preflight, run_load
from haulbook.session import build_session
from haulbook.sources.schemas import SCHEMAS, SchemaError
from haulbook.sources.snapshots import Snapshot, find_committed_run
from haulbook.sources.tables import read_tables
from haulbook.streaming.feed import read_ticket_stream
from haulbook.streaming.load import continuous_load


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _parse_table_mapping(text: str) -> tuple[str, str]:
    table, _, catalog_name = text.partition("=")
    if table not in SCHEMAS or not catalog_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME for one of {', '.join(SCHEMAS)}"
        )
    return table, catalog_name


def _build_parser() -> argparse.ArgumentParser:
    cluster_args = argparse.ArgumentParser(add_help=False)
    cluster_args.add_argument(
        "--master", help="Spark master, if not given by spark-submit"
    )

    input_args = argparse.ArgumentParser(add_help=False, parents=[cluster_args])
    input_args.add_argument(
        "--input", required=True, help="folder of tables, or an earlier output"
    )

    run_args = argparse.ArgumentParser(add_help=False)
    run_args.add_argument(
        "--run-time",
        required=True,
        type=datetime.fromisoformat,
        help="time for the audit columns; give the same one when restarting",
    )
    run_args.add_argument(
        "--strict", action="store_true", help="stop if the dry run finds a problem"
    )

    rule_args = argparse.ArgumentParser(add_help=False)
    rule_args.add_argument(
        "--route", choices=[DIRECT, MAPPED], help="run only this pass"
    )
    rule_args.add_argument(
        "--received-before",
        type=datetime.fromisoformat,
        help="leave later arrivals pending",
    )
    rule_args.add_argument(
        "--case-sensitive", action="store_true", help="tell upper from lower case"
    )
    rule_args.add_argument(
        "--correct",
        action="append",
        default=[],
        choices=[field.name for field in fields(Corrections)],
        help="switch on a correction; may be repeated",
    )

    parser = argparse.ArgumentParser(
        prog="haulbook", description="Load and audit run tickets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    load = subparsers.add_parser(
        "load", parents=[input_args, rule_args, run_args], help="load pending tickets"
    )
    load.add_argument("--output", required=True, help="folder for the new tables")
    load.add_argument("--reload-month", type=_parse_month, help="YYYY-MM to load again")
    load.add_argument(
        "--export-changes", metavar="FOLDER", help="also write change sets there"
    )

    in_place = subparsers.add_parser(
        "in-place",
        parents=[cluster_args, rule_args, run_args],
        help="load catalog tables under their own names",
    )
    in_place.add_argument(
        "--work", required=True, help="new folder for the run's own files"
    )
    in_place.add_argument(
        "--prefix", default="", help='put before each table name, e.g. "books."'
    )
    in_place.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_mapping,
        metavar="TABLE=NAME",
        help="a table whose catalog name is another; may be repeated",
    )

    stream = subparsers.add_parser(
        "stream", parents=[input_args, rule_args], help="load arriving tickets"
    )
    stream.add_argument(
        "--landing", required=True, help="folder that ticket files arrive in"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the checkpoint and the tables"
    )
    stream.add_argument(
        "--every", help='keep running, e.g. "10 minutes"; default: catch up, stop'
    )

    subparsers.add_parser(
        "preflight", parents=[input_args, rule_args], help="dry run; fails on a problem"
    )

    query = subparsers.add_parser(
        "query", parents=[input_args], help="run a named query"
    )
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument(
        "--output", help="new Parquet folder; without it, show the first rows"
    )
    query.add_argument(
        "--keep", metavar="FOLDER", help="keep the tables that the query writes"
    )
    query.add_argument("--run-time", type=datetime.fromisoformat, help="default: now")

    subparsers.add_parser("list", help="describe the named queries")
    return parser


def _config(options: argparse.Namespace, strict: bool = False) -> LoadConfig:
    return LoadConfig(
        routes=(options.route,) if options.route else (DIRECT, MAPPED),
        received_before=options.received_before,
        strict=strict,
        case_sensitive=options.case_sensitive,
        corrections=Corrections(**dict.fromkeys(options.correct, True)),
    )


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    config = _config(options, options.strict)
    result = run_load(
        spark,
        options.input,
        options.output,
        options.run_time,
        config,
        options.reload_month,
    )
    if options.export_changes and not find_committed_run(
        spark, options.export_changes, result.details
    ):
        export_changes(
            read_tables(spark, options.input), result, options.export_changes
        )
    _print_load_summary(result)


def _run_in_place_command(spark: SparkSession, options: argparse.Namespace) -> None:
    table_names = {table: options.prefix + table for table in SCHEMAS} | dict(
        options.table
    )
    config = _config(options, options.strict)
    _print_load_summary(
        load_in_place(spark, table_names, options.work, options.run_time, config)
    )


def _print_load_summary(result: Snapshot) -> None:
    for table in ("staged", "quarantine", "update_problems"):
        print(f"{table}: {result[table].count()} rows")


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    tickets = read_ticket_stream(spark, options.landing)
    job = continuous_load(
        tickets, options.input, options.output, config=_config(options)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.writer.trigger(**trigger).start().awaitTermination()


def _run_preflight_command(spark: SparkSession, options: argparse.Namespace) -> None:
    preflight(
        read_tables(spark, options.input), datetime.now(), _config(options)
    ).raise_if_failed()
    print("no problems")


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_named_queries()[options.name]
    params = inspect.signature(query).parameters
    if options.keep and "output" not in params:
        _build_parser().error(f"{options.name} has no tables to keep")
    kwargs = {"run_time": options.run_time or datetime.now(), "output": options.keep}
    result = query(
        spark, options.input, **{key: kwargs[key] for key in kwargs if key in params}
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the input was rejected, otherwise 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    handlers = {
        "load": _run_load_command,
        "in-place": _run_in_place_command,
        "stream": _run_stream_command,
        "preflight": _run_preflight_command,
        "query": _run_query_command,
    }
    try:
        handlers[options.command](build_session(options.master), options)
    except (LoadRejectedError, SchemaError, FileExistsError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
