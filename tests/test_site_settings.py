"""Tests for site-specific volume rules and case sensitivity across all three load modes."""

import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from haulbook import (
    LoadConfig,
    SiteRule,
    load_in_place,
    read_named_tables,
    read_tables,
    run_load,
)
from haulbook.plans.queries import load_with_collation
from haulbook.sources.schemas import SCHEMAS
from haulbook.streaming.feed import read_ticket_stream
from haulbook.streaming.load import continuous_load
from tests.building import (
    RUN_TIME,
    make_ledger_row,
    read_rows,
    make_daily_row,
    tank,
    ticket,
    write_folder,
    write_rows,
)

TABLES_WITHOUT_STRAPPING = [name for name in SCHEMAS if name != "strapping"]


def into_a_folder(spark, folder, output, **settings):
    return run_load(spark, folder, output, RUN_TIME, **settings)


def in_place(spark, folder, output, **settings):
    table_names = {name: f"t{uuid.uuid4().hex}" for name in TABLES_WITHOUT_STRAPPING}
    for name, table in table_names.items():
        read_tables(spark, folder)[name].write.saveAsTable(table)
    load_in_place(spark, table_names, output, RUN_TIME, **settings)
    return read_named_tables(spark, table_names)


def continuously(spark, folder, output, **settings):
    write_rows(
        Path(folder, "landing", "first.parquet"), "inbox", read_rows(folder, "inbox")
    )
    ticket_stream = read_ticket_stream(spark, f"{folder}/landing")
    continuous_load(ticket_stream, folder, output, **settings).catch_up()
    return read_tables(spark, output)


@pytest.mark.parametrize("job", [into_a_folder, in_place, continuously])
def test_job_applies_site_settings_without_strapping_table(spark, tmp_path, job):
    rows_by_table = {
        "inbox": [ticket(1, close_numer="3", close_denom="8")],
        "tanks": [tank()],
        "run_tickets": [make_ledger_row(ticket_number="t1")],
        "tank_daily": [make_daily_row()],
    }
    for name in TABLES_WITHOUT_STRAPPING:
        write_rows(
            tmp_path / "in" / f"{name}.parquet", name, rows_by_table.get(name, [])
        )

    def concat_inputs(tank_id, day, feet, inch, numerator):
        return F.concat_ws("", tank_id, F.dayofmonth(day), feet, inch, numerator)

    settings = {
        "config": LoadConfig(case_sensitive=True),
        "charts": SiteRule(concat_inputs),
    }
    (row,) = job(spark, f"{tmp_path}/in", f"{tmp_path}/out", **settings)[
        "tank_daily"
    ].collect()
    assert (row.ending_oil, row.total_runs_oil) == (100_10_2_6_3, 190)


@pytest.mark.parametrize("case_sensitive, misses", [(True, 1), (False, 0)])
def test_submitter_and_location_lookups_respect_case_sensitivity(
    spark, tmp_path, case_sensitive, misses
):
    inbox = [
        ticket(1, submitter="Dunmarrow ", seal_on="A", seal_location='"Valve"'),
        ticket(
            2,
            submitter="DUNMARROW",
            seal_on="B",
            seal_location="valve",
            ticket_number="T2",
        ),
    ]
    seal_types = [{"description": "Valve", "seal_type": 1}]
    input_dir = write_folder(
        tmp_path, inbox=inbox, tanks=[tank(), tank(7)], seal_types=seal_types
    )
    totals_df = load_with_collation(spark, input_dir, case_sensitive=case_sensitive)
    actual = totals_df.select(
        "tank_id", "rows_without_hauler", "default_type_seals"
    ).collect()
    assert sorted(actual) == [(7, 0, 0), (100, misses, misses)]
