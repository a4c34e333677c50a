"""Boundary tests for row-level column expressions against hand-calculated values."""

from datetime import date, datetime

from pyspark.sql import functions as F

from haulbook.config import CORRECTED_CONFIG, STANDARD_CONFIG
from haulbook.functions.accounting import (
    audit_columns,
    fill_gross_barrels,
    resolve_hauler,
)
from haulbook.functions.dates import (
    record_date,
    record_date_by_state,
    same_day_record_date,
)
from haulbook.functions.gauges import gauge_from_fraction, gauge_from_quarters
from haulbook.functions.numbers import are_integers, parse_decimal, parse_integer
from haulbook.functions.ordering import processing_sort_key, record_sort_key
from haulbook.functions.text import is_not_blank, normalize_key
from tests.building import make_record_id


def evaluate(spark, schema, inputs, *expressions):
    """Evaluate the expressions and map each input (a tuple or scalar) to its result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return {
        value: tuple(row) if len(row) > 1 else row[0]
        for value, row in zip(inputs, results)
    }


def test_normalize_key_lowercases_and_strips_leading_zeros_and_trailing_spaces(spark):
    cases = {
        "007": "7",
        "100": "100",
        "0A0 ": "a0",
        "000": "000",
        "000 ": "",
        " 07": " 07",
        "0É\t": "é\t",
        "00\n": "\n",
        "": "",
        None: None,
    }
    assert evaluate(spark, "text string", cases, normalize_key("text")) == cases


def test_is_not_blank_requires_non_space_character(spark):
    cases = {"0": True, "\t": True, "  ": False, "": False, None: False}
    assert evaluate(spark, "text string", cases, is_not_blank("text")) == cases


def test_parse_decimal(spark):
    # The malformed numbers are synthetic test data.
    valid = {"1.5": 1.5, " -.5 ": -0.5, "+5.": 5.0, "1E2": 100.0, "": 0.0, "  ": 0.0}
    malformed = [
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "5d",
        "0x1F",
        ".",
        "1e",
        "7\n",
        "\t7",
        "１",
    ]
    cases = valid | dict.fromkeys([*malformed, None])
    assert evaluate(spark, "text string", cases, parse_decimal("text")) == cases


def test_parse_integer(spark):
    valid = {" 8 ": 8, "+007": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1, "": 0}
    cases = valid | dict.fromkeys(["3.0", "2147483648", "1e1", "-", "8 ", "1 2", None])
    assert evaluate(spark, "text string", cases, parse_integer("text")) == cases


def test_parse_integer_enforces_int32_bounds_at_every_digit(spark):
    near_limit = [
        2**31 - 1 + step * 10**power for power in range(10) for step in (-1, 0, 1, 2)
    ]
    numbers = [sign * number for number in near_limit for sign in (1, -1)]
    cases = {f"{n:+014d}": n if -(2**31) <= n < 2**31 else None for n in numbers}
    assert evaluate(spark, "text string", cases, parse_integer("text")) == cases


def test_are_integers_rejects_embedded_delimiter(spark):
    cases = {
        ("1", None): True,
        (None, None): True,
        ("1;2", None): False,
        ("1", ";"): False,
    }
    assert evaluate(spark, "a string, b string", cases, are_integers("a", "b")) == cases


def test_accounting_dates(spark):
    cases = {
        datetime(2024, 3, 1, 6, 59, 59): (date(2024, 2, 29), date(2024, 2, 29)),
        datetime(2024, 3, 1, 7): (date(2024, 3, 1), date(2024, 3, 2)),
        datetime(2024, 3, 2, 3): (date(2024, 3, 3), date(2024, 3, 2)),
        datetime(2024, 3, 31, 23): (date(2024, 4, 1), date(2024, 3, 31)),
        datetime(2024, 1, 1): (date(2023, 12, 31), date(2023, 12, 31)),
        None: (None, None),
    }
    date_exprs = record_date("at"), same_day_record_date("at")
    assert evaluate(spark, "at timestamp_ntz", cases, *date_exprs) == cases


def test_record_date_is_haul_date_only_for_same_day_state(spark):
    noon = datetime(2024, 3, 9, 12)
    cases = {(noon, 30): date(2024, 3, 9), (noon, 42): date(2024, 3, 10)}
    cases[noon, None] = date(2024, 3, 10)
    date_expr = record_date_by_state("at", F.col("state"))
    assert evaluate(spark, "at timestamp_ntz, state int", cases, date_expr) == cases


def test_gauge_conversions_agree_only_on_quarters(spark):
    cases = {
        (10, 3, 1, 4): (1, 123.25, 1, 123.25),
        (10, 3, 1, 2): (1, 123.25, 2, 123.5),
        (10, 3, 3, 8): (3, 123.75, 1.5, 123.375),
        (10, 3, 0, 0): (0, 123, None, None),
        (None, 3, 1, 4): (1, None, 1, None),
        (2**31 - 1, 0, 0, 4): (0, 12 * (2**31 - 1), 0, 12 * (2**31 - 1)),
    }
    schema = "open_feet int, open_inch int, open_numer int, open_denom int"
    gauge_exprs = *gauge_from_quarters("open"), *gauge_from_fraction("open")
    assert evaluate(spark, schema, cases, *gauge_exprs) == cases


def test_resolve_hauler_falls_back_to_submitter_when_tank_has_no_hauler(spark):
    cases = {
        (500, "Tessivane"): 500,
        (0, "TESSIVANE  "): 93,
        (None, "Dunmarrow"): 1003,
        (0, " Dunmarrow"): 0,
        (None, None): 0,
    }
    schema = "hauler_id bigint, submitter string"
    assert evaluate(spark, schema, cases, resolve_hauler(STANDARD_CONFIG)) == cases


def test_gross_barrels_falls_back_to_net_only_when_zero(spark):
    cases = {(0.0, 90.0): 90.0, (None, 90.0): None, (91.0, 90.0): 91.0}
    assert (
        evaluate(
            spark,
            "gross_barrels double, net_barrels double",
            cases,
            fill_gross_barrels(),
        )
        == cases
    )


def test_audit_columns_use_wall_clock_time(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    audit_row = (
        spark.range(1).withColumns(audit_columns(dst_gap_time, STANDARD_CONFIG)).first()
    )
    assert audit_row[1:] == (date(2024, 3, 10), "02:30:00.123", 16)


def test_record_ids_sort_by_last_uuid_group_first(spark):
    expected_order = [
        "ff000000-0000-0000-0000-000000000000",
        "00000001-0000-0000-0000-000000000000",
        "00000000-ff00-0000-0000-000000000000",
        "00000000-0001-0000-0000-000000000000",
        "00000000-0000-ff00-0000-000000000000",
        "00000000-0000-0001-0000-000000000000",
        "00000000-0000-0000-00ff-000000000000",
        "00000000-0000-0000-0100-000000000000",
        "ffffffff-ffff-ffff-ffff-0000000000ff",
        "00000000-0000-0000-0000-010000000000",
    ]
    sort_keys = evaluate(spark, "id string", expected_order, record_sort_key("id"))
    assert sorted(reversed(expected_order), key=sort_keys.get) == expected_order


def test_processing_sort_key_orders_by_route_then_timestamp_nulls_first(spark):
    expected_order = [
        ("direct", None, make_record_id(9)),
        ("direct", datetime(2024, 3, 10, 2, 30), make_record_id(7)),
        ("direct", datetime(2024, 3, 10, 2, 30), make_record_id(8)),
        ("direct", datetime(2024, 3, 10, 2, 30, 0, 500000), make_record_id(6)),
        ("direct", datetime(2024, 3, 10, 2, 30, 0, 550000), make_record_id(5)),
        ("direct", datetime(2024, 3, 10, 3, 10), make_record_id(4)),
        ("mapped", None, make_record_id(3)),
    ]
    schema = "route string, ticket_ts timestamp_ntz, record_id string"
    sort_keys = evaluate(
        spark, schema, expected_order, processing_sort_key(CORRECTED_CONFIG)
    )
    assert sorted(reversed(expected_order), key=sort_keys.get) == expected_order
