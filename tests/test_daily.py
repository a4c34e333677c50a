"""Tests for strapping chart volumes and daily stock balances against hand-calculated values."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from haulbook import Corrections, Load, LoadConfig, read_tables
from haulbook.distributed.ordered import MAX_GROUP_ROWS_KEY
from haulbook.operators.charts import Charts
from haulbook.operators.daily import SET_BY_COL, refresh_run_totals, restate_daily_stock
from haulbook.sources.schemas import SCHEMAS
from tests.building import (
    HAUL_TIME,
    RUN_TIME,
    make_ledger_row,
    make_strapping_rows,
    make_gauge_fields,
    link,
    mapped_ticket,
    make_daily_row,
    tank,
    ticket,
    write_folder,
)
from tests.comparing import assert_same_rows, collect_rows

PLAIN, PROTECTED, PREBOOKED, DOUBLY_LINKED, SAME_DAY_STATE, BOTH_ROUTES = TANKS = range(
    100, 106
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build tanks with 2 bbl/inch and 300 bbl opening stock. The later haul has the lower record ID."""
    inbox = []
    for tank_id in TANKS:
        make_ticket = (
            mapped_ticket if tank_id in (DOUBLY_LINKED, SAME_DAY_STATE) else ticket
        )
        first_ts = HAUL_TIME + timedelta(days=tank_id == SAME_DAY_STATE)
        late_fields = {
            "ticket_number": "A",
            "net_barrels": "180",
            "ticket_ts": first_ts + timedelta(hours=1),
        }
        early_fields = {
            "ticket_number": "B",
            "net_barrels": "170",
            "ticket_ts": first_ts,
        }
        make_late_ticket = mapped_ticket if tank_id == BOTH_ROUTES else make_ticket
        inbox.append(
            make_late_ticket(
                len(inbox),
                tank_id,
                **late_fields,
                **make_gauge_fields("close", 5, 0, 0, 4)
            )
        )
        inbox.append(
            make_ticket(
                len(inbox),
                tank_id,
                **early_fields,
                **make_gauge_fields("close", 2, 5, 4, 8)
            )
        )
    input_dir = write_folder(
        tmp_path_factory.mktemp("daily"),
        inbox=inbox,
        tanks=[tank(n, state_id=30 if n == SAME_DAY_STATE else 42) for n in TANKS],
        crosswalk=[link(n) for n in (*TANKS, DOUBLY_LINKED)],
        run_tickets=[
            make_ledger_row(PREBOOKED, net_barrels=50.0),
            make_ledger_row(PREBOOKED, delete_flag=1),
        ],
        tank_daily=[
            make_daily_row(n, data_source_code=2 if n == PROTECTED else 15)
            for n in TANKS
        ],
        strapping=[
            point for n in TANKS for point in make_strapping_rows(n, {0: 0, 200: 400})
        ],
    )
    return read_tables(spark, input_dir)


def collect_balances(load):
    balance_cols = "ending_oil", "total_runs_oil", "production_oil"
    return {
        row.tank_id: tuple(row[name] for name in balance_cols)
        for row in load.daily().collect()
    }


STANDARD_BALANCES = {
    PLAIN: (60, 350, 110),
    PROTECTED: (None, None, None),
    PREBOOKED: (60, 400, 160),
    DOUBLY_LINKED: (60, 700, 460),
    SAME_DAY_STATE: (None, None, None),
    BOTH_ROUTES: (120, 350, 170),
}


def test_last_processed_ticket_sets_balance(tables):
    load = Load(tables, RUN_TIME)
    assert collect_balances(load) == STANDARD_BALANCES
    row = load.daily().filter(F.col("tank_id") == PLAIN).first()
    assert (row.ending_water, row.production_water, row.data_source_code) == (5, 7, 17)
    assert (row.top_feet, row.top_inch, row.top_quarter, row[SET_BY_COL]) == (
        2,
        5,
        4,
        "direct",
    )


@pytest.mark.parametrize(
    "correction, changed",
    [
        ("ignore_match_count", {DOUBLY_LINKED: (60, 350, 110)}),
        ("volume_on_record_date", {SAME_DAY_STATE: (60, 350, 110)}),
        (
            "order_by_ticket_time",
            {
                PLAIN: (120, 350, 170),
                PREBOOKED: (120, 400, 220),
                DOUBLY_LINKED: (120, 700, 520),
            },
        ),
        (
            "true_gauge_fractions",
            {
                PLAIN: (59, 350, 109),
                PREBOOKED: (59, 400, 159),
                DOUBLY_LINKED: (59, 700, 459),
            },
        ),
    ],
)
def test_each_correction_applies_independently(tables, correction, changed):
    config = LoadConfig(corrections=Corrections(**{correction: True}))
    assert (
        collect_balances(Load(tables, RUN_TIME, config)) == STANDARD_BALANCES | changed
    )


def test_load_accepts_custom_volume_calculation(tables):
    class LinearCharts:
        def tank_volume(self, readings_df, **height_cols):
            return readings_df.withColumns(
                {name: F.col(col) * 3 for name, col in height_cols.items()}
            )

    assert collect_balances(Load(tables, RUN_TIME, charts=LinearCharts()))[PLAIN] == (
        90,
        350,
        140,
    )


@pytest.mark.parametrize("group_limit", [1000, 1])
def test_chart_volumes(spark, configure, tmp_path, group_limit):
    configure(MAX_GROUP_ROWS_KEY, group_limit)
    old_date = date(2024, 1, 1)
    new_date = date(2024, 3, 1)
    null_chart_date = date(2024, 4, 1)
    strapping = [
        *make_strapping_rows(1, {0: 0, 10: 20, 15: None, 20: 10, 100: 90}, old_date),
        *make_strapping_rows(1, {10: 30, 20: 60}, new_date),
        *make_strapping_rows(1, {10: None}, null_chart_date),
    ]
    expected = {
        (1, old_date, 0.0): 0,
        (1, old_date, 2.5): 5,
        (1, old_date, 15.0): 15,
        (1, old_date, 100.0): 90,
        (1, old_date, 100.25): None,
        (1, old_date, -1.0): None,
        (1, old_date, None): None,
        (1, old_date - timedelta(1), 10.0): None,
        (1, new_date - timedelta(1), 10.0): 20,
        (1, new_date, 10.0): 30,
        (1, new_date, 50.0): None,
        (1, null_chart_date, 15.0): 45,
        (1, None, 10.0): None,
        (2, new_date, 10.0): None,
        (None, new_date, 10.0): None,
    }
    charts = Charts(
        read_tables(spark, write_folder(tmp_path, strapping=strapping))["strapping"]
    )
    readings_df = spark.createDataFrame(
        list(expected), "tank_id bigint, record_date date, at double"
    )
    actual = (
        charts.tank_volume(readings_df, volume="at")
        .select(*readings_df.columns, "volume")
        .collect()
    )
    assert len(actual) == len(expected)
    assert {row[:3]: row.volume for row in actual} == expected


def test_volume_lookup_handles_skewed_chart_sizes(spark):
    """Each tank's chart has tank_id points, and each point's volume is its height squared."""
    tanks_df = spark.sql(
        "SELECT explode(array(1, 2, 64, 4095, 4096, 100000)) AS tank_id"
    )
    points_df = tanks_df.selectExpr("tank_id", "explode(sequence(0, tank_id - 1)) AS n")
    strapping_df = points_df.selectExpr(
        "tank_id",
        "DATE '2020-01-01' AS effective_date",
        "1D * n inches",
        "1D * n * n barrels",
    )
    readings_df = points_df.filter("n % 5 = 0 OR n >= tank_id - 2").selectExpr(
        "*",
        "DATE '2024-01-01' AS record_date",
        "1D * n AS on_point",
        "n + 0.5D AS half_way",
    )
    result_df = Charts(strapping_df).tank_volume(
        readings_df, exact="on_point", halved="half_way"
    )
    is_correct = "exact <=> 1D * n * n AND halved <=> if(n < tank_id - 1, 1D * n * n + n + 0.5D, NULL)"
    assert dict(result_df.groupBy(F.expr(is_correct)).count().collect()) == {
        True: readings_df.count()
    }


def test_restate_daily_stock_is_idempotent(spark, tangled):
    tables = read_tables(spark, tangled)
    charts = Charts(tables["strapping"])
    restated_df = restate_daily_stock(tables["tank_daily"], charts)
    assert restated_df.dtypes == tables["tank_daily"].dtypes
    assert_same_rows(
        collect_rows(restate_daily_stock(restated_df, charts)),
        collect_rows(restated_df),
    )


def test_refresh_run_totals_is_idempotent(spark, tangled):
    tables = read_tables(spark, tangled)

    def refresh(daily_df):
        return refresh_run_totals(daily_df, tables["run_tickets"]).select(
            *SCHEMAS["tank_daily"]
        )

    refreshed_df = refresh(tables["tank_daily"])
    assert_same_rows(collect_rows(refresh(refreshed_df)), collect_rows(refreshed_df))


def test_volume_filter_keeps_plan_size_bounded(spark, capsys):
    def get_plan_length(num_points):
        strapping_df = spark.range(num_points).selectExpr(
            "1L tank_id",
            "DATE '2020-01-01' effective_date",
            "1D * id inches",
            "2D * id barrels",
        )
        readings_df = spark.range(2).selectExpr(
            "1L tank_id", "DATE '2024-01-01' record_date", "id + 0.5D AS at"
        )
        result_df = (
            Charts(strapping_df)
            .tank_volume(readings_df, volume="at")
            .filter("volume > 2")
        )
        result_df.explain()
        assert [row.volume for row in result_df.collect()] == [3.0]
        return len(capsys.readouterr().out)

    assert get_plan_length(63) < 3 * get_plan_length(3)
