"""Tests that a load prunes its shuffle inputs without changing results."""

from datetime import timedelta

import pytest

from haulbook import Load, LoadConfig, read_tables, run_load
from haulbook.config import DIRECT_ONLY_CONFIG, MAPPED_ONLY_CONFIG
from haulbook.distributed import bags, sieve
from haulbook.distributed.joins import skew_join
from haulbook.operators.staging import stage_batch
from haulbook.plans import in_place, jobs
from haulbook.plans.load import write_staged_batch
from tests.building import (
    BOOKING_DATE,
    RUN_TIME,
    make_ledger_row,
    link,
    mapped_ticket,
    seal,
    make_daily_row,
    tank,
    ticket,
    write_folder,
)
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_filter_preserves_join_results_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    left_df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    right_df = spark.range(0, 300, 3).selectExpr("nullif(id, 0) AS key", "-id AS value")
    bloom_filter = sieve.BloomFilter(right_df.select("key"))
    for how in ("inner", "left", "semi", "anti"):
        expected_df = skew_join(left_df, right_df, ["key"], how, nulls_match=True)
        actual_df = bloom_filter.join(left_df, right_df, ["key"], how, nulls_match=True)
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_pruning_unchanged_rows_preserves_change_set(spark):
    common_rows = [(n, n) for n in range(100)]
    before_df = spark.createDataFrame([*common_rows, (1, None), (5, 5)], "a int, b int")
    after_df = spark.createDataFrame([*common_rows, (None, 1)], "a int, b int").select(
        "b", "a"
    )
    pruned_before_df, pruned_after_df = bags.prune_unchanged_rows(before_df, after_df)
    assert (pruned_before_df.count(), pruned_after_df.count()) == (3, 2)
    changes_df = bags.change_set(pruned_before_df, pruned_after_df)
    assert_same_rows(
        collect_rows(changes_df), collect_rows(bags.change_set(before_df, after_df))
    )
    assert bags.verify_change_set(before_df, changes_df, after_df)
    assert not bags.verify_change_set(before_df, changes_df.filter("a = 5"), after_df)


def test_load_interrupted_at_ledger_writes_no_downstream_tables(spark, tmp_path):
    written_tables = []

    def stop_at_ledger(table):
        written_tables.append(table)
        if table == "run_tickets":
            raise InterruptedError

    input_dir = write_folder(tmp_path / "in", inbox=[ticket(1)], tanks=[tank()])
    with pytest.raises(InterruptedError):
        run_load(
            spark, input_dir, str(tmp_path / "out"), RUN_TIME, on_written=stop_at_ledger
        )
    assert not {"tank_daily", "seals", "inbox"} & set(written_tables)


@pytest.mark.parametrize("days, shuffled", [(7, False), (700, True)])
def test_write_shuffles_only_when_rows_span_many_weeks(
    spark, tmp_path, capsys, days, shuffled
):
    rows = [
        make_ledger_row(record_date=BOOKING_DATE - timedelta(n % days))
        for n in range(10_000)
    ]
    load = Load(read_tables(spark, write_folder(tmp_path, run_tickets=rows)), RUN_TIME)
    jobs._with_part_column(load, "run_tickets", load.tables["run_tickets"]).explain()
    assert ("Exchange" in capsys.readouterr().out) == shuffled


@pytest.fixture(scope="module")
def load(spark, tmp_path_factory):
    """Build a load with 50 rows in each of the ledger, daily and seal tables.

    The inbox holds one correction, 40 new tickets and one ticket for an unknown tank.
    """
    new_tickets = [
        ticket(n, ticket_number=f"N{n}", seal_on=f"N{n}") for n in range(2, 42)
    ]
    input_dir = write_folder(
        tmp_path_factory.mktemp("mostly-new"),
        tanks=[tank()],
        inbox=[
            ticket(1, seal_off="S1", seal_on="N1"),
            *new_tickets,
            ticket(42, tank_id=999),
        ],
        run_tickets=[make_ledger_row(ticket_number=f"T{n}") for n in range(50)],
        tank_daily=[make_daily_row(tank_id) for tank_id in range(100, 150)],
        seals=[seal(100, f"S{n}") for n in range(50)],
    )
    return Load(read_tables(spark, input_dir), RUN_TIME)


@pytest.fixture
def joined_rows(monkeypatch):
    """Provide a helper that spies on a module's `skew_join` calls.

    The helper returns a list that collects the left-side row count of each join.
    """

    def spy_on_joins(module_name):
        row_counts = []

        def join_spy(left_df, *args, **kwargs):
            row_counts.append(left_df.count())
            return skew_join(left_df, *args, **kwargs)

        monkeypatch.setattr(f"haulbook.{module_name}.skew_join", join_spy)
        return row_counts

    return spy_on_joins


def test_joins_only_ledger_rows_referenced_by_batch(load, joined_rows):
    row_counts = joined_rows("operators.ledger")
    net_counts_df = load.on().ledger().groupBy("net_barrels").count()
    assert dict(net_counts_df.collect()) == {90: 49, 100: 41}
    assert row_counts == [1]


def test_joins_only_seals_referenced_by_batch(load, joined_rows):
    row_counts = joined_rows("operators.seals")
    assert load.seals().count() == 91
    assert row_counts[-1] == 1


def test_inbox_reconciliation_joins_only_new_and_purged_tickets(
    spark, tmp_path, joined_rows
):
    row_counts = joined_rows("distributed.sieve")
    stale_df, current_df = (
        spark.range(n, n + 50).selectExpr("string(id) AS record_id") for n in (0, 2)
    )
    current_df.createOrReplaceTempView("moving_inbox")
    reconciled_df = in_place._reconcile_inbox(stale_df, "moving_inbox", str(tmp_path))
    assert_same_rows(collect_rows(reconciled_df), collect_rows(current_df))
    assert row_counts == [2, 2]


def test_joins_only_daily_rows_with_hauls(load, joined_rows):
    row_counts = joined_rows("operators.daily")
    assert load.daily().count() == 50
    assert row_counts[-1] == 1


def test_joins_full_rows_only_for_tickets_left_pending(load, joined_rows):
    row_counts = joined_rows("distributed.sieve")
    assert dict(load.inbox().groupBy("record_status").count().collect()) == {
        0: 1,
        1: 41,
    }
    assert row_counts == [1]


def test_non_conflicting_seal_numbers_bypass_join(load, joined_rows):
    row_counts = joined_rows("distributed.sieve")
    load.seals()
    assert row_counts == [0, 0, 0]


def test_tank_matching_runs_once_per_site(load, joined_rows):
    row_counts = joined_rows("operators.matching")
    assert stage_batch(load.tables, LoadConfig(case_sensitive=True)).count() == 41
    assert row_counts == [2, 2, 2, 42]


def test_staged_batch_is_written_without_rebalance(load, capsys):
    write_staged_batch(
        load.tables, DIRECT_ONLY_CONFIG, lambda batch_df: batch_df
    ).explain()
    assert "REBALANCE" not in capsys.readouterr().out


def test_crosswalk_lookup_runs_once_per_site(spark, tmp_path, joined_rows):
    inbox = [mapped_ticket(n) for n in range(20)]
    input_dir = write_folder(tmp_path, inbox=inbox, tanks=[tank()], crosswalk=[link()])
    row_counts = joined_rows("operators.matching")
    assert stage_batch(read_tables(spark, input_dir), MAPPED_ONLY_CONFIG).count() == 20
    assert row_counts == [1, 1, 20]
