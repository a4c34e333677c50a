"""Tests for sampling and sketch-based approximations against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from haulbook import read_tables
from haulbook.reports import inbox, queries
from tests.building import HAUL_TIME, make_ledger_row, read_rows, ticket, write_folder


@pytest.fixture(params=["larger_sample", "tangled"])
def folder(request):
    return request.getfixturevalue(request.param)


def normalize_text(text):
    return text and text.rstrip(" ").lower()


def truncate_to_month(day):
    return day and date(day.year, day.month, 1)


def read_active_dated_rows(folder):
    rows = read_rows(folder, "run_tickets")
    return [
        row
        for row in rows
        if row["delete_flag"] not in (1, None) and row["record_date"]
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    volumes_by_group = defaultdict(list)
    for row in read_active_dated_rows(folder):
        if (row["net_barrels"] or 0) > 0:
            volumes_by_group[
                row["hauler_id"], truncate_to_month(row["record_date"])
            ].append(row["net_barrels"])
    actual = queries.approx_load_quantiles(spark, folder).collect()
    assert {row[:2]: row.tickets for row in actual} == {
        key: len(v) for key, v in volumes_by_group.items()
    }
    for row in actual:
        sorted_volumes = sorted(volumes_by_group[row[:2]])
        size = row.tickets
        for quantile, value in zip((0.05, 0.5, 0.95), (row.p05, row.p50, row.p95)):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            assert (
                value
                in sorted_volumes[min_rank - 1 : math.ceil((quantile + 0.01) * size)]
            )


def assert_close_distinct_counts(spark, folder):
    tickets_by_month = defaultdict(list)
    for row in read_active_dated_rows(folder):
        if row["tank_id"] is not None and normalize_text(row["ticket_number"]):
            for month in (None, truncate_to_month(row["record_date"])):
                tickets_by_month[month].append(
                    (row["tank_id"], normalize_text(row["ticket_number"]))
                )
    actual = queries.approx_distinct_tickets(spark, folder).collect()
    assert {row.month: row.row_count for row in actual} == {
        m: len(v) for m, v in tickets_by_month.items()
    }
    for row in actual:
        tickets = set(tickets_by_month[row.month])
        assert row.distinct_tickets == pytest.approx(len(tickets), rel=0.05, abs=2)
        assert row.distinct_tanks == pytest.approx(len(dict(tickets)), rel=0.05, abs=2)


def test_distinct_counts(spark, folder):
    assert_close_distinct_counts(spark, folder)


def test_distinct_counts_above_sketch_exact_capacity(spark, tmp_path):
    ledger = [
        make_ledger_row(
            n % 30_000, ticket_number=str(n % 7), record_date=date(2024, 1 + n % 11, 5)
        )
        for n in range(100_000)
    ]
    assert_close_distinct_counts(spark, write_folder(tmp_path, run_tickets=ledger))


def test_stratified_sample_uses_proportional_allocation(spark, folder):
    stratum_by_id = {
        row["record_id"]: (
            normalize_text(row["submitter"]),
            truncate_to_month(row["ticket_ts"]),
        )
        for row in read_rows(folder, "inbox")
        if row["record_status"] == 1
    }
    stratum_sizes = Counter(stratum_by_id.values())
    sample_sizes = {
        stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()
    }
    sampled_rows = queries.audit_sample(spark, folder).collect()
    assert (
        Counter(
            stratum_by_id[record_id]
            for record_id in {row.record_id for row in sampled_rows}
        )
        == sample_sizes
    )
    assert len(sampled_rows) == sum(sample_sizes.values())
    for row in sampled_rows:
        stratum = stratum_by_id[row.record_id]
        assert row[1:] == (*stratum, stratum_sizes[stratum], sample_sizes[stratum])


def test_sample_is_uniform_over_time_and_deterministic(spark, tmp_path):
    tickets = [
        ticket(n, record_status=1, ticket_ts=HAUL_TIME + timedelta(minutes=n))
        for n in range(20_000)
    ]
    processed_df = read_tables(spark, write_folder(tmp_path, inbox=tickets))["inbox"]

    def get_sampled_ids(df, **options):
        return {row.record_id for row in inbox.audit_sample(df, **options).collect()}

    sampled_ids = get_sampled_ids(processed_df)
    first_half_ids = {row["record_id"] for row in tickets[:10_000]}
    assert len(sampled_ids) == 400 and 160 <= len(sampled_ids & first_half_ids) <= 240
    assert get_sampled_ids(processed_df.repartition(5)) == sampled_ids
    assert get_sampled_ids(processed_df, seed=1) != sampled_ids
