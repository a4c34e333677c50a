"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from haulbook import Load, read_tables, run_load
from haulbook.operators import queries
from haulbook.operators.daily import refresh_run_totals
from haulbook.operators.staging import stage_batch
from tests.building import RUN_TIME

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def load(spark, sample):
    return Load(read_tables(spark, sample), RUN_TIME)


def find_table_scans(plan, table):
    scans = [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]
    assert scans
    return scans


def test_both_routes_share_one_scan_of_pending_tickets(load, explain):
    (scan,) = find_table_scans(explain(stage_batch(load.tables)), "inbox")
    assert "EqualTo(record_status,0)" in scan


def test_daily_run_volume_prunes_ledger_scan_to_four_columns(spark, sample, explain):
    (scan,) = find_table_scans(
        explain(queries.daily_run_volume(spark, sample)), "run_tickets"
    )
    assert (
        "struct<tank_id:bigint,record_date:date,net_barrels:double,delete_flag:int>"
        in scan
    )


def test_generic_merge_scans_full_target_once(load, explain):
    merged_df = refresh_run_totals(
        load.tables["tank_daily"], load.tables["run_tickets"]
    )
    assert len(find_table_scans(explain(merged_df), "tank_daily")) == 1


@pytest.mark.parametrize(
    "table, build",
    [("run_tickets", Load.ledger), ("tank_daily", Load.daily), ("seals", Load.seals)],
)
def test_history_is_pruned_by_date_and_never_shuffled(
    load, configure, explain, table, build
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = explain(build(load))
    for scan in find_table_scans(plan, table):
        assert re.search(r"PushedFilters.*Than\w*\((record_date|date_on)", scan)
    first_branch = plan[plan.index("Union") : plan.index("Scan parquet")]
    assert not re.search("Exchange|Join", first_branch)


def test_widest_codegen_stages_stay_under_jit_size_limit(load, configure, explain):
    dfs = [stage_batch(load.tables), load.quarantine(), load.ledger(), load.daily()]
    configure("spark.sql.adaptive.enabled", False)
    for df in dfs:
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_spark_job_count_is_stable_at_10x_input_size(
    spark, sample, larger_sample, tmp_path
):
    def count_load_jobs(folder, job_group):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            run_load(spark, folder, str(tmp_path / job_group), RUN_TIME)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert (
        0
        < count_load_jobs(larger_sample, "larger")
        <= 1.2 * count_load_jobs(sample, "smaller")
    )
