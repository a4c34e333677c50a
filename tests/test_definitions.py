"""Check that each query with a reference SQL definition returns the same rows as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulbook.catalog import get_named_queries
from haulbook.definitions import list_sql_names
from haulbook.distributed.ordered import MAX_GROUP_ROWS_KEY
from tests.comparing import assert_matches_reference_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_names()]

# Queries that switch execution strategy when a group is too large for one task.
SIZE_CHECKED_QUERIES = [
    "sequence_records",
    "gauge_volumes",
    "restate_daily_stock",
    "load_tickets_daily",
    "load_tickets_seals",
    "seal_custody_breaks",
    "meter_continuity",
    "overlapping_hauls",
    "quality_outliers",
    "strapping_audit",
    "stream_tank_levels",
    "stream_seal_handovers",
]

UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def check_queries_concurrently(spark, names, data_dir):
    """Return one future per query check. Uses threads because small queries mostly wait."""

    def check_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_reference_sql(result_df, name, data_dir)
        return result_df

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in names}


def get_selected_queries(request, test_func):
    """Return the query names selected for the given test in this pytest session."""
    items = [
        item
        for item in request.session.items
        if item.originalname == test_func.__name__
    ]
    return dict.fromkeys(item.callspec.params["name"] for item in items)


@pytest.fixture(scope="module", params=["sample", "tangled", "empty"])
def outcomes(spark, request):
    names = get_selected_queries(request, test_query_matches_its_definition)
    return check_queries_concurrently(
        spark, names, request.getfixturevalue(request.param)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_definition(outcomes, capsys, name):
    outcomes[name].result().explain()
    assert not UNSCALABLE_PLAN_PATTERN.search(capsys.readouterr().out)


@pytest.fixture(scope="module")
def outcomes_as_if_huge(spark, request, tangled):
    """Check queries with auto-broadcast disabled and nearly every group treated as skewed."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_KEY, 2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    names = get_selected_queries(request, test_splitting_hot_groups_changes_no_result)
    return check_queries_concurrently(session, names, tangled)


@pytest.mark.parametrize("name", SIZE_CHECKED_QUERIES)
def test_splitting_hot_groups_changes_no_result(outcomes_as_if_huge, name):
    outcomes_as_if_huge[name].result()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL)))
def test_query_without_reference_sql_accepts_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
