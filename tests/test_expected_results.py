"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparing import assert_same_rows, compute_expected_result
from tillcast.queries.catalog import get_all_queries, find_query
from tillcast.queries.expected import load_expected_sql


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return a future per selected query, run concurrently as small queries leave most cores idle."""

    def run_query(name):
        return find_query(name)(spark, data_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", load_expected_sql())
def test_query_matches_reference_sql(results, data_dir, name):
    expected = compute_expected_result(name, data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "dataset_verdicts",
        "calendar_guard",
        "orphan_rows",
        "feature_drift",
        "feature_audit",
    ],
)
def test_results_match_with_auto_broadcast_aqe_and_ansi_disabled(
    spark, awkward_dir, settings, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.ansi.enabled", "false")
    settings("spark.sql.shuffle.partitions", "3")
    actual = find_query(name)(spark, awkward_dir).toArrow()
    assert_same_rows(actual, compute_expected_result(name, awkward_dir))


def test_every_reference_sql_statement_has_registered_query():
    assert set(load_expected_sql()) <= set(get_all_queries())
