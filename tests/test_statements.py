"""Check that every query with a SQL equivalent matches its DuckDB reference statement."""

import pytest

from milkshed.queries.catalog import get_all_queries, get_all_statements
from tests.comparison import assert_same_rows, run_duckdb_query

QUERIES = get_all_queries()
STATEMENTS = get_all_statements()
# Queries whose plan changes when the input has hot keys.
SKEW_AWARE_QUERIES = (
    "replay_editions_with_restart",
    "upsert_revised_months",
    "sheet_total_check",
    "smoothing_saved_scores",
    "report_forecast_errors",
    "vintage_leaderboard",
    "forecast_bands",
    "forecast_revisions",
    "run_audit",
)


def assert_query_matches_sql(spark, name, folder):
    expected = run_duckdb_query(STATEMENTS[name], folder)
    assert_same_rows(QUERIES[name](spark, folder), expected)
    return len(expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_shared_tables(spark, data_dir, name):
    assert assert_query_matches_sql(spark, name, data_dir) > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_matches_sql_with_skew_handling(spark, awkward_dir, as_if_large, name):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    if name in STATEMENTS:
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
