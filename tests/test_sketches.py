"""Check that approximate counts and quantiles are within tolerance of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from milkshed.queries import reports, reports_sql, series, weekly
from tests.comparison import run_duckdb_query, to_tuples

pytestmark = pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])


def assert_near_rank(estimate, values, quantile, relative_error):
    ordered = sorted(value for value in values if value is not None)
    if not ordered:
        assert estimate is None
        return
    ranks = range(
        bisect_left(ordered, estimate) + 1, bisect_right(ordered, estimate) + 1
    )
    assert any(
        abs(rank - quantile * len(ordered)) <= relative_error * len(ordered) + 1
        for rank in ranks
    )


def test_approx_intake_profile_is_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    statement = """
        SELECT period, count(DISTINCT area_code), list(volume), list(price)
        FROM monthly_intake GROUP BY period"""
    exact = {
        period: rest for period, *rest in to_tuples(run_duckdb_query(statement, folder))
    }
    rows = to_tuples(series.intake_profile_approx(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(exact)
    for period, row_count, approx_areas, *estimates in rows:
        exact_areas, volumes, prices = exact[period]
        assert (
            row_count == len(volumes)
            and abs(approx_areas - exact_areas) <= 0.05 * exact_areas
        )
        for estimate, values, quantile in zip(
            estimates, (volumes, volumes, prices, prices), (0.5, 0.95) * 2
        ):
            assert_near_rank(estimate, values, quantile, 0.01)


def test_approx_error_quantiles_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    statement = f"""{reports_sql.FORECAST_ACTUALS_CTE}
        SELECT horizon, list(abs(rel_error)) FROM paired WHERE rel_error IS NOT NULL GROUP BY 1"""
    exact = dict(to_tuples(run_duckdb_query(statement, folder)))
    rows = to_tuples(reports.error_quantiles_approx(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        (horizon, len(errors)) for horizon, errors in exact.items()
    )
    for horizon, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_near_rank(estimate, exact[horizon], quantile, 0.005)


def test_approx_active_producer_counts_are_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    statement = """
        SELECT date_trunc('month', delivery_date)::DATE AS period, company,
            count(DISTINCT producer_id)
        FROM deliveries WHERE producer_id IS NOT NULL AND delivery_date IS NOT NULL
        GROUP BY GROUPING SETS ((period, company), (period))"""
    exact = {row[:2]: row[2] for row in to_tuples(run_duckdb_query(statement, folder))}
    rows = to_tuples(weekly.active_producers_approx(spark, folder))
    assert len(rows) == len(exact)
    assert all(
        abs(row[2] - exact[row[:2]]) <= max(0.05 * exact[row[:2]], 1) for row in rows
    )
