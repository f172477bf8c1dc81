"""Check unit-root tests against reference regressions, and the normal distribution they use."""

from statistics import NormalDist

import numpy as np
import pytest

from milkshed.functions import normal
from milkshed.operators import correlograms, stationarity
from milkshed.queries import diagnostics, diagnostics_sql
from milkshed.queries.defaults import TEST_END
from tests import brute_force
from tests.builders import make_packed_series
from tests.comparison import assert_same_rows, records, run_duckdb_query, to_tuples

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])


def trend_p_value(s):
    if not -16.18 <= s <= 0.7:
        return float(s > 0)
    if s <= -2.89:
        return NormalDist().cdf(3.2512 + 1.6047 * s + 0.049588 * s**2)
    return NormalDist().cdf(2.5261 + 0.61654 * s - 0.37956 * s**2 - 0.060285 * s**3)


def level_p_value(s):
    if not -18.83 <= s <= 2.74:
        return float(s > 0)
    if s <= -1.61:
        return NormalDist().cdf(2.1659 + 1.4412 * s + 0.038269 * s**2)
    return NormalDist().cdf(1.7339 + 0.93202 * s - 0.12745 * s**2 - 0.010368 * s**3)


def expected_adf_results(folder, with_trend):
    for market_id, months in brute_force.market_series(folder, TEST_END).items():
        y = np.array(list(months.values()))
        forms = {(): y} if with_trend else {("level",): y, ("difference",): np.diff(y)}
        for form, x in forms.items():
            if len(y) >= 36 and (fit := brute_force.dickey_fuller(x, with_trend)):
                p_value = (trend_p_value if with_trend else level_p_value)(fit[2])
                decision = "Stationary" if p_value < 0.05 else "Non-Stationary"
                yield market_id, *form, *fit, p_value, decision


@PARAMETRIZE_DATA_DIRS
def test_adf_matches_reference_with_and_without_trend(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(
        diagnostics.adf_trend_test(spark, folder),
        list(expected_adf_results(folder, True)),
    )
    assert_same_rows(
        diagnostics.adf_level_test(spark, folder),
        list(expected_adf_results(folder, False)),
    )


@PARAMETRIZE_DATA_DIRS
def test_stationarity_report_combines_adf_and_kpss(spark, request, folder):
    folder, rows = request.getfixturevalue(folder), []
    for market_id, n, lags, statistic, p_value, decision in expected_adf_results(
        folder, True
    ):
        critical_values = (
            -3.95877 - 9.0531 / n - 28.428 / n**2 - 134.155 / n**3,
            None,
            -3.41049 - 4.3904 / n - 9.036 / n**2 - 45.374 / n**3,
            -3.12705 - 2.5856 / n - 3.925 / n**2 - 22.38 / n**3,
        )
        rows.append(
            (market_id, "adf", statistic, p_value, lags, decision, *critical_values)
        )
    for market_id, _, lags, statistic, p_value, decision in to_tuples(
        run_duckdb_query(diagnostics_sql.KPSS_TREND_TEST, folder)
    ):
        rows.append(
            (
                market_id,
                "kpss",
                statistic,
                p_value,
                lags,
                decision,
                0.216,
                0.176,
                0.146,
                0.119,
            )
        )

    def decisions_agree(market_id):
        decisions = [row[5] for row in rows if row[0] == market_id]
        return decisions[0] == decisions[1] if len(decisions) == 2 else None

    assert_same_rows(
        diagnostics.stationarity_report(spark, folder),
        [(*row, decisions_agree(row[0])) for row in rows],
    )


def test_selects_differencing_orders_by_series_type(spark):
    noise = np.random.default_rng(11).standard_normal(144)
    season = 20 * np.sin(2 * np.pi * np.arange(144) / 12)
    series = make_packed_series(
        spark,
        noise=noise,
        drift=(noise + 0.5).cumsum(),
        curve=(noise + 0.5).cumsum().cumsum(),
        season=season + noise,
    )
    orders = stationarity.with_differencing(series).selectExpr(
        "name", "d", "seasonal_d", "size(w)"
    )
    # A second monthly unit root is also a root of the yearly difference, so OCSB cannot reject it.
    expected = [
        ("noise", 0, 0, 144),
        ("drift", 1, 0, 143),
        ("curve", 2, 1, 130),
        ("season", 0, 1, 132),
    ]
    assert_same_rows(orders, expected)


def test_partial_autocorrelations_solve_yule_walker_equations(spark):
    y = np.random.default_rng(2).standard_normal(100).cumsum()
    centered = y - y.mean()
    acf = np.array(
        [
            centered[lag:] @ centered[: len(centered) - lag] / (centered @ centered)
            for lag in range(37)
        ]
    )
    toeplitz = acf[np.abs(np.subtract.outer(range(36), range(36)))]
    expected = [
        (lag, float(np.linalg.solve(toeplitz[:lag, :lag], acf[1 : lag + 1])[-1]))
        for lag in range(1, 37)
    ]
    actual = correlograms.partial_autocorrelations(
        make_packed_series(spark, walk=y), ["name"]
    )
    assert_same_rows(
        actual.filter("form = 'level' AND lag > 0").select("lag", "pacf"), expected
    )


def test_normal_quantile_and_cdf_match_stdlib(spark):
    points = spark.range(1, 2000).selectExpr("id / 2000 AS p", "(id - 1000) / 20 AS z")
    for row in records(
        points.selectExpr(
            "*", f"{normal.quantile('p')} AS q", f"{normal.cdf('z')} AS c"
        )
    ):
        assert row["q"] == pytest.approx(NormalDist().inv_cdf(row["p"]), abs=1e-14)
        assert row["c"] == pytest.approx(NormalDist().cdf(row["z"]), abs=1e-14)
