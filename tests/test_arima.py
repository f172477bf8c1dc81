"""Test saved ARIMA models against the model equation and order search against holdout data."""

import math
from functools import cache
from itertools import pairwise
from statistics import NormalDist, fmean, median

import numpy as np
import pytest

from milkshed.estimators import arima as estimator
from milkshed.estimators import least_squares
from milkshed.estimators.arima import search_orders
from milkshed.operators import arima
from milkshed.operators.packed import split_after
from milkshed.queries import model_search, saved_models
from milkshed.queries.defaults import TEST_END, TRAIN_END
from milkshed.sources.scratch import materialize
from tests import brute_force
from tests.builders import (
    add_months,
    make_packed_series,
    read_rows,
    make_seasonal_volumes,
)
from tests.comparison import assert_same_rows, records

PARAMETRIZE_DATA_DIRS = pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])


def get_fittable_series(folder):
    series = brute_force.market_series(folder, TRAIN_END)
    return {
        key: months
        for key, months in series.items()
        if len(months) >= 36 and len(set(months.values())) > 1
    }


@cache
def replayed(folder):
    series = get_fittable_series(folder)
    return [
        (
            model,
            months,
            np.array(brute_force.compute_arima_path(model, list(months.values()))[0]),
        )
        for model in read_rows(folder, "arima_models")
        if (months := series.get(model["market_id"]))
    ]


def simulate(seed, months, **params):
    model = {
        "d": 0,
        "seasonal_d": 0,
        "mu": 0,
        "ar": [],
        "ma": [],
        "seasonal_ar": [],
        "seasonal_ma": [],
        **params,
    }
    shocks = np.random.default_rng(seed).standard_normal(months)
    return np.array(brute_force.compute_arima_path(model, [model["mu"]], shocks)[1])


@PARAMETRIZE_DATA_DIRS
def test_saved_model_forecasts_match_model_equation(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for model, months, e in replayed(folder):
        forecasts = brute_force.compute_arima_path(
            model, list(months.values()), [0] * 12
        )[1]
        psi = brute_force.compute_arima_path(
            {**model, "mu": 0}, [0.0] * 36, [1] + [0] * 11
        )[1]
        for horizon, forecast in enumerate(forecasts, 1):
            margin = 1.96 * math.sqrt(np.mean(e**2) * np.sum(np.square(psi[:horizon])))
            row_key = (
                model["model_id"],
                model["market_id"],
                horizon,
                add_months(max(months), horizon),
            )
            expected.append((*row_key, forecast, forecast - margin, forecast + margin))
    assert_same_rows(saved_models.arima_saved_forecast(spark, folder), expected)


@PARAMETRIZE_DATA_DIRS
def test_residual_quantiles(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for model, months, e in replayed(folder):
        ranked = sorted(zip(e.tolist(), list(months)[-len(e) :])) if e.any() else []
        for rank, (residual, period) in enumerate(ranked, 1):
            z = residual / math.sqrt(np.mean(e**2))
            quantile = NormalDist().inv_cdf(rank / (len(e) + 1))
            expected.append(
                (
                    model["model_id"],
                    model["market_id"],
                    period,
                    residual,
                    z,
                    rank,
                    quantile,
                )
            )
    assert_same_rows(saved_models.arima_residual_quantiles(spark, folder), expected)


@PARAMETRIZE_DATA_DIRS
def test_residual_density(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for model, _, e in filter(lambda entry: entry[2].any(), replayed(folder)):
        z = e / math.sqrt(np.mean(e**2))
        bandwidth = len(z) ** -0.2 * z.std(ddof=1)
        counts, _ = np.histogram(z, [-np.inf, *np.arange(-3.75, 4, 0.5), np.inf])
        for bin_index, count in enumerate(counts.tolist()):
            centre = -4 + bin_index / 2
            kernels = (NormalDist(x, bandwidth).pdf(centre) for x in z)
            kde = fmean(kernels) if bandwidth else None
            expected.append(
                (
                    model["model_id"],
                    bin_index,
                    centre,
                    count,
                    2 * count / len(z),
                    kde,
                    NormalDist().pdf(centre),
                )
            )
    assert_same_rows(saved_models.arima_residual_density(spark, folder), expected)


@PARAMETRIZE_DATA_DIRS
def test_residual_diagnostics(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = []
    for model, _, e in filter(lambda entry: np.ptp(entry[2]), replayed(folder)):
        n, d, third = len(e), e - e.mean(), round(len(e) / 3)
        skewness, kurtosis = (
            float(np.mean(d**power) / np.mean(d**2) ** (power / 2)) for power in (3, 4)
        )
        acf = [float(d[lag:] @ d[:-lag] / (d @ d)) for lag in range(1, 11)]
        variance_ratio = (
            float(np.sum(e[-third:] ** 2) / np.sum(e[:third] ** 2))
            if e[:third].any()
            else None
        )
        jarque_bera = n * (skewness**2 + (kurtosis - 3) ** 2 / 4) / 6
        distribution_stats = float(np.mean(e**2)), skewness, kurtosis, jarque_bera
        expected.append(
            (
                model["model_id"],
                model["market_id"],
                n,
                *distribution_stats,
                acf,
                n * (n + 2) * acf[0] ** 2 / (n - 1),
                variance_ratio,
            )
        )
    assert_same_rows(saved_models.arima_residual_tests(spark, folder), expected)


def test_search_recovers_simulated_model():
    w = simulate(seed=1, months=1400, mu=50, ar=[0.7], seasonal_ma=[0.5])
    with np.errstate(all="ignore"):
        [model] = search_orders([{"w": w, "allows_constant": True}])
    impulse = [1] + [0] * 23
    psi = brute_force.compute_arima_path(
        {**model, "d": 0, "seasonal_d": 0, "mu": 0}, [0.0], impulse
    )[1]
    assert psi == pytest.approx(
        [0.7**j + 0.5 * 0.7 ** (j - 12) * (j >= 12) for j in range(24)], abs=0.08
    )
    assert model["sigma2"] == pytest.approx(1, abs=0.1)
    assert model["mu"] == pytest.approx(50, abs=0.5)
    assert model["std_errors"][-1] == pytest.approx(
        1.5 / 0.3 / math.sqrt(1400), rel=0.25
    )


def test_search_is_independent_of_other_series_in_batch():
    rows = [
        {
            "w": simulate(seed, 60 + 20 * seed, ar=[0.5], ma=[0.3]),
            "allows_constant": True,
        }
        for seed in range(5)
    ]
    with np.errstate(all="ignore"):
        for batch_model, row in zip(search_orders(rows), rows):
            np.testing.assert_equal(batch_model, search_orders([row])[0])


@pytest.mark.parametrize("steps_per_run", [least_squares.MAX_STEPS, 5])
def test_search_compares_only_converged_fits(monkeypatch, steps_per_run):
    original_fit, converged_flags = estimator._fit, []

    def spy_fit(*args, **kwargs):
        aic, _, _, converged = fits = original_fit(*args, **kwargs)
        converged_flags.extend(converged[np.isfinite(aic)])
        return fits

    monkeypatch.setattr(estimator, "_fit", spy_fit)
    monkeypatch.setattr(least_squares, "MAX_STEPS", steps_per_run)
    random_walks = (
        np.random.default_rng(seed).standard_normal(48).cumsum() for seed in range(20)
    )
    series = [np.sin(np.arange(48) * np.pi / 6) + 0.1 * walk for walk in random_walks]
    with np.errstate(all="ignore"):
        search_orders([{"w": w, "allows_constant": True} for w in series])
    assert converged_flags and all(converged_flags)


def test_parameters_within_bounds_are_stationary_and_invertible():
    x = np.random.default_rng(0).uniform(-0.999, 0.999, (200, len(estimator.BOUNDS)))
    for coefficients in estimator._params_to_coefficients(x):
        for lag_coefficients, sign in zip(
            np.split(coefficients, estimator.ENDS), (-1, 1, -1, 1)
        ):
            assert np.abs(np.roots([1, *sign * lag_coefficients])).max() < 1
    interior = 0.9 * x
    assert estimator._coefficients_to_partial_autocorrs(
        estimator._params_to_coefficients(interior)[:, :-1]
    ) == pytest.approx(interior[:, :-1])


def test_hannan_rissanen_initial_values_approximate_true_parameters():
    w = simulate(seed=2, months=2880, mu=3, ar=[0.6], ma=[0.4])[None]
    regression = estimator._HannanRissanenRegression(w, np.ones(w.shape, bool))
    [initial_params] = regression.starts(
        [(0, (1, 1, 0, 0, 1))], np.zeros((1, len(estimator.BOUNDS)))
    )
    assert initial_params[initial_params != 0] == pytest.approx([0.6, 0.4, 3], abs=0.15)


def test_refit_preserves_orders_and_reduces_variance_on_extended_series(spark):
    series = make_packed_series(
        spark,
        waves=make_seasonal_volumes(163, 1),
        walk=simulate(2, 163, ma=[0.6]).cumsum(),
    )
    models_df = arima.search(split_after(series, TRAIN_END)).select(
        "name", "mu", *arima.REFIT_COLUMNS
    )
    extended_df = materialize(models_df.join(series, "name"))
    baselines = {model["name"]: model for model in records(arima.replay(extended_df))}
    for model in records(arima.refit(extended_df.drop("mu"))):
        baseline = baselines[model["name"]]
        assert all(
            np.size(model[name]) == np.size(baseline[name])
            for name in arima.REFIT_COLUMNS
        )
        assert model["sigma2"] < baseline["sigma2"]


def test_selected_model_variance_matches_residuals(spark):
    series = make_packed_series(
        spark,
        seasonal=make_seasonal_volumes(144, seed=1),
        walk=simulate(2, 90, ma=[0.6]).cumsum(),
    )
    for model in records(arima.search(series)):
        assert np.mean(np.square(model["e"])) == pytest.approx(model["sigma2"])


@PARAMETRIZE_DATA_DIRS
def test_search_returns_model_for_every_fittable_market(spark, request, folder):
    series = get_fittable_series(request.getfixturevalue(folder))
    models = records(
        model_search.auto_arima_search(spark, request.getfixturevalue(folder))
    )
    assert sorted((m["market_id"], m["n"]) for m in models) == sorted(
        (key, len(y)) for key, y in series.items()
    )
    max_orders = {
        "p": 5,
        "d": 2,
        "q": 5,
        "seasonal_p": 2,
        "seasonal_d": 1,
        "seasonal_q": 2,
    }
    for model in models:
        assert all(0 <= model[order] <= limit for order, limit in max_orders.items())
        assert (
            math.isfinite(model["aic"])
            and model["sigma2"] >= 0
            and model["models_tried"] >= 4
        )
    naive_mse = {
        key: np.mean(np.diff(list(months.values())) ** 2)
        for key, months in series.items()
    }
    assert (
        median(model["sigma2"] / naive_mse[model["market_id"]] for model in models)
        < 0.7
    )


def test_forecast_accuracy_and_interval_coverage_on_holdout_year(spark, data_dir):
    series = brute_force.market_series(data_dir, TEST_END)
    rows = records(
        model_search.auto_arima_forecast(spark, data_dir).orderBy(
            "market_id", "horizon"
        )
    )
    holdout = [
        (key, p, y)
        for key in get_fittable_series(data_dir)
        for p, y in series.get(key, {}).items()
        if p > TRAIN_END
    ]
    assert_same_rows(
        [(row["market_id"], row["period"], row["actual"]) for row in rows], holdout
    )

    naive_error = brute_force.median_absolute_percentage_error(
        (brute_force.seasonal_naive_forecast(series[key], p), y)
        for key, p, y in holdout
    )
    assert (
        brute_force.median_absolute_percentage_error(
            (row["forecast"], row["actual"]) for row in rows
        )
        < naive_error
    )
    assert (
        np.mean([row["lower"] <= row["actual"] <= row["upper"] for row in rows]) > 0.85
    )
    for row in rows:
        row["width"] = row["upper"] - row["lower"]
        assert row["upper"] - row["forecast"] == pytest.approx(row["width"] / 2)
    assert median(row["width"] / row["actual"] for row in rows if row["actual"]) < 0.25
    for previous, current in pairwise(rows):
        assert current["horizon"] == 1 or current["width"] > previous["width"] * (
            1 - 1e-12
        )
