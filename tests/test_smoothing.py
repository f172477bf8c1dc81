"""Tests for the Holt-Winters grid search and the study comparing its best models with ARIMA."""

import math
from itertools import groupby, product
from statistics import NormalDist, median

import numpy as np
import pytest

from milkshed.estimators import holt_winters, least_squares
from milkshed.estimators.holt_winters import fit_variants
from milkshed.functions import metrics
from milkshed.operators import smoothing
from milkshed.operators.packed import split_after
from milkshed.operators.series import MARKET_KEY
from milkshed.plans import study
from milkshed.queries import model_search
from milkshed.queries.defaults import TEST_END, TRAIN_END
from milkshed.sources.tables import read_fact
from tests import awkward, brute_force
from tests.builders import make_packed_series, make_seasonal_volumes
from tests.comparison import records, to_tuples

VARIANTS = list(product(("add", "mul"), (True, False), ("add", "mul"), (4, 6, 12)))
STUDIED_MARKETS = [1, 3, 6, 7, 10, 12, 13, 14, 16, awkward.HUGE_ID]


def squared_error(model, y):
    """Compute the sum of squared errors with the standard month-by-month Holt-Winters recursion."""
    alpha, beta, gamma, phi = (model[name] for name in smoothing.WEIGHTS)
    level = model["start_level"]
    slope = model["start_slope"]
    seasons, sse = list(model["start_seasons"]), 0
    mul_trend = model["trend"] == "mul"
    mul_seasonal = model["seasonal"] == "mul"
    for value in y:
        season = seasons.pop(0)
        damped_slope = slope**phi if mul_trend else phi * slope
        expected = level * damped_slope if mul_trend else level + damped_slope
        sse += (value - (expected * season if mul_seasonal else expected + season)) ** 2
        new_level = (
            alpha * (value / season if mul_seasonal else value - season)
            + (1 - alpha) * expected
        )
        seasons.append(
            gamma * (value / expected if mul_seasonal else value - expected)
            + (1 - gamma) * season
        )
        level_change = new_level / level if mul_trend else new_level - level
        level = new_level
        slope = beta * level_change + (1 - beta) * damped_slope
    return sse


@pytest.fixture(scope="module")
def planted(spark):
    volumes = make_seasonal_volumes(156, seed=6) * np.exp(
        np.random.default_rng(1).normal(0, 0.004, 156).cumsum()
    )
    split = split_after(make_packed_series(spark, planted=volumes), TRAIN_END)
    models = records(smoothing.grid_search(split, ["name"]))
    for model in models:
        level, slope, *seasons = model["parameters"][4:]
        model.update(
            y=volumes[:144], start_level=level, start_slope=slope, start_seasons=seasons
        )
    return models


def test_detects_multiplicative_yearly_seasonality(planted):
    [best] = [model for model in planted if model["is_best"]]
    assert (best["seasonal"], best["season_length"]) == ("mul", 12)
    assert best["start_seasons"] == pytest.approx(
        1 + 0.2 * np.sin(2 * np.pi * np.arange(12) / 12 + 6), abs=0.02
    )


@pytest.fixture(scope="module")
def real_markets(spark, data_dir):
    split = study.split_comparable_series(
        study.build_study_series(read_fact(spark, data_dir), TEST_END), TRAIN_END
    )
    models = records(
        smoothing.grid_search(split, MARKET_KEY, with_fits=True).filter(
            "sse IS NOT NULL"
        )
    )
    for model in models:
        level, slope, *seasons = model["parameters"][4:]
        model.update(start_level=level, start_slope=slope, start_seasons=seasons)
    return models


def max_relative_improvement(model, level_step):
    """Return the largest relative SSE reduction from a small perturbation of one parameter."""
    assert squared_error(model, model["y"]) == pytest.approx(model["sse"])
    steps = dict.fromkeys(smoothing.WEIGHTS, 0.01)
    steps |= {"start_level": level_step, "start_slope": 0.001 * model["start_slope"]}
    perturbations = [
        (name, model[name] + sign * steps[name])
        for name, sign in product(steps, (1, -1))
    ]
    return max(
        1 - squared_error({**model, name: value}, model["y"]) / model["sse"]
        for name, value in perturbations
        if (name.startswith("start") or 0 <= value <= 1)
        and (name != "phi" or model["damped"])
    )


def test_synthetic_series_fits_are_local_minima(planted):
    assert max(max_relative_improvement(model, 500) for model in planted) < 1e-4


def test_real_market_fits_converge_to_local_minima(real_markets):
    assert all(model["converged"] for model in real_markets)
    assert (
        max(
            max_relative_improvement(model, model["start_level"] / 200)
            for model in real_markets
        )
        < 1e-3
    )


def test_damped_models_use_full_phi_range_and_fit_no_worse_than_undamped(real_markets):
    sse = {
        (model["market_id"], model["candidate_id"]): model["sse"]
        for model in real_markets
    }
    damped = [model for model in real_markets if model["damped"]]
    assert min(model["phi"] for model in damped) < 0.4
    for model in damped:
        undamped_sse = sse.get(
            (model["market_id"], model["candidate_id"] + 6), math.inf
        )
        assert model["sse"] <= undamped_sse * (1 + 1e-6)


@pytest.mark.parametrize("form", list(product(("add", "mul"), repeat=2)))
def test_analytic_jacobian_matches_finite_differences(form):
    y = make_seasonal_volumes(48, 1)[None] / 1e5
    observed = np.arange(48)[None] < 41
    x = np.array(
        [
            0.3,
            0.2,
            0.1,
            0.8,
            0.9,
            0.01,
            *np.array([0.1, -0.2, 0.05]) + (form[1] == "mul"),
        ]
    )
    trials = (x + 1e-7 * np.eye(len(x) + 1, len(x)))[:, None]
    recursion = holt_winters._SmoothingRecursion(
        y, observed, holt_winters._parameters(trials, *form), *form
    )
    jacobian = holt_winters._reparameterise_jacobian(
        recursion.derivatives(([-1], [0]), np.float64), x[None]
    )
    finite_differences = (recursion.fits[:-1, 0] - recursion.fits[-1]) / 1e-7 * observed
    assert jacobian[0] == pytest.approx(finite_differences, abs=1e-4)


def test_fit_reports_non_convergence_at_max_steps(monkeypatch):
    monkeypatch.setattr(least_squares, "MAX_STEPS", 1)
    row = {
        "y": make_seasonal_volumes(90, 1),
        "horizon": 1,
        **dict(zip(smoothing.GRID, VARIANTS[0])),
    }
    with np.errstate(all="ignore"):
        assert fit_variants([row])[0]["converged"] is False


@pytest.mark.parametrize(
    "freedom, critical", [(1, 647.79), (2, 39.0), (5, 7.1464), (30, 2.0739)]
)
def test_f_test_p_value_matches_f_table(spark, freedom, critical):
    p_value_exprs = (
        metrics.f_test_p_value(f"{x}D", str(freedom))
        for x in (critical, 1 / critical, 1)
    )
    assert tuple(spark.range(1).selectExpr(*p_value_exprs).first()) == pytest.approx(
        (0.05, 0.05, 1), 1e-3
    )


def test_batched_fits_match_individual_fits():
    variant = dict(zip(smoothing.GRID, ("mul", True, "mul", 12)))
    rows = [
        {"y": make_seasonal_volumes(40 + 25 * seed, seed), "horizon": 12, **variant}
        for seed in range(5)
    ]
    with np.errstate(all="ignore"):
        for batched_fit, row in zip(fit_variants(rows), rows):
            np.testing.assert_equal(batched_fit, fit_variants([row])[0])


def test_only_multiplicative_candidates_of_non_positive_series_fail(spark, awkward_dir):
    rows = records(
        model_search.smoothing_grid_search(spark, awkward_dir).orderBy(
            "market_id", "candidate_id"
        )
    )
    markets = {
        key: list(group) for key, group in groupby(rows, lambda row: row["market_id"])
    }
    assert list(markets) == STUDIED_MARKETS
    for market_id, candidates in markets.items():
        assert [
            tuple(row[name] for name in smoothing.GRID) for row in candidates
        ] == VARIANTS
        for row in candidates:
            if market_id in (7, 14) and "mul" in (row["trend"], row["seasonal"]):
                assert all(
                    row[name] is None
                    for name in (*smoothing.WEIGHTS, *smoothing.SCORES)
                )
            else:
                assert all(0 <= row[name] <= 1 for name in smoothing.WEIGHTS)
                assert (row["phi"] < 1) == row["damped"] and math.isfinite(
                    row["sse"] + row["rmse"]
                )
        scored = sorted(
            (row["mape_frac"], row["candidate_id"])
            for row in candidates
            if row["mape_frac"] is not None
        )
        assert [row["candidate_id"] for row in candidates if row["is_best"]] == [
            candidate_id for _, candidate_id in scored[:1]
        ]
        assert bool(scored) == (market_id != 12)


def test_selection_criterion_is_configurable(spark):
    split = split_after(
        make_packed_series(spark, one=make_seasonal_volumes(156, seed=2)), TRAIN_END
    ).drop("name")
    rows = records(smoothing.grid_search(split, [], criterion="bic").orderBy("bic"))
    assert [row["is_best"] for row in rows] == [True] + [False] * 23
    with pytest.raises(ValueError, match="unknown score"):
        smoothing.grid_search(split, [], criterion="luck")


def test_best_models_outperform_seasonal_naive_baseline(spark, data_dir):
    series = brute_force.market_series(data_dir, TEST_END)
    rows = records(model_search.smoothing_best_forecast(spark, data_dir))
    best_models = {(row["market_id"], row["candidate_id"]) for row in rows}
    assert len(best_models) == len(dict(best_models)) > 20
    for row in rows:
        assert row["actual"] == series[row["market_id"]][
            row["period"]
        ] and math.isfinite(row["prediction"])
        assert row["split"] == {2021: "training", 2022: "testing"}[row["period"].year]
    holdout_rows = [row for row in rows if row["split"] == "testing"]
    naive_pairs = (
        (
            brute_force.seasonal_naive_forecast(
                series[row["market_id"]], row["period"]
            ),
            row["actual"],
        )
        for row in holdout_rows
    )
    model_pairs = ((row["prediction"], row["actual"]) for row in holdout_rows)
    assert brute_force.median_absolute_percentage_error(
        model_pairs
    ) < brute_force.median_absolute_percentage_error(naive_pairs)


def test_median_mape_per_family_is_at_most_twice_seasonal_naive(spark, data_dir):
    series = brute_force.market_series(data_dir, TEST_END)
    rows = records(
        model_search.model_study(spark, data_dir).filter("mape_frac IS NOT NULL")
    )

    def compute_naive_mape(months):
        holdout = [
            (period, y) for period, y in months.items() if period > TRAIN_END and y
        ]
        return np.mean(
            [
                abs(brute_force.seasonal_naive_forecast(months, period) / y - 1)
                for period, y in holdout
            ]
        )

    for family in ("smoothing", "arima"):
        mape_by_market = {
            row["market_id"]: row["mape_frac"]
            for row in rows
            if row["family"] == family
        }
        assert len(mape_by_market) >= 20
        assert median(mape_by_market.values()) <= 2 * median(
            compute_naive_mape(series[key]) for key in mape_by_market
        )


def test_study_writes_complete_and_consistent_outputs(spark, awkward_dir, warehouse):
    rows = records(
        study.run_study(warehouse, read_fact(spark, awkward_dir), TRAIN_END, TEST_END)
    )
    outputs = warehouse.outputs("study")
    by_key = {(row["market_id"], row["family"]): row for row in rows}
    assert sorted(by_key) == list(product(STUDIED_MARKETS, ("arima", "smoothing")))
    assert len(rows) == len(by_key)
    assert len(outputs.folder.names()) == 14
    assert all(outputs.read(name).count() for name in outputs.folder.names())
    skip_reasons = {
        2: "constant",
        4: "gap",
        5: "short",
        8: "gap",
        9: "short",
        11: "constant",
        17: "short",
    }
    assert (
        dict(to_tuples(outputs.read("skipped_markets").select("market_id", "reason")))
        == skip_reasons
    )

    forecasts = {
        "smoothing": to_tuples(
            outputs.read("smoothing_forecasts")
            .filter("split = 'testing'")
            .select("market_id", "actual", "prediction")
        ),
        "arima": to_tuples(
            outputs.read("arima_forecasts").select("market_id", "actual", "forecast")
        ),
    }
    for (market_id, family), row in by_key.items():
        errors = [
            actual - forecast
            for key, actual, forecast in forecasts[family]
            if key == market_id
        ]
        assert row["test_months"] == len(errors)
        assert row["rmse"] == pytest.approx(math.sqrt(np.mean(np.square(errors))))
    for market_id in STUDIED_MARKETS:
        arima_row = by_key[market_id, "arima"]
        smoothing_row = by_key[market_id, "smoothing"]
        arima_is_better = (
            market_id != 12 and arima_row["mape_frac"] < smoothing_row["mape_frac"]
        )
        assert (arima_row["is_better"], smoothing_row["is_better"]) == (
            arima_is_better,
            not arima_is_better,
        )


def test_model_summary_reports_significance_of_estimates(spark, awkward_dir):
    rows = records(model_search.fitted_model_summary(spark, awkward_dir))
    assert len({(row["market_id"], row["family"], row["term"]) for row in rows}) == len(
        rows
    )
    assert {(row["market_id"], row["family"]) for row in rows} == set(
        product(STUDIED_MARKETS, ("arima", "smoothing"))
    )
    assert {row["section"] for row in rows} == {
        "parameter",
        "start_state",
        "fit",
        "holdout",
        "residual_test",
    }
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )
    z_test_rows = [row for row in rows if row["z_value"] is not None]
    for row in z_test_rows:
        assert row["p_value"] == pytest.approx(
            2 * NormalDist().cdf(-abs(row["estimate"] / row["std_error"])), abs=1e-12
        )
        assert row["lower"] <= row["estimate"] <= row["upper"]
    assert (
        median(row["z_value"] for row in z_test_rows if row["term"] == "start_level")
        > 10
    )
