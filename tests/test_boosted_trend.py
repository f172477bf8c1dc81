"""Test the production model's stages against reference implementations and synthetic signals."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from milkshed.functions.fourier import FOURIER_TERMS
from milkshed.operators import boosted_trend
from milkshed.operators.boosted_trend import Specification
from milkshed.queries import production
from tests import brute_force
from tests.builders import add_months, make_packed_series, make_seasonal_volumes
from tests.comparison import assert_same_rows, records, to_tuples

KEYS = ["name"]


def epoch_days(num_months):
    return np.array(
        [
            (add_months(date(2010, 1, 1), i) - date(1970, 1, 1)).days
            for i in range(num_months)
        ]
    )


def fit_and_check_components(spark, y, specification=Specification()):
    """Return the fitted components after checking that the stored model reproduces their sum."""
    series = make_packed_series(spark, one=y).withColumn(
        "spec", lit(specification.to_json())
    )
    table = boosted_trend.fit_components(series, KEYS).orderBy("period").toArrow()
    [[predicted]] = (
        boosted_trend.fit(series)
        .selectExpr(boosted_trend.predictions_sql("periods"))
        .collect()
    )
    assert predicted == pytest.approx(table["fitted"].to_pylist(), rel=1e-10)
    return {
        name: table[name].to_numpy()
        for name in ("trend", "seasonal", "boost", "fitted")
    }


def test_trend_and_seasonality_converge_to_posterior_mode(spark):
    t, days = np.arange(150), epoch_days(150)
    y = make_seasonal_volumes(150, seed=3) - 700 * np.maximum(t - 70, 0)
    components = fit_and_check_components(spark, y, Specification(trees=0))
    assert not components["boost"].any()

    time = (days - days[0]) / (days[-1] - days[0])
    hinge_basis = np.maximum(
        time[:, None] - time[np.linspace(0, 119, 26).round().astype(int)[1:]], 0
    )
    angles = 2 * np.pi * np.outer(days, range(1, 11)) / 365.25
    smooth_basis = np.column_stack([np.ones(150), time, np.sin(angles), np.cos(angles)])
    y_scaled, deltas = y / y.max(), np.zeros(25)
    variance = np.mean(((y - components["fitted"]) / y.max()) ** 2)
    ridge = smooth_basis.T @ smooth_basis + variance * np.diag(
        [1 / 25] * 2 + [1 / 100] * 20
    )
    residual_matrix = np.eye(150) - smooth_basis @ np.linalg.solve(
        ridge, smooth_basis.T
    )
    gram = hinge_basis.T @ residual_matrix @ hinge_basis
    moments = hinge_basis.T @ residual_matrix @ y_scaled
    for j in list(range(25)) * 8000:
        rho = moments[j] - gram[j] @ deltas + gram[j, j] * deltas[j]
        deltas[j] = math.copysign(max(abs(rho) - variance / 0.05, 0), rho) / gram[j, j]
    coordinate_descent_fit = (
        y - residual_matrix @ (y_scaled - hinge_basis @ deltas) * y.max()
    )
    assert components["fitted"] == pytest.approx(coordinate_descent_fit, rel=1e-3)


@pytest.mark.parametrize(
    "specification",
    [
        Specification(),
        Specification(
            trees=4,
            depth=2,
            learning_rate=0.5,
            leaf_penalty=3.0,
            changepoints=0,
            yearly_order=0,
        ),
    ],
)
def test_boosting_matches_exact_greedy_trees(spark, specification):
    y = make_seasonal_volumes(61, seed=8, noise=0.05)
    components = fit_and_check_components(spark, y, specification)
    time_steps = epoch_days(61) / 31
    features = np.column_stack(
        [
            getattr(np, trig_name)(2 * np.pi * k * time_steps / period)
            for trig_name, period, k in FOURIER_TERMS.values()
        ]
    )
    residuals = y - components["trend"] - components["seasonal"]
    boost = np.zeros(61)
    for _ in range(specification.trees):
        tree_predictions = brute_force.fit_predict_tree(
            features, residuals - boost, specification.depth, specification.leaf_penalty
        )
        boost += specification.learning_rate * tree_predictions
    assert components["boost"] == pytest.approx(boost, abs=1e-3)


def test_trees_learn_seasonality_with_day_feature_unit(spark):
    y = 1000 + 100 * np.sin(2 * np.pi * np.arange(133) / 12)
    trees_only = Specification(changepoints=0, yearly_order=0, feature_unit="day")
    models = boosted_trend.fit(
        make_packed_series(spark, wave=y[:120]).withColumn(
            "spec", lit(trees_only.to_json())
        )
    )
    forecasts = (
        boosted_trend.forecast(models, KEYS)
        .orderBy("period")
        .toArrow()["forecast"]
        .to_numpy()
    )
    assert forecasts == pytest.approx(y[120:], abs=20)


def test_forecast_extrapolates_latest_slope(spark):
    t = np.arange(169)
    y = 1000 + 5 * t - 7 * np.maximum(t - 80, 0) + 50 * np.sin(2 * np.pi * t / 12)
    forecasts = records(
        boosted_trend.forecast(
            boosted_trend.fit(make_packed_series(spark, kink=y[:156])), KEYS
        ).orderBy("period")
    )
    assert [row["period"] for row in forecasts] == [
        add_months(date(2023, 1, 1), i) for i in range(13)
    ]
    assert [row["forecast"] for row in forecasts] == pytest.approx(y[156:], rel=0.005)


def test_forecast_is_independent_of_other_series_in_batch(spark):
    series = {
        f"s{seed}": make_seasonal_volumes(150 + seed % 3 * 5, seed, noise=0.04)
        for seed in range(30)
    }

    def forecast_target_series(df):
        return boosted_trend.forecast(boosted_trend.fit(df), KEYS).filter("name = 's7'")

    expected = to_tuples(
        forecast_target_series(make_packed_series(spark, s7=series["s7"]))
    )
    assert_same_rows(
        forecast_target_series(make_packed_series(spark, **series).coalesce(1)),
        expected,
        tolerance=0,
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_components_fit_every_eligible_market(spark, request, folder):
    folder = request.getfixturevalue(folder)
    series = {
        key: y
        for key, y in brute_force.market_series(folder, strict=True).items()
        if len(y) >= 36
    }
    rows = records(production.boosted_trend_components(spark, folder))
    expected = [
        (key, period, value)
        for key, months in series.items()
        for period, value in months.items()
    ]
    assert_same_rows(
        [(row["market_id"], row["period"], row["actual"]) for row in rows], expected
    )
    assert (
        brute_force.median_absolute_percentage_error(
            (row["fitted"], row["actual"]) for row in rows
        )
        < 0.02
    )
    for key in series:
        actual, trend, seasonal, boost, fitted = np.array(
            [list(row.values())[2:] for row in rows if row["market_id"] == key]
        ).T
        assert np.isfinite(fitted).all() and fitted == pytest.approx(
            trend + seasonal + boost
        )
        sse_without_boost = np.sum((actual - trend - seasonal) ** 2)
        assert (
            np.sum((actual - fitted) ** 2)
            <= sse_without_boost + 1e-24 * actual @ actual
        )


@pytest.mark.parametrize(
    "setting",
    [{"feature_unit": "week"}, {"trees": -1}, {"depth": 0}, {"learning_rate": 2}],
)
def test_rejects_invalid_specification(setting):
    with pytest.raises(ValueError):
        Specification(**setting)
