"""Extreme series must not fail their batch or produce non-finite forecasts."""

import math

import numpy as np
import pytest

from milkshed.operators import arima, boosted_trend, smoothing, stationarity
from milkshed.operators.features import HOLDOUT_TRAIN_END
from milkshed.operators.packed import split_after, filter_valid_series
from tests.builders import make_packed_series
from tests.comparison import records

KEYS = ["name"]


def make_extreme_series(seed: int, months: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    t = np.arange(months)
    change_point = rng.integers(1, months - 7)
    patterns = {
        "spike": 1 + 1e9 * (t == change_point),
        "first_only": 5.0 * (t == 0),
        "last_only": 5.0 * (t == months - 7),
        "step_up": np.where(t < change_point, 1, 1e7),
        "collapse": np.where(t < change_point, 1e7, 0.25),
        "explosive": 1.2**t,
        "fading": 1e8 * 0.8**t,
        "zigzag": 100 + (-1.0) ** t,
        "parabola": t**2,
        "sparse": rng.poisson(0.2, months) + (t == 3),
        "heavy_tails": rng.standard_cauchy(months),
        "wide_range": np.exp(8 * rng.standard_normal(months)),
        "barely_moving": 1e12 + rng.integers(0, 2, months) / 4,
        "one_month_a_year": 1e6 * (t % 12 == 4),
    }
    return {f"{name}_{months}": values for name, values in patterns.items()}


SERIES = (
    make_extreme_series(1, 36)
    | make_extreme_series(2, 43)
    | make_extreme_series(3, 150)
    | make_extreme_series(4, 300)
)


@pytest.fixture(scope="module")
def series(spark):
    return make_packed_series(spark, **SERIES)


@pytest.fixture(scope="module")
def split(series):
    return filter_valid_series(split_after(series, HOLDOUT_TRAIN_END), arima.FIT_RULES)


def assert_finite(rows, *columns):
    assert [
        row for row in rows if not all(math.isfinite(row[name]) for name in columns)
    ] == []


def test_boosted_trend_predictions_are_finite_and_bounded(series):
    rows = records(boosted_trend.holdout(series, KEYS))
    assert len(rows) == 6 * len(SERIES)
    assert_finite(rows, "prediction", "lower", "upper")
    assert all(
        abs(row["prediction"]) < 20 * np.abs(SERIES[row["name"]]).max() for row in rows
    )


def test_smoothing_weights_and_scores_are_finite(split):
    rows = records(
        smoothing.select_candidate_scores(smoothing.grid_search(split, KEYS), KEYS)
    )
    assert len(rows) == 24 * split.count()
    fitted = [
        r for r in rows if r["sse"] is not None or r["trend"] == r["seasonal"] == "add"
    ]
    assert_finite(fitted, *smoothing.WEIGHTS, "sse", "rmse")


def test_arima_forecasts_are_finite(split):
    rows = records(
        arima.forecast_rows(arima.search(split, horizon=12), [*KEYS, "aic", "sigma2"])
    )
    assert len(rows) == 12 * split.count()
    assert_finite(rows, "aic", "sigma2", "forecast", "lower", "upper")


def test_stationarity_statistics_are_valid(series):
    rows = records(stationarity.build_trend_report(series, KEYS))
    assert_finite(rows, "statistic")
    assert all(0 <= row["p_value"] <= 1 for row in rows)
