"""Seasonal ARIMA model selection, residual computation and forecasting with prediction intervals.

A model is a row with the columns of the ``arima_models`` table, whether it was specified manually
or found by the search. With B the monthly backshift operator and w the differenced series minus mu:

    (1 - sum ar B^i)(1 - sum seasonal_ar B^12i) w = (1 + sum ma B^i)(1 + sum seasonal_ma B^12i) e
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.estimators.arima import SERIES_PER_BLOCK, search_and_replay
from milkshed.estimators.lag_filters import POLYNOMIALS, replay_models
from milkshed.functions import arrays
from milkshed.functions.normal import Z_95
from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.operators.packed import (
    IS_CONSTANT,
    HAS_GAP,
    HAS_NULL,
    LAST_PERIOD,
    estimate,
    explode_horizons,
    join_models,
    shorter_than,
    filter_valid_series,
)
from milkshed.operators.stationarity import with_differencing

FIT_RULES = HAS_GAP | HAS_NULL | shorter_than(36) | IS_CONSTANT
# ``std_errors`` is ordered ar, ma, seasonal_ar, seasonal_ma, then mu if it was fitted.
SEARCH_RESULT_SCHEMA = (
    "ar array<double>, ma array<double>, seasonal_ar array<double>, seasonal_ma array<double>, "
    "mu double, has_constant boolean, std_errors array<double>, aic double, models_tried int, "
    "converged boolean"
)
REPLAY_RESULT_SCHEMA = (
    "e array<double>, sigma2 double, forecasts array<double>, psi array<double>"
)
REFIT_COLUMNS = ("d", "seasonal_d", "has_constant", *POLYNOMIALS)
ORDER_EXPRS = {
    "p": "size(ar)",
    "d": "d",
    "q": "size(ma)",
    "seasonal_p": "size(seasonal_ar)",
    "seasonal_d": "seasonal_d",
    "seasonal_q": "size(seasonal_ma)",
}


def search(packed: DataFrame, horizon: int | str = 0) -> DataFrame:
    """Select each series' best model by stepwise AIC search, with its residuals and forecasts."""
    stationary = with_differencing(filter_valid_series(packed, FIT_RULES))
    inputs = {name: name for name in ("y", "w", "d", "seasonal_d")}
    return estimate(
        with_columns(stationary, n="size(y)", last_period=LAST_PERIOD),
        search_and_replay,
        inputs=inputs
        | {"allows_constant": "d + seasonal_d < 2", "horizon": str(horizon)},
        results=f"{SEARCH_RESULT_SCHEMA}, {REPLAY_RESULT_SCHEMA}",
        consumed=["periods", "y", "w"],
        rows_at_once=SERIES_PER_BLOCK,
    )


def refit(packed: DataFrame, horizon: int | str = 0) -> DataFrame:
    """Refit the model joined to each series with the same orders, recomputing residuals and forecasts.

    If fitting fails for a series, its row is retained with null model columns.
    """
    seasonal_diff = f"IF(seasonal_d = 1, {arrays.differences('y', 12)}, y)"
    inputs = {
        **{name: name for name in ("y", *REFIT_COLUMNS)},
        "w": f"aggregate(array_repeat(0, d), {seasonal_diff}, (w, once) -> {arrays.differences('w')})",
        "horizon": str(horizon),
    }
    return estimate(
        with_columns(packed, last_period=LAST_PERIOD),
        search_and_replay,
        inputs,
        results=f"{SEARCH_RESULT_SCHEMA}, {REPLAY_RESULT_SCHEMA}",
        consumed=["periods", "y", "has_constant", *POLYNOMIALS],
        rows_at_once=SERIES_PER_BLOCK,
    )


def select_orders(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    order_cols = to_aliased_columns(**ORDER_EXPRS)
    return models.select(
        *keys, "n", *order_cols, "has_constant", "sigma2", "aic", "models_tried"
    )


def join_saved_models(
    packed: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each saved model to its series, skipping series that cannot be modelled."""
    return join_models(filter_valid_series(packed, FIT_RULES), models, keys)


def replay(models: DataFrame, horizon: int | str = 0) -> DataFrame:
    """Apply each model to its series, replacing the series with residuals and ``horizon`` forecasts.

    ``e`` has one residual per month of the differenced series, up to ``last_period``, and
    ``sigma2`` is their mean square. ``psi`` is the impulse response to a unit residual.
    """
    inputs = {name: name for name in ("y", "d", "seasonal_d", "mu", *POLYNOMIALS)}
    return estimate(
        with_columns(models, last_period=LAST_PERIOD),
        replay_models,
        inputs=inputs | {"horizon": str(horizon)},
        results=REPLAY_RESULT_SCHEMA,
        consumed=["periods", "y"],
    )


def forecast_rows(
    models: DataFrame, passthrough_cols: Sequence[str], **extra_arrays: str
) -> DataFrame:
    """Explode forecasts and ``extra_arrays`` to one row per month, with a 95% prediction interval."""
    margin = (
        f"{Z_95} * sqrt(sigma2 * {arrays.sum_of_squares('slice(psi, 1, step + 1)')})"
    )
    margins = f"transform(psi, (weight, step) -> {margin})"
    exploded = explode_horizons(
        models,
        passthrough_cols,
        "last_period",
        **extra_arrays,
        forecast="forecasts",
        margin=margins,
    )
    return with_columns(
        exploded, lower="forecast - margin", upper="forecast + margin"
    ).drop("margin")


def compare_with_test_actuals(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the actual, forecast and prediction interval for each test month."""
    forecasts = forecast_rows(models, keys, actual="test_y")
    return forecasts.select(
        *keys, "period", "horizon", "actual", "forecast", "lower", "upper"
    )
