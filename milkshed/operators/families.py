"""Select among the production model, Holt-Winters and ARIMA on the same test months of each series.

A *trial* is one model family's forecast for one series' test months. It includes the variant or
orders selected by that family's own search, so that the best model can be refitted on more data.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from milkshed.estimators.lag_filters import POLYNOMIALS
from milkshed.functions.sql import (
    is_finite,
    to_aliased_columns,
    over,
    with_columns,
    with_sequential_columns,
)
from milkshed.operators import arima, boosted_trend, smoothing
from milkshed.operators.features import HORIZON, future_months_sql
from milkshed.operators.model_summaries import TEST_ERROR_METRICS
from milkshed.operators.packed import LAST_PERIOD, explode_horizons

# Ties are broken in this order.
FAMILIES = ("boosted", "smoothing", "arima")
SCORE_COLUMNS = tuple(f"{family}_mape" for family in FAMILIES)
# Parameters are stored in a struct named after the family, with the same fields as that family's tables.
MODEL_SCHEMA = f"""family string, boosted_mape double, smoothing_mape double, arima_mape double,
    is_fallback boolean, last_period date, forecasts array<double>,
    boosted struct<{boosted_trend.MODEL_SCHEMA}>,
    smoothing struct<trend string, seasonal string, season_length int, alpha double, beta double,
        gamma double, phi double, start_level double, start_slope double,
        start_seasons array<double>>,
    arima struct<d int, seasonal_d int, mu double, ar array<double>, ma array<double>,
        seasonal_ar array<double>, seasonal_ma array<double>>"""
HAS_FORECAST = f"nvl(forall(forecasts, x -> {is_finite('x')}), false)"


def run_boosted_trials(split_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    models = with_columns(boosted_trend.fit(split_series), last_period="train_end")
    with_forecasts = with_sequential_columns(
        models, forecasts=boosted_trend.predictions_sql("test_periods")
    )
    return _to_trials(with_forecasts, keys, "boosted")


def run_smoothing_trials(split_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    best_models = smoothing.select_best_candidates(
        smoothing.grid_search(split_series, keys), keys
    )
    return _to_trials(best_models, keys, "smoothing", smoothing.GRID)


def run_arima_trials(split_series: DataFrame, keys: Sequence[str]) -> DataFrame:
    models = arima.search(split_series, horizon="size(test_y)")
    return _to_trials(models, keys, "arima", arima.REFIT_COLUMNS)


def union_families(*dfs: DataFrame) -> DataFrame:
    """Union the trials or models of several families, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compare_with_test_actuals(trials: DataFrame, keys: Sequence[str]) -> DataFrame:
    array_cols = {"actual": "test_y", "forecast": "forecasts"}
    return explode_horizons(trials, [*keys, "family"], "last_period", **array_cols)


def select_best_trials(trials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the trial with the lowest MAPE for each series, along with every family's MAPE."""
    score_exprs = {
        name: f"max(IF(family = '{family}', mape_frac, NULL)) {over(keys)}"
        for family, name in zip(FAMILIES, SCORE_COLUMNS)
    }
    rank_window = over(
        keys, f"mape_frac NULLS LAST, array_position(array{FAMILIES}, family)"
    )
    ranked = with_columns(trials, **score_exprs, place=f"row_number() {rank_window}")
    return ranked.filter("place = 1").drop(
        "place", "test_y", "forecasts", *TEST_ERROR_METRICS
    )


def retrain(best_trials: DataFrame, keys: Sequence[str], family: str) -> DataFrame:
    """Fit ``family`` on the full series joined to each best trial, and forecast.

    The model is flagged as a fallback if ``family`` differs from the selected family.
    """
    if family == "smoothing":
        fitted = smoothing.refit(best_trials, HORIZON)
        param_cols = (
            "trend",
            "seasonal",
            "season_length",
            *smoothing.SCALARS,
            "start_seasons",
        )
    elif family == "arima":
        fitted = arima.refit(best_trials, HORIZON)
        param_cols = ("d", "seasonal_d", "mu", *POLYNOMIALS)
    else:
        forecast_expr = boosted_trend.predictions_sql(future_months_sql("train_end"))
        fitted = with_columns(
            boosted_trend.fit(best_trials),
            forecasts=forecast_expr,
            last_period=LAST_PERIOD,
        )
        param_cols = [
            column.split()[0] for column in boosted_trend.MODEL_SCHEMA.split(", ")
        ]
    model_cols = to_aliased_columns(
        is_fallback=f"family != '{family}'",
        **{family: f"struct({', '.join(param_cols)})"},
    )
    return fitted.select(
        *keys, "family", *SCORE_COLUMNS, "last_period", "forecasts", *model_cols
    )


def forecast_rows(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    selection_cols = ["family", *SCORE_COLUMNS, "is_fallback"]
    forecasts = explode_horizons(
        models, [*keys, *selection_cols], "last_period", forecast_volume="forecasts"
    )
    return forecasts.select(*keys, "period", *selection_cols, "forecast_volume")


def _to_trials(
    models: DataFrame, keys: Sequence[str], family: str, refit_cols=()
) -> DataFrame:
    trial_cols = to_aliased_columns(family=f"'{family}'", **TEST_ERROR_METRICS)
    return models.select(
        *keys, "last_period", "test_y", "forecasts", *trial_cols, *refit_cols
    )
