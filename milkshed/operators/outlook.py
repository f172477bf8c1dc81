"""Select forecasts for reporting. The latest run is used, with ties broken by greatest vintage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from milkshed.functions.metrics import relative_error
from milkshed.functions.normal import Z_95
from milkshed.functions.sql import to_aliased_columns, with_columns
from milkshed.functions.text import format_percent
from milkshed.operators import runs
from milkshed.operators.accuracy import MARKET_MONTH_KEY, with_actuals
from milkshed.operators.runs import RUN_KEY

RANKED_FORECAST = "struct(run_ts, vintage, forecast_volume)"


def coalesce_actuals_and_forecasts(
    forecasts: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Return the actual volume per market and month, falling back to the latest forecast."""
    latest_forecasts = (
        forecasts.filter("forecast_volume IS NOT NULL")
        .groupBy(MARKET_MONTH_KEY)
        .agg(*to_aliased_columns(run=f"max({RANKED_FORECAST})"))
    )
    return (
        actuals.filter("volume IS NOT NULL")
        .join(latest_forecasts, MARKET_MONTH_KEY, "full")
        .select(
            *MARKET_MONTH_KEY,
            *to_aliased_columns(
                volume="coalesce(volume, run.forecast_volume)",
                source="IF(volume IS NULL, 'forecast', 'actual')",
                vintage="IF(volume IS NULL, run.vintage, NULL)",
                run_ts="IF(volume IS NULL, run.run_ts, NULL)",
            ),
        )
    )


def compare_horizons(
    forecasts: DataFrame, actuals: DataFrame, horizons: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Join actuals to the latest forecast at each horizon and add the first horizon's error."""
    horizon_aggs = {
        f"ahead_{horizon}": f"max(IF(horizon = {horizon}, {RANKED_FORECAST}, NULL)).forecast_volume"
        for horizon in horizons
    }
    horizon_forecasts = runs.with_horizons(forecasts).filter(
        f"forecast_volume IS NOT NULL AND horizon IN ({', '.join(map(str, horizons))})"
    )
    actual_volumes = actuals.select(
        *MARKET_MONTH_KEY,
        *to_aliased_columns(actual="volume", actual_millions="volume / 1e6"),
    )
    pivoted = actual_volumes.join(
        horizon_forecasts.groupBy(MARKET_MONTH_KEY).agg(
            *to_aliased_columns(**horizon_aggs)
        ),
        MARKET_MONTH_KEY,
        "left",
    )
    scored = with_columns(
        pivoted, rel_error=relative_error(f"ahead_{horizons[0]}", "actual")
    )
    return with_columns(scored, error_label=format_percent("rel_error", 2, "%"))


def build_holdout_chart(
    series: DataFrame, holdout: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all actuals, with the prediction, interval and error label for holdout months."""
    actuals = series.selectExpr(*keys, "period", "volume AS actual")
    chart = actuals.join(holdout.drop("actual", "residual"), [*keys, "period"], "left")
    return with_columns(chart, error_label=format_percent("rel_error", 2, "%"))


def compute_prediction_intervals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return each market's latest run with a 95% interval based on the RMSE of its other runs."""
    latest = forecasts.groupBy("market_id").agg(
        *to_aliased_columns(run="max(struct(run_ts, vintage))")
    )
    latest_run_keys = latest.select("market_id", "run.*")
    volumes = forecasts.drop("forecast_daily")
    error_aggs = to_aliased_columns(
        n="count(actual - forecast_volume)", sse="sum(pow(actual - forecast_volume, 2))"
    )
    calibration = (
        with_actuals(volumes, actuals)
        .groupBy(*RUN_KEY)
        .agg(*error_aggs)
        .join(latest_run_keys, list(RUN_KEY), "left_anti")
        .groupBy("market_id")
        .agg(*to_aliased_columns(n="sum(n)", rmse="sqrt(try_divide(sum(sse), sum(n)))"))
    )
    latest_forecasts = runs.without_copies(volumes).join(
        latest_run_keys, list(RUN_KEY), "left_semi"
    )
    with_rmse = latest_forecasts.join(calibration, "market_id", "left").fillna(0, ["n"])
    bounds = to_aliased_columns(
        lower=f"forecast_volume - {Z_95} * rmse",
        upper=f"forecast_volume + {Z_95} * rmse",
    )
    return with_rmse.select(
        *MARKET_MONTH_KEY, "vintage", "forecast_volume", "n", "rmse", *bounds
    )
