"""Score stored forecasts against ``actuals``, a monthly ``volume`` per market and period."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from milkshed.functions.dates import days_in_month, per_day
from milkshed.functions.metrics import relative_error, within_five_percent
from milkshed.functions.sql import to_aliased_columns, over, with_columns
from milkshed.operators import runs
from milkshed.operators.features import DAILY, MONTHLY
from milkshed.operators.runs import RUN_KEY
from milkshed.skew import lookup_join, with_row_number

# About 0.05% rank error on the quantiles.
QUANTILE_ACCURACY = 2000
MARKET_MONTH_KEY = ["market_id", "period"]
RELATIVE_ERROR_METRICS = {
    "n": "count(*)",
    "bias_frac": "avg(rel_error)",
    "mape_frac": "avg(abs(rel_error))",
}


def with_actuals(
    forecasts: DataFrame,
    actuals: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] = runs.without_copies,
    how: str = "inner",
) -> DataFrame:
    """Join ``preprocess(forecasts)`` to the ``actual`` volume on market and period.

    Hot keys are counted before ``preprocess`` is applied, so that its shuffle runs only once.
    """
    actual_volumes = actuals.selectExpr("market_id", "period", "volume AS actual")
    return lookup_join(
        preprocess(forecasts), actual_volumes, MARKET_MONTH_KEY, how, counted=forecasts
    )


def compute_accuracy_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute MAE, RMSE, MAPE, sMAPE, MASE and R-squared of ``prediction`` vs. ``actual`` per series.

    MASE is scaled by the first differences of the scored actuals, not those of a training period.
    """
    errors = with_columns(
        predictions.filter("actual IS NOT NULL AND prediction IS NOT NULL"),
        miss="abs(actual - prediction)",
        step=f"abs(actual - lag(actual) {over(keys, 'period')})",
    )
    both_vary = "min(actual) < max(actual) AND min(prediction) < max(prediction)"
    cov_squared = "pow(covar_pop(actual, prediction), 2)"
    var_product = "var_pop(actual) * var_pop(prediction)"
    metric_cols = to_aliased_columns(
        n="int(count(*))",
        mae="avg(miss)",
        rmse="sqrt(avg(miss * miss))",
        mape_pct="100 * avg(try_divide(miss, abs(actual)))",
        smape_pct="100 * avg(try_divide(2 * miss, abs(actual) + abs(prediction)))",
        mase="try_divide(avg(miss), avg(step))",
        rsq=f"IF({both_vary}, try_divide({cov_squared}, {var_product}), NULL)",
    )
    return errors.groupBy(*keys).agg(*metric_cols)


def score_by_run(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the standard accuracy metrics per run for both targets."""
    monthly = f"'{MONTHLY}', actual, forecast_volume"
    daily = f"'{DAILY}', {per_day('actual')}, forecast_daily"
    unpivot_expr = f"stack(2, {monthly}, {daily}) AS (target, actual, prediction)"
    predictions = with_actuals(forecasts, actuals).selectExpr(
        *RUN_KEY, "period", unpivot_expr
    )
    return compute_accuracy_metrics(predictions, [*RUN_KEY, "target"])


def score_by_horizon(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute error and bias per market and forecast horizon."""
    metric_cols = to_aliased_columns(
        **RELATIVE_ERROR_METRICS, rmse="sqrt(avg(pow(forecast_volume - actual, 2)))"
    )
    errors = _compute_relative_errors(forecasts, actuals, runs.with_horizons)
    return errors.groupBy("market_id", "horizon").agg(*metric_cols)


def compute_error_quantiles(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 absolute relative error per horizon, across markets."""
    quantiles = (
        f"approx_percentile(abs(rel_error), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    by_horizon = _compute_relative_errors(
        forecasts, actuals, runs.with_horizons
    ).groupBy("horizon")
    return by_horizon.agg(*to_aliased_columns(n="count(*)", q=quantiles)).selectExpr(
        "horizon", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def rank_vintages(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Rank vintages by the MAPE of their latest runs across all markets."""
    hit_rate = f"avg(int({within_five_percent('forecast_volume', 'actual')}))"
    metric_cols = to_aliased_columns(
        markets="count(DISTINCT market_id)",
        **RELATIVE_ERROR_METRICS,
        within_5_share=hit_rate,
    )
    vintages = (
        _compute_relative_errors(forecasts, actuals, runs.latest_runs)
        .groupBy("vintage")
        .agg(*metric_cols)
    )
    return with_row_number(vintages, [], ["mape_frac", "vintage"], "place")


def compare_targets(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compare the monthly and daily models per market: their mean gap and which has the lower MAE."""
    joined = with_actuals(forecasts, actuals)
    complete = joined.dropna(subset=["forecast_volume", "forecast_daily", "actual"])
    implied_volume = f"forecast_daily * {days_in_month()}"
    metric_cols = to_aliased_columns(
        n="count(*)",
        mean_gap=f"avg(abs(forecast_volume - {implied_volume}))",
        monthly_mae="avg(abs(forecast_volume - actual))",
        daily_mae=f"avg(abs({implied_volume} - actual))",
    )
    better_target = f"IF(daily_mae < monthly_mae, '{DAILY}', '{MONTHLY}')"
    return with_columns(
        complete.groupBy("market_id").agg(*metric_cols), better_target=better_target
    )


def flag_large_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the error of each distinct forecast and flag relative errors above five percent."""
    within_tolerance = within_five_percent("forecast_volume", "actual")
    error_cols = to_aliased_columns(
        volume_error="forecast_volume - actual",
        rel_error="try_divide(forecast_volume - actual, actual)",
        is_alert=f"coalesce(actual != 0 AND NOT {within_tolerance}, false)",
    )
    # Deduplicate after the join, so a small batch of actuals only shuffles its matching forecasts.
    actual_volumes = actuals.selectExpr(*MARKET_MONTH_KEY, "volume AS actual")
    joined = runs.without_copies(
        lookup_join(forecasts.drop("forecast_daily"), actual_volumes, MARKET_MONTH_KEY)
    )
    return joined.select(*RUN_KEY, "period", "actual", "forecast_volume", *error_cols)


def _compute_relative_errors(
    forecasts: DataFrame, actuals: DataFrame, preprocess: Callable
) -> DataFrame:
    joined = with_actuals(forecasts, actuals, preprocess)
    comparable = joined.filter("forecast_volume IS NOT NULL AND actual != 0")
    return with_columns(
        comparable, rel_error=relative_error("forecast_volume", "actual")
    )
