"""Compare stored forecasts with actuals: dashboard tables, accuracy and the current outlook."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import accuracy, outlook, reports, runs
from milkshed.operators.series import (
    MARKET_KEY,
    between,
    aggregate_monthly_volume,
    build_priced_series,
)
from milkshed.plans import reporting
from milkshed.queries.defaults import ERROR_CHART_START, REPORT_CUTOFF
from milkshed.queries.sandbox import create_scratch_warehouse
from milkshed.sources.tables import read_fact, read_forecasts, stream_table
from milkshed.streaming import intake


def report_combined_series(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Union each market's monthly actuals with all stored forecasts."""
    actuals = build_priced_series(read_fact(spark, data_dir, cutoff), MARKET_KEY)
    return reports.union_actuals_and_forecasts(
        actuals, read_forecasts(spark, data_dir), MARKET_KEY
    )


def report_forecast_errors(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Join each stored forecast row to the actual for its month and compute the errors."""
    actuals = build_priced_series(read_fact(spark, data_dir, cutoff), MARKET_KEY)
    return reports.compute_forecast_errors(
        actuals, read_forecasts(spark, data_dir), MARKET_KEY
    )


def report_vintage_spans(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Return the first and last month covered by the actuals and by each vintage."""
    return reports.get_vintage_ranges(
        report_combined_series(spark, data_dir, cutoff), MARKET_KEY
    )


def export_report_files(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Export the combined and error tables for spreadsheets, then read them back."""
    fact = read_fact(spark, data_dir)
    forecasts = read_forecasts(spark, data_dir)
    return reporting.export_report_files(
        create_scratch_warehouse(spark), fact, forecasts, cutoff
    )


def run_accuracy(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Compute MAE, RMSE, MAPE, sMAPE, MASE and R-squared per stored run for both targets."""
    return accuracy.score_by_run(*_load_forecasts_and_actuals(spark, data_dir, cutoff))


def accuracy_by_horizon(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Compute forecast error and bias per market and horizon in months."""
    return accuracy.score_by_horizon(
        *_load_forecasts_and_actuals(spark, data_dir, cutoff)
    )


def error_quantiles_approx(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Compute approximate central and tail error quantiles per horizon over all markets and runs."""
    return accuracy.compute_error_quantiles(
        *_load_forecasts_and_actuals(spark, data_dir, cutoff)
    )


def vintage_leaderboard(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Rank vintages by MAPE, with the share of months forecast within 5% of the actual."""
    return accuracy.rank_vintages(*_load_forecasts_and_actuals(spark, data_dir, cutoff))


def target_comparison(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Report whether the monthly or daily model predicted each market's volume more accurately."""
    return accuracy.compare_targets(
        *_load_forecasts_and_actuals(spark, data_dir, cutoff)
    )


def current_outlook(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Return the actual for each market and month, falling back to the latest forecast."""
    return outlook.coalesce_actuals_and_forecasts(
        *_load_forecasts_and_actuals(spark, data_dir, cutoff)
    )


def forecast_bands(
    spark: SparkSession, data_dir: str, cutoff: date = REPORT_CUTOFF
) -> DataFrame:
    """Return each market's latest run with a 95% prediction interval calibrated on earlier runs."""
    return outlook.compute_prediction_intervals(
        *_load_forecasts_and_actuals(spark, data_dir, cutoff)
    )


def forecasts_side_by_side(
    spark: SparkSession,
    data_dir: str,
    first: date = ERROR_CHART_START,
    cutoff: date = REPORT_CUTOFF,
) -> DataFrame:
    """Compare each actual with its forecasts at horizons of 1, 3, 6 and 12 months."""
    forecasts, actuals = _load_forecasts_and_actuals(spark, data_dir, cutoff)
    return outlook.compare_horizons(forecasts, between(actuals, first))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each month's forecast between consecutive runs."""
    return runs.compute_revisions(read_forecasts(spark, data_dir))


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact table to compute forecast errors and flag those above 5%."""
    warehouse = create_scratch_warehouse(spark)
    fact = stream_table(spark, data_dir, "monthly_intake")
    intake.follow_scores(
        warehouse, fact, read_forecasts(spark, data_dir)
    ).awaitTermination()
    return intake.scores_table(warehouse).read()


def _load_forecasts_and_actuals(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    actuals = aggregate_monthly_volume(read_fact(spark, data_dir, cutoff), MARKET_KEY)
    return read_forecasts(spark, data_dir), actuals
