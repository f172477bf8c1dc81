"""Run the saved, manually configured smoothing and ARIMA models on each market's history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import arima, residuals, smoothing
from milkshed.operators.packed import split_after
from milkshed.operators.series import MARKET_KEY
from milkshed.plans.study import build_study_series
from milkshed.queries.defaults import TRAIN_END
from milkshed.sources.tables import read_fact, read_table

MODEL = ("model_id", *MARKET_KEY)


def smoothing_saved_forecast(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END
) -> DataFrame:
    """Return a 12-month forecast for each saved Holt-Winters model."""
    series = build_study_series(read_fact(spark, data_dir), last)
    return smoothing.forecast_saved_models(
        series, read_table(spark, data_dir, "smoothing_models"), MARKET_KEY
    )


def smoothing_saved_scores(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END
) -> DataFrame:
    """Return information criteria and forecast errors per model, flagging each market's best."""
    split = split_after(build_study_series(read_fact(spark, data_dir), None), last)
    return smoothing.score_saved_models(
        split, read_table(spark, data_dir, "smoothing_models"), MARKET_KEY
    )


def arima_saved_forecast(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END, horizon: int = 12
) -> DataFrame:
    """Forecast ``horizon`` months with 95% prediction intervals for each saved ARIMA model."""
    return arima.forecast_rows(
        arima.replay(_load_arima_models(spark, data_dir, last), horizon), MODEL
    )


def arima_residual_quantiles(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END
) -> DataFrame:
    """Return normal Q-Q points for the standardised residuals of each saved ARIMA model."""
    return residuals.compute_qq_points(
        arima.replay(_load_arima_models(spark, data_dir, last)), MODEL
    )


def arima_residual_density(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END
) -> DataFrame:
    """Return a histogram and density estimate of the ARIMA residuals, with the normal density."""
    return residuals.estimate_density(
        arima.replay(_load_arima_models(spark, data_dir, last)), ["model_id"]
    )


def arima_residual_tests(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END
) -> DataFrame:
    """Return the residual correlogram and Ljung-Box, Jarque-Bera and heteroskedasticity tests."""
    return residuals.run_white_noise_tests(
        arima.replay(_load_arima_models(spark, data_dir, last)), MODEL
    )


def _load_arima_models(spark: SparkSession, data_dir: str, last: date) -> DataFrame:
    series = build_study_series(read_fact(spark, data_dir), last)
    return arima.join_saved_models(
        series, read_table(spark, data_dir, "arima_models"), MARKET_KEY
    )
