"""Fit exponential smoothing and ARIMA models per market and evaluate them on a test period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import arima, smoothing
from milkshed.operators.series import MARKET_KEY, between
from milkshed.plans import families, study
from milkshed.queries.defaults import (
    FIT_CHART_START,
    FORECAST_CUTOFF,
    TEST_END,
    TRAIN_END,
)
from milkshed.queries.sandbox import create_scratch_warehouse, warehouse_with
from milkshed.sources.tables import read_fact


def smoothing_grid_search(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    test_end: date = TEST_END,
    criterion: str = "mape_frac",
) -> DataFrame:
    """Score 24 Holt-Winters candidates per market and flag the best by ``criterion``."""
    split = _load_train_test_split(spark, data_dir, train_end, test_end)
    return smoothing.select_candidate_scores(
        smoothing.grid_search(split, MARKET_KEY, criterion), MARKET_KEY
    )


def smoothing_best_forecast(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    test_end: date = TEST_END,
    first: date = FIT_CHART_START,
) -> DataFrame:
    """Compare recent fitted values and test forecasts of each market's best model with actuals."""
    split = _load_train_test_split(spark, data_dir, train_end, test_end)
    best_models = smoothing.grid_search(split, MARKET_KEY, with_fits=True).filter(
        "is_best"
    )
    return between(smoothing.explode_fits_and_forecasts(best_models, MARKET_KEY), first)


def auto_arima_search(
    spark: SparkSession, data_dir: str, train_end: date = TRAIN_END
) -> DataFrame:
    """Select seasonal ARIMA orders for each market with a stepwise AIC search."""
    series = study.build_study_series(read_fact(spark, data_dir, train_end), train_end)
    return arima.select_orders(
        arima.search(study.repartition_for_search(series)), MARKET_KEY
    )


def auto_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    test_end: date = TEST_END,
) -> DataFrame:
    """Forecast the test period with the selected ARIMA model, with 95% prediction intervals."""
    models = study.search_arima_with_test_forecasts(
        _load_train_test_split(spark, data_dir, train_end, test_end)
    )
    return arima.compare_with_test_actuals(models, MARKET_KEY)


def fitted_model_summary(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    test_end: date = TEST_END,
) -> DataFrame:
    """Summarise both best models: parameters, initial states, standard errors, significance, fit."""
    return study.summarise_best_models(
        read_fact(spark, data_dir, test_end), train_end, test_end
    )


def model_study(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    test_end: date = TEST_END,
) -> DataFrame:
    """Run the full study and return each market's best model family on the test period."""
    fact = read_fact(spark, data_dir, test_end)
    return study.run_study(create_scratch_warehouse(spark), fact, train_end, test_end)


def best_family_forecast(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    test_end: date = TEST_END,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast 13 months with the model family that scored best on each market's test period."""
    warehouse = warehouse_with(spark, data_dir)
    fact = read_fact(spark, data_dir, cutoff)
    return families.forecast_with_best_family(
        warehouse, fact, train_end, test_end, cutoff
    )


def _load_train_test_split(
    spark: SparkSession, data_dir: str, train_end: date, test_end: date
) -> DataFrame:
    series = study.build_study_series(read_fact(spark, data_dir, test_end), test_end)
    return study.split_comparable_series(series, train_end)
