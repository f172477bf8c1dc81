"""Model study: run diagnostics per market, tune two model families and compare the best models."""

from datetime import date

from pyspark.sql import DataFrame

from milkshed.operators import (
    arima,
    correlograms,
    model_summaries,
    residuals,
    smoothing,
    stationarity,
)
from milkshed.operators.decomposition import decompose
from milkshed.operators.packed import (
    HAS_GAP_WITH_TEST,
    NO_TEST_MONTH,
    pack,
    get_skipped_series,
    split_after,
    unpack,
    filter_valid_series,
)
from milkshed.operators.series import MARKET_KEY, aggregate_monthly_volume
from milkshed.plans.together import run_concurrently, write_concurrently
from milkshed.skew import compute_partition_count
from milkshed.sources.scratch import materialize, ensure_materialized
from milkshed.sources.warehouse import Warehouse

COMPARABLE = arima.FIT_RULES | HAS_GAP_WITH_TEST | NO_TEST_MONTH
SEARCHES_PER_TASK = 640


def build_study_series(fact: DataFrame, last: date | None) -> DataFrame:
    """Build the packed monthly series for each market, treating missing volumes as zero."""
    return pack(
        aggregate_monthly_volume(fact, MARKET_KEY, last, skip_missing=True), MARKET_KEY
    )


def split_comparable_series(series: DataFrame, train_end: date) -> DataFrame:
    """Apply a train/test split at ``train_end`` and keep series valid for both model families."""
    return filter_valid_series(split_after(series, train_end), COMPARABLE)


def repartition_for_search(series: DataFrame) -> DataFrame:
    """Size partitions by series count rather than bytes, since model search is compute-bound."""
    series = ensure_materialized(series)
    return series.repartition(
        compute_partition_count(series, series.count(), SEARCHES_PER_TASK), *MARKET_KEY
    )


def search_arima_with_test_forecasts(split: DataFrame) -> DataFrame:
    return arima.search(repartition_for_search(split), horizon="size(test_y)")


def summarise_best_models(
    fact: DataFrame, train_end: date, test_end: date
) -> DataFrame:
    """Return parameters, standard errors and fit statistics of the best model per market and family."""
    split = materialize(
        split_comparable_series(build_study_series(fact, test_end), train_end)
    )
    best_models = run_concurrently(
        fact.sparkSession,
        lambda: materialize(
            smoothing.select_best_candidates(
                smoothing.grid_search(split, MARKET_KEY), MARKET_KEY
            )
        ),
        lambda: materialize(search_arima_with_test_forecasts(split)),
    )
    return model_summaries.summarise_models(*best_models, MARKET_KEY)


def run_study(
    warehouse: Warehouse, fact: DataFrame, train_end: date, test_end: date
) -> DataFrame:
    """Write all study tables and return the best model per market and family, with its errors.

    The fact table is scanned once and each model is fitted once; all outputs reuse those results.
    """
    outputs = warehouse.outputs("study")
    series = materialize(build_study_series(fact, test_end))
    split = materialize(split_comparable_series(series, train_end))

    def write_diagnostics() -> None:
        months = unpack(series, MARKET_KEY)
        training = split_after(series, train_end)
        tables = {
            "skipped_markets": get_skipped_series(training, MARKET_KEY, COMPARABLE),
            "additive_decomposition": decompose(months, MARKET_KEY),
            "multiplicative_decomposition": decompose(
                months, MARKET_KEY, multiplicative=True
            ),
            "stationarity": stationarity.build_trend_report(series, MARKET_KEY),
            "autocorrelations": correlograms.autocorrelations(training, MARKET_KEY),
            "partial_autocorrelations": correlograms.partial_autocorrelations(
                training, MARKET_KEY
            ),
        }
        write_concurrently(outputs, tables)

    def search_smoothing() -> DataFrame:
        candidates = materialize(smoothing.grid_search(split, MARKET_KEY))
        best_candidates = materialize(
            smoothing.select_best_candidates(candidates, MARKET_KEY)
        )
        fitted_models = smoothing.with_replayed_fits(best_candidates, split, MARKET_KEY)
        tables = {
            "smoothing_scoreboard": smoothing.select_candidate_scores(
                candidates, MARKET_KEY
            ),
            "smoothing_forecasts": smoothing.explode_fits_and_forecasts(
                fitted_models, MARKET_KEY
            ),
        }
        write_concurrently(outputs, tables)
        return best_candidates

    def search_arima() -> DataFrame:
        models = materialize(search_arima_with_test_forecasts(split))
        tables = {
            "arima_forecasts": arima.compare_with_test_actuals(models, MARKET_KEY),
            "arima_residual_quantiles": residuals.compute_qq_points(models, MARKET_KEY),
            "arima_residual_density": residuals.estimate_density(models, MARKET_KEY),
            "arima_residual_tests": residuals.run_white_noise_tests(models, MARKET_KEY),
        }
        write_concurrently(outputs, tables)
        return models

    *best_models, _ = run_concurrently(
        warehouse.spark, search_smoothing, search_arima, write_diagnostics
    )
    summary_tables = {
        "parameters": model_summaries.summarise_models(*best_models, MARKET_KEY),
        "comparison": model_summaries.compare_families(*best_models, MARKET_KEY),
    }
    return write_concurrently(outputs, summary_tables)["comparison"]
