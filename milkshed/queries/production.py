"""Feature engineering, training and forecasting queries for the production model."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milkshed.operators import accuracy, boosted_trend, features, outlook
from milkshed.operators.boosted_trend import MODELLABLE
from milkshed.operators.packed import pack, unpack, filter_valid_series
from milkshed.operators.series import (
    MARKET_KEY,
    between,
    aggregate_monthly_volume,
    aggregate_national_months,
)
from milkshed.operators.splits import holdout_split
from milkshed.plans import develop, national, publish
from milkshed.queries.defaults import (
    BACKFILL_CUTOFFS,
    DAILY_CHART_START,
    ERROR_CHART_START,
    FORECAST_CUTOFF,
    NATIONAL_CUTOFFS,
    TEST_END,
)
from milkshed.queries.sandbox import create_scratch_warehouse, warehouse_with
from milkshed.skew import repartition_for_compute
from milkshed.sources.scratch import materialize
from milkshed.sources.tables import read_fact


def fourier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve Fourier features for each market's training, test and 13 future months."""
    return features.build_date_features(
        _load_market_series(spark, data_dir), MARKET_KEY
    )


def correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with both targets and flag absolute correlations of 0.3 or more."""
    return features.compute_feature_correlations(
        _load_market_series(spark, data_dir), MARKET_KEY
    )


def boosted_trend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted trend, seasonal and tree correction components for each market."""
    return boosted_trend.fit_components(
        filter_valid_series(_load_market_series(spark, data_dir), MODELLABLE),
        MARKET_KEY,
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six accuracy metrics for both targets on each market's six-month holdout."""
    keys = [*MARKET_KEY, "target"]
    series = features.expand_targets(
        filter_valid_series(_load_market_series(spark, data_dir), MODELLABLE)
    )
    return accuracy.compute_accuracy_metrics(boosted_trend.holdout(series, keys), keys)


def holdout_chart(
    spark: SparkSession, data_dir: str, first: date = ERROR_CHART_START
) -> DataFrame:
    """Return recent actuals per market with the monthly model's holdout predictions and errors."""
    market_series = materialize(
        filter_valid_series(_load_market_series(spark, data_dir), MODELLABLE)
    )
    holdout = boosted_trend.holdout(
        repartition_for_compute(market_series, MARKET_KEY), MARKET_KEY
    )
    return outlook.build_holdout_chart(
        between(unpack(market_series, MARKET_KEY), first), holdout, MARKET_KEY
    )


def daily_holdout_chart(
    spark: SparkSession,
    data_dir: str,
    first: date = DAILY_CHART_START,
    errors_from: date = ERROR_CHART_START,
    cutoff: date = TEST_END,
) -> DataFrame:
    """Return each market's recent litres per day with the daily model's holdout and errors."""
    market_series = pack(
        aggregate_monthly_volume(read_fact(spark, data_dir, cutoff), MARKET_KEY),
        MARKET_KEY,
    )
    daily_series = materialize(
        features.expand_targets(
            filter_valid_series(market_series, MODELLABLE), [features.DAILY]
        )
    )
    holdout = boosted_trend.holdout(
        repartition_for_compute(daily_series, MARKET_KEY), MARKET_KEY
    )
    chart = outlook.build_holdout_chart(
        between(unpack(daily_series, MARKET_KEY), first), holdout, MARKET_KEY
    )
    return chart.select(
        *MARKET_KEY,
        "period",
        holdout_split(MARKET_KEY).alias("split"),
        *("actual", "prediction", "lower", "upper", "rel_error", "error_label"),
        (col("period") >= errors_from).alias("in_error_chart"),
    )


def develop_monthly_model(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Train and save the monthly volume model and return its holdout predictions."""
    return develop.develop_model(
        create_scratch_warehouse(spark),
        read_fact(spark, data_dir, cutoff),
        features.MONTHLY,
        cutoff,
    )


def develop_daily_model(
    spark: SparkSession, data_dir: str, cutoff: date | None = TEST_END
) -> DataFrame:
    """Train and save the daily volume model and return its holdout predictions."""
    return develop.develop_model(
        create_scratch_warehouse(spark),
        read_fact(spark, data_dir, cutoff),
        features.DAILY,
        cutoff,
    )


def saved_model_refit(
    spark: SparkSession, data_dir: str, saved_until: date = TEST_END
) -> DataFrame:
    """Compare the forecasts of previously saved models before and after retraining."""
    return develop.compare_saved_with_refit(
        create_scratch_warehouse(spark), read_fact(spark, data_dir), saved_until
    )


def publish_vintage(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    vintage: str | None = None,
) -> DataFrame:
    """Append a 13-month forecast of both targets as a named vintage, and return it."""
    warehouse = warehouse_with(spark, data_dir, "stored_forecasts")
    return publish.publish_vintage(
        warehouse, read_fact(spark, data_dir, cutoff), cutoff, vintage
    )


def backfill_vintages(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = BACKFILL_CUTOFFS
) -> DataFrame:
    """Backtest one vintage per past cutoff against actuals, training only on data up to it."""
    return publish.backfill_vintages(
        warehouse_with(spark, data_dir), read_fact(spark, data_dir), cutoffs
    )


def forecast_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a 13-month forecast as date-stamped text and return its union with the actuals."""
    return publish.forecast_and_export(
        warehouse_with(spark, data_dir), read_fact(spark, data_dir)
    )


def area_forecasts(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return a 13-month forecast for each area, along with the sum of the areas per market."""
    return publish.forecast_areas(
        create_scratch_warehouse(spark), read_fact(spark, data_dir, cutoff)
    )


def national_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    skip_missing: bool = True,
) -> DataFrame:
    """Forecast both targets for 13 months on the total across all markets.

    ``incomplete_months`` counts the training months in which a missing volume was skipped.
    If ``skip_missing`` is false and any month is incomplete, no forecast is produced.
    """
    months = materialize(
        aggregate_national_months(
            read_fact(spark, data_dir, cutoff), cutoff, skip_missing
        )
    )
    models = boosted_trend.fit(
        features.expand_targets(filter_valid_series(pack(months, []), MODELLABLE))
    )
    incomplete_count = lit(months.filter("missing_rows > 0").count()).alias(
        "incomplete_months"
    )
    return boosted_trend.forecast_both_targets(models, []).select("*", incomplete_count)


def publish_national_vintages(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = NATIONAL_CUTOFFS,
    vintages: Sequence[str] = (),
) -> DataFrame:
    """Train, publish and score national forecasts, and return the stored runs with actuals."""
    fact = read_fact(spark, data_dir, max(cutoffs))
    return national.publish_national_vintages(
        create_scratch_warehouse(spark), fact, cutoffs, vintages
    )


def _load_market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack(
        aggregate_monthly_volume(read_fact(spark, data_dir), MARKET_KEY), MARKET_KEY
    )
