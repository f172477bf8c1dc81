"""Decompositions, stationarity tests and correlograms of each market's monthly volume in litres."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import correlograms, stationarity
from milkshed.operators.decomposition import decompose
from milkshed.operators.series import MARKET_KEY, aggregate_monthly_volume
from milkshed.plans.study import build_study_series
from milkshed.queries.defaults import TEST_END, TRAIN_END
from milkshed.sources.tables import read_fact


def decompose_additive(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Decompose each series into additive trend, 12-month seasonal and remainder components."""
    months = aggregate_monthly_volume(
        read_fact(spark, data_dir, last), MARKET_KEY, last, skip_missing=True
    )
    return decompose(months, MARKET_KEY)


def decompose_multiplicative(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Decompose each positive series into multiplicative trend, seasonal and remainder components."""
    months = aggregate_monthly_volume(
        read_fact(spark, data_dir, last), MARKET_KEY, last, skip_missing=True
    )
    return decompose(months, MARKET_KEY, multiplicative=True)


def adf_trend_test(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Run the augmented Dickey-Fuller test for a unit root around a linear trend."""
    return stationarity.run_adf_trend_test(
        build_study_series(read_fact(spark, data_dir, last), last), MARKET_KEY
    )


def adf_level_test(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant, on levels and first differences."""
    return stationarity.run_adf_level_test(
        build_study_series(read_fact(spark, data_dir, last), last), MARKET_KEY
    )


def kpss_trend_test(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Run the KPSS test for stationarity around a linear trend."""
    return stationarity.run_kpss_trend_test(
        build_study_series(read_fact(spark, data_dir, last), last), MARKET_KEY
    )


def stationarity_report(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Report the ADF and KPSS trend tests, their critical values, and whether they agree."""
    return stationarity.build_trend_report(
        build_study_series(read_fact(spark, data_dir, last), last), MARKET_KEY
    )


def autocorrelation(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END
) -> DataFrame:
    """Compute the ACF for 36 lags with significance bands, on levels and first differences."""
    series = build_study_series(read_fact(spark, data_dir, last), last)
    return correlograms.autocorrelations(series, MARKET_KEY)


def partial_autocorrelation(
    spark: SparkSession, data_dir: str, last: date = TRAIN_END
) -> DataFrame:
    """Compute the PACF for 36 lags with significance bands, on levels and first differences."""
    series = build_study_series(read_fact(spark, data_dir, last), last)
    return correlograms.partial_autocorrelations(series, MARKET_KEY)
