"""Monthly market and area series, train/test splits, and data quality checks on stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import profiling, series, splits
from milkshed.operators.series import AREA_KEY, MARKET_KEY
from milkshed.queries.defaults import TEST_END, TRAIN_END
from milkshed.queries.sandbox import create_scratch_warehouse
from milkshed.sources.tables import read_fact, read_forecasts, stream_table
from milkshed.streaming import intake


def monthly_series(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Return volume, daily volume and volume-weighted price per market, propagating nulls."""
    return series.build_priced_series(read_fact(spark, data_dir, last), MARKET_KEY)


def monthly_series_skip_missing(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Return volume per market, ignoring nulls; the price is null if any input is null."""
    return series.build_lenient_priced_series(
        read_fact(spark, data_dir, last), MARKET_KEY
    )


def stream_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's monthly series, with row counts, by streaming the fact table."""
    warehouse = create_scratch_warehouse(spark)
    fact = stream_table(spark, data_dir, "monthly_intake")
    intake.follow_series(warehouse, fact).awaitTermination()
    return intake.series_table(warehouse).read()


def series_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly series at the overall, market and region levels."""
    return series.rollup_by_level(read_fact(spark, data_dir))


def series_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each market's volume and daily volume into name/value rows."""
    return series.unpivot_measures(
        series.aggregate_monthly_volume(read_fact(spark, data_dir), MARKET_KEY),
        MARKET_KEY,
    )


def latest_months(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest ``count`` months for each area."""
    area_series = series.aggregate_monthly_volume(
        read_fact(spark, data_dir), AREA_KEY, first=None, skip_missing=True
    )
    return series.latest_months(area_series, AREA_KEY, count)


def first_differences(
    spark: SparkSession, data_dir: str, last: date = TEST_END
) -> DataFrame:
    """Return the month-over-month change in volume for each area."""
    area_series = series.aggregate_monthly_volume(
        read_fact(spark, data_dir, last), AREA_KEY, skip_missing=True
    )
    return series.first_differences(area_series, AREA_KEY)


def fraction_split(
    spark: SparkSession,
    data_dir: str,
    last: date = TEST_END,
    test_fraction: float = 0.25,
) -> DataFrame:
    """Split each area's series chronologically, holding out the last ``test_fraction``."""
    area_series = series.aggregate_monthly_volume(
        read_fact(spark, data_dir, last), AREA_KEY, skip_missing=True
    )
    return splits.fraction_split(area_series, AREA_KEY, test_fraction)


def holdout_split_plan(
    spark: SparkSession, data_dir: str, train_end: date = TRAIN_END
) -> DataFrame:
    """Label each market's months as training or testing, by six-month holdout and by date."""
    split_columns = {
        "holdout_split": splits.holdout_split(MARKET_KEY),
        "date_split": splits.date_split(train_end),
    }
    return series.aggregate_monthly_volume(
        read_fact(spark, data_dir), MARKET_KEY
    ).withColumns(split_columns)


def series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each area's series is valid for modelling, with the reason if it is not."""
    return profiling.series_status(read_fact(spark, data_dir), AREA_KEY)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, areas and nulls per market and month, including months with no data."""
    return profiling.period_coverage(read_fact(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and non-null count of each fact and forecast table column."""
    readers = {"monthly_intake": read_fact, "stored_forecasts": read_forecasts}
    fact_profile, forecast_profile = (
        profiling.profile_columns(reader(spark, data_dir)).selectExpr(
            f"'{table_name}' AS table_name", "*"
        )
        for table_name, reader in readers.items()
    )
    return fact_profile.unionByName(forecast_profile)


def intake_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each month cheaply using sketches: reporting areas, typical volumes and prices."""
    return profiling.profile_months_approx(read_fact(spark, data_dir))
