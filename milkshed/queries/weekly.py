"""Weekly totals per company, from producer deliveries and company-submitted files."""

from pyspark.sql import DataFrame, SparkSession

from milkshed.operators import weekly, weekly_files, weekly_model
from milkshed.plans.weekly import export_weekly_split, load_weekly_files
from milkshed.queries.sandbox import create_scratch_warehouse
from milkshed.sources.landing import resolve_landing_path, read_weekly_files
from milkshed.sources.tables import read_table, stream_table
from milkshed.streaming.deliveries import follow_weeks, totals_table


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries by company and week: litres, dates, producer count and strike flag."""
    return weekly.rollup(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "strike_days"),
    )


def weekly_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly rollup as training and validation text files, then read them back."""
    deliveries = read_table(spark, data_dir, "deliveries")
    return export_weekly_split(
        create_scratch_warehouse(spark),
        deliveries,
        read_table(spark, data_dir, "strike_days"),
    )


def stream_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly rollup by streaming the deliveries table."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = stream_table(spark, data_dir, "deliveries")
    follow_weeks(
        warehouse, deliveries, read_table(spark, data_dir, "strike_days")
    ).awaitTermination()
    return totals_table(warehouse).read()


def active_producers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct producers per month, by company and overall."""
    return weekly.estimate_active_producers(read_table(spark, data_dir, "deliveries"))


def weekly_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly files and return every data line, typed if valid and quarantined if not."""
    return load_weekly_files(
        create_scratch_warehouse(spark), _read_landed_files(spark, data_dir)
    )


def weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each company's validation weeks from its training weeks and the strike flag."""
    return weekly_model.forecast(
        weekly_files.parse(_read_landed_files(spark, data_dir))
    )


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weekly_files(
        spark, resolve_landing_path(spark, data_dir, "weekly_files")
    )
