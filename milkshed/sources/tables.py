"""Batch and streaming readers for the input tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from milkshed.sources.folders import Folder
from milkshed.sources.schemas import SCHEMAS
from milkshed.sources.warehouse import Warehouse


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(str(path))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a data folder."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_fact(
    spark: SparkSession, data_dir: str, last: date | None = None
) -> DataFrame:
    """Read the fact table up to ``last`` from a data folder or, with pruning, from a warehouse."""
    warehouse = Warehouse.at(spark, data_dir)
    if warehouse.exists():
        return warehouse.fact.read(
            last and warehouse.fact.partitions_between(None, last)
        )
    fact_df = read_table(spark, data_dir, "monthly_intake")
    return fact_df.filter(fact_df.period <= last) if last else fact_df


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts from a data folder or a warehouse."""
    warehouse = Warehouse.at(spark, data_dir)
    if warehouse.exists():
        return warehouse.forecasts.read()
    return read_table(spark, data_dir, "stored_forecasts")


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_lookup")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its age.

    By default, Spark ignores files that are more than a week older than the latest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a folder that receives new files, as a stream."""
    path = str(path)
    if Folder(spark, path).is_file():
        # The file source accepts only folders and globs, so turn a single file path into a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[table]).parquet(path)
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), table)
