"""Scratch warehouses for running jobs without modifying the data directory."""

from pyspark.sql import SparkSession

from milkshed.plans.setup import initialise
from milkshed.sources.scratch import new_scratch_folder
from milkshed.sources.tables import read_table
from milkshed.sources.warehouse import Warehouse


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(new_scratch_folder(spark, "warehouse"))


def warehouse_with(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Initialise a scratch warehouse with copies of ``monthly_intake`` or ``stored_forecasts``."""
    warehouse = create_scratch_warehouse(spark)
    initialise(
        warehouse, **{table: read_table(spark, data_dir, table) for table in tables}
    )
    return warehouse
