"""Submit a job's independent writes concurrently so that they share cluster resources."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from milkshed.sources.outputs import Outputs


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps in a thread pool and return their results in order.

    All steps finish before the first exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def write_concurrently(
    outputs: Outputs, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each DataFrame under its name and return DataFrames that read the written output."""
    write_steps = (partial(outputs.write, name, df) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(outputs.folder.spark, *write_steps)))
