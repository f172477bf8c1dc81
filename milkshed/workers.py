"""Make this package's task-side functions usable on executors where it is not installed."""

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchFunction = Callable[[pa.RecordBatch, pa.Schema], Iterator[pa.RecordBatch]]


def enable_pickle_by_value() -> None:
    """Register the package for pickling by value, so task closures include the code they use."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_batches(
    df: DataFrame, batch_fn: BatchFunction, schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` with pickling by value; ``batch_fn`` also receives the output schema."""
    enable_pickle_by_value()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        for batch in batches:
            yield from batch_fn(batch, arrow_schema)

    return df.mapInArrow(process_partition, schema)
