"""Process texts with NumPy in slices that are small enough to keep a task's memory bounded."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from milkshed.workers import map_batches, enable_pickle_by_value

SLICE_BYTES = 1 << 20


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield row slices of about ``slice_bytes`` bytes and their texts, with nulls read as empty."""
    texts = texts.fill_null("")
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 256
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1)
    ).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, stop), texts[start:stop]


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``result_schema`` columns that ``func`` computes."""

    def process_batch(batch, arrow_schema):
        passthrough = batch.drop_columns("text")
        for rows, texts in iter_text_slices(batch["text"], slice_bytes):
            yield pa.record_batch(
                [*passthrough[rows].columns, *func(texts)], schema=arrow_schema
            )

    return map_batches(df, process_batch, extend_schema(df.drop("text"), result_schema))


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df``, made nullable, with the columns in ``columns_ddl`` appended."""
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def make_text_udf(
    func: Callable[[pa.Array], Sequence], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF, for use when the other columns should stay in the JVM."""
    enable_pickle_by_value()

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(func(chunk)) for _, chunk in iter_text_slices(texts)]
        )

    return arrow_udf(apply, return_type)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its code. Each worker deserialises it only once."""
    enable_pickle_by_value()
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
