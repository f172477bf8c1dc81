"""Start a streaming query that processes its micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milkshed.sources.scratch import scratch_scope

# Keep state on executor disks instead of the heap, and upload only a changelog for each batch.
# Explicit session settings take precedence, and an existing checkpoint keeps its original provider.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every partition preallocates disk space for its log files, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume from ``checkpoint`` in update mode: aggregations emit only changed groups."""

    def process_with_cleanup(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    with _temporary_conf_defaults(stream_df.sparkSession, STATE_STORE_CONF):
        return writer.foreachBatch(process_with_cleanup).trigger(**trigger).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that the session has not set.

    A streaming query copies the session config when it starts, so they can be unset afterwards.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
