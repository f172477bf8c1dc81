"""Stream newly landed reports from a table of file contents or a folder of individual files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milkshed.sources.landing import WatchedFolder
from milkshed.sources.manifest import MANIFEST_SCHEMA
from milkshed.sources.scratch import materialize
from milkshed.sources.stored_table import TableLayout, hash_bucket_expr
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming.batches import start

PROCESSED_FILES_LAYOUT = TableLayout(MANIFEST_SCHEMA, hash_bucket_expr("path", 16))


def start_report_stream(
    warehouse: Warehouse,
    stream_name: str,
    files: DataFrame | WatchedFolder,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` at least once for every landed file.

    A folder is listed on every trigger, and its manifest is compared with the files already
    processed. A file is new if its path, length or modification time differs, so both empty
    downloads and their replacements are detected. A file is marked as processed only after
    ``process_batch`` returns.
    """
    checkpoint = warehouse.stream_checkpoint(stream_name)
    if isinstance(files, DataFrame):
        return start(files, checkpoint, process_batch, every)
    processed_files = warehouse.table(
        f"files_taken_for_{stream_name}", PROCESSED_FILES_LAYOUT
    )

    def process_new_files(_tick_df: DataFrame) -> None:
        manifest_df = files.files.manifest()
        new_files_df = materialize(
            manifest_df.join(processed_files.read(), manifest_df.columns, "left_anti")
        )
        if not new_files_df.isEmpty():
            process_batch(files.reports(new_files_df))
            processed_files.append(new_files_df)
            processed_files.compact()

    ticks_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(ticks_df, f"{checkpoint}_ticks", process_new_files, every)
