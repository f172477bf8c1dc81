"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there instead of being cached, so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from milkshed.sources.folders import Folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new, unused path under ``spark.checkpoint.dir``."""
    folder = (
        Folder(spark, _get_scratch_root(spark))
        / f"milkshed-{purpose}-{uuid.uuid4().hex}"
    )
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back in ``reader`` or its own session."""
    return _write_and_read_back(
        new_scratch_folder(reader or frame.sparkSession, "step"), frame
    )


def ensure_materialized(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` so that it is cheap to reuse, unless it is already a file scan."""
    return frame if is_file_scan(frame) else materialize(frame)


def is_file_scan(frame: DataFrame) -> bool:
    return _is_file_scan_plan(frame._jdf.queryExecution().analyzed())


def estimate_scan_bytes(scan_df: DataFrame) -> int:
    """Return Spark's size estimate, which is based on file sizes and does not trigger a job."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate data.

    Shuffle files are deleted as soon as each step is written, and scratch tables at the end.
    """
    result_folder = new_scratch_folder(spark, "result")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope():
            return _write_and_read_back(result_folder, build())
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders that were created within this scope.

    DataFrames are lazy and may read scratch tables, so consume them before the scope exits.
    """
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.hadoop_path, True)


def _is_file_scan_plan(plan) -> bool:
    if plan.nodeName() in ("Project", "Filter", "Generate"):
        return _is_file_scan_plan(plan.child())
    return plan.nodeName() == "LogicalRelation"


def _write_and_read_back(folder: Folder, frame: DataFrame) -> DataFrame:
    frame.write.parquet(folder.path)
    return folder.spark.read.schema(frame.schema).parquet(folder.path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root().name


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the fallback for local mode without a checkpoint dir. Deleted at process exit."""
    return tempfile.TemporaryDirectory(prefix="milkshed-", ignore_cleanup_errors=True)
