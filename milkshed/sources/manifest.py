"""Build a manifest of the files under a folder, using distributed listing on the executors.

Spark's file sources keep the full listing on the driver, return no row for zero-byte files, and
never reprocess a path when streaming. Here each directory level is a DataFrame that tasks list in
parallel, and a file is opened only if its content is used.

Tasks access the file system through PyArrow. File systems that only Spark's connectors support
fall back to Spark's listing, which yields the same manifest once the driver adds the empty files.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import StructType

from milkshed.functions.sql import with_columns
from milkshed.skew import repartition_for_compute, compute_partition_count
from milkshed.sources.folders import Folder, to_scala_seq
from milkshed.sources.scratch import materialize
from milkshed.workers import map_batches, enable_pickle_by_value

MANIFEST_SCHEMA = "path string, length bigint, modified_ms bigint"
ENTRIES_PER_BATCH = 10_000
BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class RawFileSource:
    """Recursive file source over ``folder``, which may be a single file. Skips hidden files."""

    folder: Folder

    def manifest(self) -> DataFrame:
        """Return the ``path``, ``length`` and ``modified_ms`` of every file currently present."""
        if not self._is_known_to_arrow:
            return self._listed_by_spark()
        uri, level_dfs = self.folder.uri, []
        schema = StructType.fromDDL(f"{MANIFEST_SCHEMA}, is_folder boolean")

        def list_batch(batch, arrow_schema):
            fs = FileSystem.from_uri(uri)[0]
            entries = (
                entry
                for path in batch["path"].to_pylist()
                for entry in _entries(fs, path)
            )
            for chunk in batched(entries, ENTRIES_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

        root = lit(FileSystem.from_uri(uri)[1]).alias("path")
        folders_df = self.folder.spark.range(1, numPartitions=1).select(root)
        while True:
            level_dfs.append(materialize(map_batches(folders_df, list_batch, schema)))
            if (subfolders_df := level_dfs[-1].filter("is_folder")).isEmpty():
                return (
                    reduce(DataFrame.union, level_dfs)
                    .filter("NOT is_folder")
                    .drop("is_folder")
                )
            folders_df = repartition_for_compute(subfolders_df.select("path"), ["path"])

    def with_content(self, manifest_df: DataFrame) -> DataFrame:
        """Add a ``content`` column to manifest rows. It is empty for files deleted since listing."""
        if not self._is_known_to_arrow:
            min_modified_ms = manifest_df.agg(F.min("modified_ms")).first()[0] or 0
            recent_df = self._scan().filter(
                f"modificationTime >= timestamp_millis({min_modified_ms})"
            )
            joined_df = manifest_df.join(
                recent_df.select("path", "content"), "path", "left"
            )
            return with_columns(joined_df, content="nvl(content, binary(''))")
        uri = self.folder.uri

        def read_files(paths: pa.Array) -> pa.Array:
            fs = FileSystem.from_uri(uri)[0]
            return pa.array(
                [_read_file_bytes(fs, path) for path in paths.to_pylist()], pa.binary()
            )

        enable_pickle_by_value()
        num_partitions = compute_partition_count(
            manifest_df,
            manifest_df.agg(F.sum("length")).first()[0] or 0,
            BYTES_PER_TASK,
        )
        content = arrow_udf(read_files, "binary")("path")
        return manifest_df.repartition(num_partitions, "path").withColumn(
            "content", content
        )

    @cached_property
    def _is_known_to_arrow(self) -> bool:
        """Whether PyArrow can list the path. Glob patterns are not folders, so Spark lists them."""
        return self.folder.is_known_to_arrow and self.folder.exists()

    def _scan(self) -> DataFrame:
        reader = self.folder.spark.read.format("binaryFile")
        return reader.option("recursiveFileLookup", True).load(self.folder.path)

    def _listed_by_spark(self) -> DataFrame:
        spark, files_df = self.folder.spark, self._scan()
        # Build the Dataset inside the JVM so that only the paths of empty files reach Python.
        java_paths = spark._jsparkSession.createDataset(
            to_scala_seq(spark, files_df._jdf.inputFiles()),
            getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING(),
        )
        normalize_uri = "replace({}, ':///', ':/') AS uri".format
        listed_df = DataFrame(java_paths.toDF(), spark).selectExpr(
            normalize_uri("value")
        )
        skipped_df = listed_df.join(
            files_df.selectExpr(normalize_uri("_metadata.file_path")),
            "uri",
            "left_anti",
        )
        empty_files = (
            Folder.at_uri(spark, row.uri) for row in skipped_df.toLocalIterator()
        )
        empty_files_df = spark.createDataFrame(
            [(x.path, 0, x.modified_ms()) for x in empty_files], MANIFEST_SCHEMA
        )
        return empty_files_df.union(
            files_df.selectExpr("path", "length", "unix_millis(modificationTime)")
        )


def _entries(fs: FileSystem, path: str):
    info = fs.get_file_info(path)
    entries = (
        [info]
        if info.is_file
        else fs.get_file_info(FileSelector(path, allow_not_found=True))
    )
    for entry in entries:
        if entry.base_name.startswith(("_", ".")) or entry.base_name.endswith(
            "._COPYING_"
        ):
            continue
        if entry.type in (FileType.File, FileType.Directory):
            yield entry.path, entry.size, (
                entry.mtime_ns or 0
            ) // 10**6, not entry.is_file


def _read_file_bytes(fs: FileSystem, path: str) -> bytes:
    try:
        with fs.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return b""
