"""Readers for the landing folders where offices and companies upload their files.

Files arrive either as raw files or packed into a Parquet table with one row per file, which scales
better to millions of small files. Both formats are read into the same schema.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milkshed.functions.sql import to_aliased_columns
from milkshed.sources.folders import Folder
from milkshed.sources.manifest import RawFileSource
from milkshed.sources.tables import read_parquet, stream_parquet, table_path

FILE_NAME_EXPR = "substring_index(path, '/', -1)"
# The office ID comes from the innermost folder named like ``office=17``. Files outside such a
# folder default to office 0, which suits a single source of reports.
OFFICE_ID_EXPR = (
    "coalesce(try_cast(regexp_extract(path, '.*/office=(-?[0-9]+)/') AS bigint), 0)"
)


@dataclass(frozen=True)
class WatchedFolder:
    """A streaming source of raw report files, polled by listing the folder on every trigger."""

    files: RawFileSource

    def reports(self, manifest: DataFrame) -> DataFrame:
        return _to_report_files(self.files.with_content(manifest))


def resolve_landing_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the raw file subfolder ``name`` if it exists, otherwise the Parquet table path."""
    raw_folder = Folder(spark, str(data_dir)) / name
    return raw_folder.path if raw_folder.exists() else table_path(data_dir, name)


def read_landed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reports(spark, resolve_landing_path(spark, data_dir, "report_files"))


def read_reports(spark: SparkSession, landing: str) -> DataFrame:
    """Read report files from a Parquet table, or recursively from the ``landing`` folder."""
    if _is_parquet_path(landing):
        return read_parquet(spark, landing, "report_files")
    return _to_report_files(read_raw_files(spark, landing))


def stream_reports(spark: SparkSession, landing: str) -> DataFrame | WatchedFolder:
    """Streaming version of ``read_reports``. An overwritten raw file is treated as a new file."""
    if _is_parquet_path(landing):
        return stream_parquet(spark, landing, "report_files")
    return WatchedFolder(RawFileSource(Folder(spark, str(landing))))


def read_weekly_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read weekly text files from a Parquet table, or recursively from the ``landing`` folder."""
    if _is_parquet_path(landing):
        return read_parquet(spark, landing, "weekly_files")
    return read_raw_files(spark, landing).select(
        to_aliased_columns(
            file_id="xxhash64(path)",
            file_name=FILE_NAME_EXPR,
            content="make_valid_utf8(string(content))",
        )
    )


def read_raw_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read every file under ``landing``, including zero-byte files."""
    source = RawFileSource(Folder(spark, str(landing)))
    return source.with_content(source.manifest())


def _is_parquet_path(landing: str) -> bool:
    return str(landing).rstrip("/").endswith(".parquet")


def _to_report_files(raw_files: DataFrame) -> DataFrame:
    return raw_files.select(
        to_aliased_columns(
            file_id="xxhash64(path, modified_ms, length)",
            office_id=OFFICE_ID_EXPR,
            file_name=FILE_NAME_EXPR,
            landed_at="cast(timestamp_millis(modified_ms) AS timestamp_ntz)",
            content="content",
        )
    )
