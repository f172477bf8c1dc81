"""Versioned outputs that a job rebuilds in full: reports, audit lists and exports.

Each write goes to a new version folder (``<name>/000001`` and so on) and supersedes the previous
version once its success marker exists. Readers never see a partial write.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from milkshed.sources.folders import Folder

SUCCESS_MARKER = "_SUCCESS"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outputs:
    folder: Folder

    def __truediv__(self, name: str) -> "Outputs":
        return Outputs(self.folder / name)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a Parquet output and return a scan of the written files."""
        path = self.save(name, df, "parquet")
        return self.folder.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet(self.current_path(name))

    def save(self, name: str, df: DataFrame, file_format: str, **options) -> str:
        """Write a new version of an output in any Spark file format and return its path."""
        versions = self._versions(name)
        target = self.folder / name / f"{int(versions[-1]) + 1 if versions else 1:06d}"
        df.write.format(file_format).options(**options).save(target.path)
        if not (target / SUCCESS_MARKER).exists():
            target.publish_text(SUCCESS_MARKER, "")
        log.info("Wrote %s", target.path)
        return target.path

    def current_path(self, name: str) -> str:
        for version in reversed(self._versions(name)):
            if (self.folder / name / version / SUCCESS_MARKER).exists():
                return (self.folder / name / version).path
        raise FileNotFoundError(f"no complete output in {(self.folder / name).path}")

    def _versions(self, name: str) -> list[str]:
        return sorted(filter(str.isdecimal, (self.folder / name).names()), key=int)
