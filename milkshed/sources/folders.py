"""Basic file operations on any Hadoop-compatible file system."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyarrow import ArrowException
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system; ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    @classmethod
    def at_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        """Create a ``Folder`` from a percent-encoded URI, as returned by Spark file listings."""
        java_uri = getattr(spark._jvm, "java.net.URI")(uri)
        return cls(
            spark, getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java_uri).toString()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    @cached_property
    def is_known_to_arrow(self) -> bool:
        """Whether PyArrow can access this path, so that Python code can open files directly."""
        try:
            arrow_fs, path = FileSystem.from_uri(self.uri)
            arrow_fs.get_file_info(path)
        except (OSError, ArrowException):
            return False
        return True

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def modified_ms(self) -> int:
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since a Py4J call per entry is slower than the listing itself.
        jvm = self.spark._jvm
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = to_scala_seq(self.spark, paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in joined.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        target = self / name
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self.file_system.rename(
            temp_file.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(
                f"{target.path} was written by another job; run this one again"
            )


def to_scala_seq(spark: SparkSession, java_array):
    """Wrap a Java array as a Scala sequence without transferring its elements to Python."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )
