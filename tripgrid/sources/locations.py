"""File and directory operations on any Hadoop file system that Spark is configured for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class Location:
    """A Hadoop path with file system operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def uri(self) -> str:
        """Return the fully qualified URI, using the configured scheme if the path has none."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    @contextmanager
    def new_folder(self) -> Iterator[None]:
        """Require that this path does not exist, and delete partial output if the block fails."""
        if self.exists():
            raise FileExistsError(self.path)
        try:
            yield
        except Exception:
            self._file_system.delete(self._hadoop_path, True)
            raise

    @contextmanager
    def scratch_folder(self) -> Iterator["Location"]:
        """Create a uniquely named temporary subdirectory and delete it when the block exits."""
        scratch_dir = self / f"scratch-{uuid.uuid4().hex}"
        with scratch_dir.new_folder():
            self._file_system.mkdirs(scratch_dir._hadoop_path)
            yield scratch_dir
        self._file_system.delete(scratch_dir._hadoop_path, True)

    def fingerprint(self) -> str:
        """Return a string that changes when files under this path are added, removed or resized."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        modified_at = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return (
            f"{self.uri()} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = Location(
            self.spark, f"{self.path}.{uuid.uuid4().hex}.draft"
        )._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)
