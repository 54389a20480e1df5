"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path whose file system is resolved from its URI scheme. Data file I/O is left to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by programs that do not read the Hadoop configuration."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def shares_file_system(self, other: "Location") -> bool:
        return self._fs.getUri().equals(other._fs.getUri())

    def new_scratch_folder(self, prefix: str) -> "Location":
        """Create a subdirectory that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    def draft_folder(self) -> AbstractContextManager["Location"]:
        """Create a temporary staging subdirectory that readers of this directory ignore."""
        return self.temporary_folder("_draft")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator["Location"]:
        """Create a subdirectory and delete it recursively when the block exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def _new_folder(self, prefix: str) -> "Location":
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    def glob(self, pattern: str, last: int | None = None) -> list[str]:
        """Return matching paths relative to this directory, sorted by name. ``last`` keeps only the last N."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path) or []
        indices = range(len(matches))[-last if last else 0 :]
        return [
            "/".join(matches[index].getPath().toString().split("/")[-depth:])
            for index in indices
        ]

    def rename(self, target: "Location") -> bool:
        """Move to ``target`` with a single rename. Returns False without moving anything if the target exists."""
        if target.exists():
            return False
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")
        return True

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Atomically create a small text file. Returns False if it already exists."""
        parent_dir, _, _ = self._text.rpartition("/")
        temp_file = Location(self._spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_file.rename(self)
