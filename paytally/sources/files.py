"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved with Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which is stable across sessions."""
        return self._system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether this folder contains the named file."""
        return self._system.exists(self._new_path(self._path, name))

    def read(self, name: str) -> str:
        """Read a text file in this folder."""
        stream = self._system.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a file in this folder, without overwriting an existing one."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder to a relative path that must not already exist."""
        source = self._new_path(self._path, name)
        target = self._new_path(self._path, new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(f"Another run has written {target.toString()}")

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._system.makeQualified(
            self._new_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        )
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def short_lived_folder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary subfolder that is deleted when the context exits."""
        folder = self.make_temporary_folder(prefix)
        try:
            yield folder
        finally:
            self._system.delete(self._new_path(folder), True)
            self._system.cancelDeleteOnExit(self._new_path(folder))
