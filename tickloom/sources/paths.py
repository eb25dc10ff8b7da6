"""Paths on any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Callable
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A Hadoop FileSystem wrapper for the directory operations that the DataFrame API lacks."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names_after(self, prefix: str) -> list[str]:
        """List the names in this directory that start with `prefix`, with the prefix removed."""
        file_system, pattern = (self / f"{prefix}*")._resolve()
        entries = file_system.globStatus(pattern) or []
        return [entry.getPath().getName().removeprefix(prefix) for entry in entries]

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        file_system, path = self._resolve()
        file_system.createNewFile(path)

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create a directory that is deleted when the application exits. It must not exist yet.

        Return a cleanup callback that deletes it immediately.
        """
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.location)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return lambda: file_system.delete(
            path, True
        ) and file_system.cancelDeleteOnExit(path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
