"""Directory operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMPLETION_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Folder:
    """A directory with a completion marker that indicates its contents were fully written.

    The marker is stored inside the directory, so it is removed whenever Spark overwrites the directory.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def is_finished(self) -> bool:
        return (self / COMPLETION_MARKER).exists()

    def mark_finished(self) -> None:
        self.write_text(COMPLETION_MARKER, "")

    def entries(self) -> list[str]:
        """Return the file and subdirectory names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def require_only(self, *prefixes: str) -> None:
        """Guard against accidental overwrites: raise unless every entry is hidden or starts with one of `prefixes`."""
        if unexpected := [
            name
            for name in self.entries()
            if not name.startswith(("_", ".", *prefixes))
        ]:
            raise FileExistsError(
                f"{self.path} is not overwritten because it also holds {unexpected[0]}"
            )

    def partition_values(self, column: str, finished: bool = False) -> list[str]:
        """Return the values of the `<column>=<value>` partitions, optionally only the completed ones."""
        partitions = [name for name in self.entries() if name.startswith(f"{column}=")]
        return [
            name.partition("=")[2]
            for name in partitions
            if not finished or (self / name).is_finished()
        ]

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename((self / name)._location, (self / new_name)._location):
            raise OSError(f"{name} in {self.path} could not be renamed to {new_name}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, such as a settings file, to the directory."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create((self / name)._location, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted on success and kept for recovery on failure."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        child.create()
        yield child
        self._files.delete(child._location, True)
