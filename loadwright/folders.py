"""Directory operations on any file system that Spark supports: HDFS, object stores or local disk."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Self

from pyspark.sql import SparkSession

# Object stores implement a move as a copy, so run many moves concurrently.
_MAX_CONCURRENT_MOVES = 32


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> Self:
        """Create the directory if it doesn't exist."""
        self._fs.mkdirs(self._at(""))
        return self

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._at(name))

    def names(self) -> Iterator[str]:
        """Yield the names of entries visible to a Spark scan, or nothing if the directory doesn't exist."""
        if not self.has(""):
            return
        entries = self._fs.listStatusIterator(self._at(""))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if "=" in name or not name.startswith((".", "_")):
                yield name

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        self._move(name, self, new_name)

    def move_files_to(self, destination: "Folder") -> None:
        """Move all data files to another directory on the same file system."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            for future in [
                pool.submit(self._move, name, destination, name)
                for name in list(self.names())
            ]:
                future.result()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _move(self, name: str, destination: "Folder", new_name: str) -> None:
        if destination.has(new_name):
            raise FileExistsError(f"{destination.path}/{new_name}")
        if not self._fs.rename(self._at(name), destination._at(new_name)):
            raise OSError(
                f"can't move {self.path}/{name} to {destination.path}/{new_name}"
            )


class ManagedFile:
    """A newly created small file with a unique name. Only managed files can be deleted."""

    def __init__(self, folder: Folder, suffix: str, content: bytes):
        self._folder = folder
        self._name = f"{uuid.uuid4().hex}{suffix}"
        folder.write(self._name, content)

    def remove(self) -> None:
        """Delete the file."""
        self._folder._fs.delete(self._folder._at(self._name), False)


class ManagedFolder(Folder):
    """A new directory with a unique name. Only managed directories can be deleted.

    When used as a context manager, it is deleted on exit unless ``hand_over`` was called.
    """

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self._handed_over = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._handed_over:
            self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._at(""), True)

    def hand_over(self) -> str:
        """Disable cleanup on exit from the ``with`` block and return the directory's path."""
        self._handed_over = True
        return self.path

    def remove_if_inside(self, folder: Folder) -> None:
        """Delete ``folder`` recursively if it is nested under this directory; otherwise do nothing."""
        if folder.path.startswith(f"{self.path}/"):
            self._fs.delete(folder._at(""), True)
