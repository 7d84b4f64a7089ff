"""Distribute this library to executors so Python tasks can import it even where it isn't installed."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from loadwright.folders import ManagedFolder
from loadwright.scratch import shared_folder

_ARCHIVE_NAME = "loadwright-tasks.zip"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library as a zip, once per SparkContext. The zip stays in shared storage for executors added later."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for archive_path, source in _iter_source_files(files(__package__), __package__):
            archive.writestr(archive_path, source)
    folder = ManagedFolder(shared_folder(spark), "library")
    folder.write(_ARCHIVE_NAME, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, archive_dir: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{archive_dir}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{archive_dir}/{entry.name}", entry.read_bytes()
