"""Intermediate tables, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loadwright.errors import SettingsError
from loadwright.folders import Folder, ManagedFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


@contextmanager
def releasing() -> Iterator[None]:
    """On exit, delete the scratch directories and workspaces created in this block, e.g. by built-in jobs.

    Lazy results backed by them become unreadable, so consume or save those inside the block.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the enclosing ``releasing`` block exits. No-op outside such a block."""
    if stack := _cleanup_stack.get():
        stack.callback(callback)


@cache
def _create_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="loadwright-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's checkpoint directory, used for intermediate data.

    It may be unset only in local mode, which falls back to a temporary directory that lasts for
    the lifetime of this process.
    """
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Folder(spark, checkpoint_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, f"file:{_create_temp_dir().name}")


class WriteResult(NamedTuple):
    """A DataFrame backed by the written files, with its row count and any requested metrics."""

    rows: DataFrame
    row_count: int
    measures: dict[str, int]


def write_with_metrics(
    rows: DataFrame, path: str, partitioned_by: Sequence[str] = (), **metrics: Column
) -> WriteResult:
    """Write ``rows`` to a new Parquet directory, collecting the row count and ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"row_count": count("*"), **metrics}.items()
    ]
    rows.observe(observation, *aggregates).write.parquet(
        path, partitionBy=list(partitioned_by) or None
    )
    observed = dict(observation.get)
    return WriteResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observed.pop("row_count"),
        observed,
    )


class Scratch(ManagedFolder):
    """A directory of intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        super().__init__(shared_folder(spark), label)
        register_cleanup(self.remove)

    def keep(self, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Materialize ``rows`` to Parquet, computing them once and truncating their lineage."""
        return write_with_metrics(rows, f"{self.path}/{uuid.uuid4().hex}", **metrics)
