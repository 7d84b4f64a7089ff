"""Session helpers for the operators: ship code to executors, limit Arrow batch sizes and reduce disk usage."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from loadwright.scratch import Scratch, WriteResult, write_with_metrics
from loadwright.shipping import ship_library

BATCH_BYTES = 4 << 20

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Otherwise shuffle files remain until the JVM garbage-collects the plan that created them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_session(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit Arrow batches to about ``BATCH_BYTES``.

    The batch size bounds task memory. The setting is not restored, because results are evaluated lazily.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_library(spark)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if it has too few partitions to use all cores; otherwise return it unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )


def keep(scratch: Scratch, rows: DataFrame, **metrics: Column) -> WriteResult:
    """Materialize a large table with ``scratch.keep``, using zstd compression and shuffle file cleanup."""
    with _override_conf(rows.sparkSession, _MATERIALIZE_CONF):
        return scratch.keep(rows, **metrics)


def write_compressed(rows: DataFrame, path: str) -> WriteResult:
    """Write a permanent result to a new directory, with the same settings as ``keep``."""
    with _override_conf(rows.sparkSession, _MATERIALIZE_CONF):
        return write_with_metrics(rows, path)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
