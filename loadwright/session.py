"""Spark session setup for the CLI."""

from collections.abc import Mapping

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A value that can't be cast to its target column's type must fail the load rather than become null.
    "spark.sql.ansi.enabled": "true",
    # Joins on account numbers and other hot keys rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Specs compress very well, so even a small shuffle partition can be expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Other systems add files to source tables while the service runs, so cached file listings must expire quickly.
    "spark.sql.metadataCacheTTLSeconds": "1",
    # The same jobs run repeatedly, so cache their generated code and share it with streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Errors are reported by spec step, so capturing the Python call site of each expression only adds overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
}


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the loader's defaults. Master, memory, jars and metastore are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(overrides or {})})
        .getOrCreate()
    )


def has_stopped(spark: SparkSession) -> bool:
    """Return whether the SparkContext has stopped or its JVM is unreachable."""
    java_context = spark.sparkContext._jsc
    try:
        return java_context is None or java_context.sc().isStopped()
    except (Py4JError, ConnectionError):
        return True
