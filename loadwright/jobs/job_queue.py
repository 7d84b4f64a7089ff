"""Run the specs queued in job_queue, with every known connection profile pointing to the lake."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.workspace import (
    POSTINGS_BY_LEDGER,
    open_workspace,
    read_table,
    table_path,
)
from loadwright.loader import Loader
from loadwright.sources.profiles import LAKE_URL
from loadwright.streaming.service import serve

QUEUE_TABLES = ("src_postings", "branches", "dw_postings", "dw_balances")

_logger = logging.getLogger(__name__)


def create_queue_loader(spark: SparkSession, data_dir: str, topic_dir: str) -> Loader:
    """Create a loader that reads a topic from the earliest offset and uses the profiles in connection_profiles.

    Each profile keeps its JDBC driver class and database name, which alone determine the write mode and
    table names of its steps.
    """
    profiles = (
        read_table(spark, data_dir, "connection_profiles")
        .where("driver_class IS NOT NULL")
        .collect()
    )
    databases = ", ".join(
        profile.database_name for profile in profiles if profile.database_name
    )
    settings = {
        "topic.folder": topic_dir,
        "auto.offset.reset": "earliest",
        "spec.modes": False,
        "lake.aliases": databases,
        **POSTINGS_BY_LEDGER,
    }
    for profile in profiles:
        settings |= {
            f"{profile.profile_name}.datasource.url": LAKE_URL,
            f"{profile.profile_name}.datasource.driver-class-name": profile.driver_class,
            f"{profile.profile_name}.datasource.database": profile.database_name,
        }
    return open_workspace(spark, data_dir, *QUEUE_TABLES, settings=settings)


def _run_stored_queue(spark: SparkSession, data_dir: str) -> Loader:
    loader = create_queue_loader(spark, data_dir, table_path(data_dir, "job_queue"))
    for job in loader.run_records(read_table(spark, data_dir, "job_queue")):
        _logger.warning("the job at %s failed: %s", job.origin, job.outcome.error)
    return loader


def serve_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service until it has caught up with the queue, and return each job's outcome.

    This tests queued specs on copies of the tables before they run against the real databases.
    """
    loader = create_queue_loader(spark, data_dir, table_path(data_dir, "job_queue"))
    serve(loader, until_caught_up=True)
    return loader.dispatcher.outcomes().select(
        "msg_offset", "process_id", "status", "steps_done", "rows_loaded"
    )


def balances_after_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue once in batch mode, as a backfill would, and return dw_balances."""
    return _run_stored_queue(spark, data_dir).lake.read("dw_balances")


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queue and return all log lines of successful jobs and the last line of each remaining job.

    Submitters can use this to trace their jobs step by step.
    """
    loader = _run_stored_queue(spark, data_dir)
    outcomes_df = loader.dispatcher.outcomes().select("run_id", "msg_offset", "status")
    return (
        loader.log.read()
        .join(outcomes_df, "run_id")
        .where("status = 'succeeded' OR kind = 'failure'")
        .selectExpr(
            "msg_offset",
            "if(kind = 'failure', 1, line_no) AS line_no",
            "process_id",
            "kind",
            "step",
            "row_count",
        )
    )
