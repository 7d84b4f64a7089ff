"""Run history reports built from the process log."""

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.workspace import open_workspace, read_table, table_path
from loadwright.operators import log_analysis
from loadwright.operators.spec_tables import read_specs
from loadwright.plans.process_log import LINE_SCHEMA
from loadwright.scratch import Scratch
from loadwright.streaming import monitors
from loadwright.streaming.tallies import SLICE_COLUMN
from loadwright.streaming.topic import read_file_stream


def _read_process_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "process_log")


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, duration and fetched row count of each past run."""
    return log_analysis.summarize_runs(
        _read_process_log(spark, data_dir), Scratch(spark)
    )


def weekly_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and slow run durations per week, for tuning the batch interval and detecting slowdowns."""
    return log_analysis.weekly_durations(
        _read_process_log(spark, data_dir), Scratch(spark)
    )


def step_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of fetched rows and empty fetches per day and step number."""
    return log_analysis.step_volumes(_read_process_log(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job failures grouped by cause."""
    return log_analysis.failure_causes(_read_process_log(spark, data_dir))


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted job's queue wait time and flag jobs that never started."""
    specs_df = read_specs(read_table(spark, data_dir, "control_records"))
    runnable_df = specs_df.where("process_id IS NOT NULL AND step_count > 0")
    return log_analysis.match_jobs_to_starts(
        runnable_df, _read_process_log(spark, data_dir), Scratch(spark)
    )


def process_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a table where submitters can check each process's current status, and return it."""
    loader = open_workspace(spark, data_dir)
    log_stream = read_file_stream(
        spark, table_path(data_dir, "process_log"), LINE_SCHEMA
    )
    monitors.track_processes(loader, log_stream).awaitTermination()
    return loader.lake.read(monitors.PROCESS_STATUS_TABLE).drop(
        "last_start", "last_success", "last_failure", SLICE_COLUMN
    )
