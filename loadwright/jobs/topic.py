"""Jobs that archive and monitor the control topic: job submissions, timing, volume and invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadwright.jobs.workspace import open_workspace, read_table, table_path
from loadwright.loader import Loader
from loadwright.operators import control_records
from loadwright.operators.control_records import RECORD_ID_COLUMNS, RECORD_SCHEMA
from loadwright.scratch import Scratch
from loadwright.streaming import loads, monitors
from loadwright.streaming.loads import PARTITIONED_RECORD_ID_COLUMNS, with_offset_range
from loadwright.streaming.tallies import SLICE_COLUMN
from loadwright.streaming.topic import read_file_stream, read_topic_stream


def _read_control_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, "control_records"), RECORD_SCHEMA
    )


def _read_records_with_batch_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_records.with_batch_start(
        read_table(spark, data_dir, "control_records")
    )


def consume(loader: Loader, trigger_minutes: float | None = None) -> StreamingQuery:
    """Stream each record's metadata from the loader's configured topic into ``consumed_records``.

    By default a new consumer starts at the latest offset; a restart resumes from the checkpoint without data loss.
    """
    records_df = read_topic_stream(
        loader.spark, loader.settings, loader.checkpoint("consumed_records")
    )
    metadata_df = with_offset_range(
        records_df.select(*RECORD_ID_COLUMNS, "msg_key", "msg_ts")
    )
    loader.lake.table("consumed_records").ensure(metadata_df.schema, [SLICE_COLUMN])
    return loads.append_continuously(
        loader,
        metadata_df,
        "consumed_records",
        PARTITIONED_RECORD_ID_COLUMNS,
        every_minutes=trigger_minutes,
    )


def archive_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated job records into an archive table and return it.

    This preserves the specs beyond the topic's retention period.
    """
    loader = open_workspace(spark, data_dir)
    jobs_df = with_offset_range(
        _read_control_stream(spark, data_dir).where(control_records.is_job())
    )
    loader.lake.table("job_records").ensure(jobs_df.schema, [SLICE_COLUMN])
    loads.append_continuously(
        loader, jobs_df, "job_records", PARTITIONED_RECORD_ID_COLUMNS
    ).awaitTermination()
    return loader.lake.read("job_records").drop(SLICE_COLUMN)


def quarantine_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the topic's job records that are empty, malformed or missing a process ID.

    These records have no ID to be logged under, so producers must look for them in the quarantine table.
    """
    loader = open_workspace(spark, data_dir)
    loads.screen_job_records(
        loader, _read_control_stream(spark, data_dir)
    ).awaitTermination()
    return loader.lake.read(loads.QUARANTINE_TABLE).select(
        *RECORD_ID_COLUMNS, "msg_key", "msg_value", "reason"
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-minute record and job counts into a table and return it.

    The counts show the traffic bursts that the service must handle.
    """
    loader = open_workspace(spark, data_dir)
    monitors.count_batches(
        loader, _read_control_stream(spark, data_dir)
    ).awaitTermination()
    return loader.lake.read(monitors.BATCH_COUNTS_TABLE).drop(SLICE_COLUMN)


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each partition's resume offset, redelivery count and offset gaps into a table and return it.

    An increase in redeliveries or gaps indicates a producer or broker problem.
    """
    loader = open_workspace(spark, data_dir)
    monitors.track_offsets(
        loader, _read_control_stream(spark, data_dir)
    ).awaitTermination()
    return loader.lake.read(monitors.OFFSET_PROGRESS_TABLE).drop(SLICE_COLUMN)


def first_job_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate job records by key within each one-minute batch, keeping the first."""
    records_df = _read_records_with_batch_start(spark, data_dir).select(
        "batch_start", "msg_key", *RECORD_ID_COLUMNS, "msg_value"
    )
    return control_records.first_per_key(records_df, within=["batch_start"])


def dispatch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's position in the dispatch order of its one-minute batch."""
    jobs_df = control_records.job_records(
        _read_records_with_batch_start(spark, data_dir)
    ).select(*RECORD_ID_COLUMNS, "msg_key", "batch_start")
    return control_records.with_batch_position(jobs_df, Scratch(spark))
