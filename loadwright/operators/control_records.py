"""Filter, deduplicate and order job records from the control topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, min_by, startswith, struct

from loadwright.functions.times import truncate_to_minute
from loadwright.operators.keys import range_partition_expr
from loadwright.operators.ordered import OrderedRows
from loadwright.scratch import Scratch

RECORD_SCHEMA = """
    partition_no int, msg_offset bigint, topic string, msg_key string, msg_value string, msg_ts timestamp_ntz
"""
# Deduplication key: rows with the same values in these columns are redeliveries of one record.
RECORD_ID_COLUMNS = ("partition_no", "msg_offset")
# SQL partition expression for record tables, which lets a batch look up stored records with nearby offsets.
OFFSET_RANGE_EXPR = range_partition_expr("msg_offset", 1 << 20)
# Producers use this key prefix to mark records that contain a job spec.
JOB_KEY_PREFIX = "integration-meta-for-spark"


def is_job() -> Column:
    """Return whether a record contains a job spec, or null if its key is null."""
    return startswith("msg_key", lit(JOB_KEY_PREFIX))


def job_records(records: DataFrame) -> DataFrame:
    """Return the job records, deduplicated by partition and offset."""
    return records.where(is_job()).dropDuplicates(list(RECORD_ID_COLUMNS))


def with_batch_start(records: DataFrame) -> DataFrame:
    """Add the start of the one-minute batch in which a record was sent."""
    return records.withColumn("batch_start", truncate_to_minute(col("msg_ts")))


def first_per_key(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each job key's first record by partition and offset, with a ``later_records`` count.

    Duplicates don't affect which record is first, so only the count deduplicates. It needs just the key
    and ID columns, so the spec payloads are shuffled only once.
    """
    jobs_df = records.where(is_job())
    group_cols = [*within, "msg_key"]
    value_struct = struct(*(name for name in jobs_df.columns if name not in group_cols))
    first_records_df = jobs_df.groupBy(*group_cols).agg(
        min_by(value_struct, struct(*RECORD_ID_COLUMNS)).alias("_first")
    )
    counts_df = jobs_df.groupBy(*group_cols).agg(
        (count_distinct(*RECORD_ID_COLUMNS) - 1).alias("later_records")
    )
    return first_records_df.join(counts_df, group_cols).select(
        *group_cols, "_first.*", "later_records"
    )


def with_batch_position(jobs: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each job's position in its batch (``turn``) and the batch size (``batch_jobs``). Scales to any batch size."""
    return (
        OrderedRows.of(jobs, ["batch_start"], RECORD_ID_COLUMNS, scratch)
        .with_position("turn", "batch_jobs")
        .rows
    )
