"""Monitoring tables for the control topic and process log that stay exact despite late and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from loadwright.functions import log_lines
from loadwright.loader import Loader
from loadwright.operators.control_records import (
    OFFSET_RANGE_EXPR,
    RECORD_ID_COLUMNS,
    is_job,
    with_batch_start,
)
from loadwright.streaming.tallies import IncrementalAggregate

BATCH_COUNTS_TABLE = "batch_counts"
OFFSET_PROGRESS_TABLE = "offset_progress"
PROCESS_STATUS_TABLE = "process_status"

# Log events that start or end a run, as (predicate, count column, latest timestamp column).
_MILESTONES = (
    (log_lines.is_start, "starts", "last_start"),
    (log_lines.is_success, "successes", "last_success"),
    (log_lines.is_failure, "failures", "last_failure"),
)


def count_batches(
    loader: Loader, records: DataFrame, every_minutes: float | None = None
) -> StreamingQuery:
    """Maintain counts of the records and jobs sent in each calendar minute."""
    date_expr = "date(batch_start)"
    aggregate = IncrementalAggregate(
        BATCH_COUNTS_TABLE,
        _select_record_keys,
        _record_metrics,
        _totals_per_minute,
        date_expr,
        date_expr,
    )
    return aggregate.follow(loader, records, every_minutes)


def track_processes(
    loader: Loader,
    lines: DataFrame,
    every_minutes: float | None = None,
    num_buckets: int = 64,
) -> StreamingQuery:
    """Track each process's status and the count and latest timestamp of its starts, successes and failures.

    Processes are hashed into ``num_buckets`` partitions, and a batch rewrites only those containing its
    processes. The bucket count must not change once the table exists.
    """
    partition_exprs = "date(as_on)", f"pmod(hash(process_id), {num_buckets})"
    aggregate = IncrementalAggregate(
        PROCESS_STATUS_TABLE,
        _select_milestones,
        _process_metrics,
        _totals_per_process,
        *partition_exprs,
    )
    return aggregate.follow(
        loader, lines.where("process_id IS NOT NULL"), every_minutes
    )


def track_offsets(
    loader: Loader, records: DataFrame, every_minutes: float | None = None
) -> StreamingQuery:
    """Track each partition's resume offset, with counts of redelivered records and skipped offsets."""
    partition_exprs = OFFSET_RANGE_EXPR, "partition_no"
    aggregate = IncrementalAggregate(
        OFFSET_PROGRESS_TABLE,
        _select_offsets,
        _offset_metrics,
        _progress_per_partition,
        *partition_exprs,
    )
    return aggregate.follow(loader, records, every_minutes)


def _select_record_keys(records: DataFrame) -> DataFrame:
    return with_batch_start(records).select(
        "batch_start", *RECORD_ID_COLUMNS, is_job().eqNullSafe(True).alias("is_job")
    )


def _record_metrics(new_marks: DataFrame, records: DataFrame) -> DataFrame:
    return new_marks.selectExpr(
        "batch_start", "1L AS record_count", "if(is_job, 1L, 0L) AS job_count"
    )


def _totals_per_minute(figures: DataFrame) -> DataFrame:
    return figures.groupBy("batch_start").agg(
        *(F.sum(name).alias(name) for name in ("record_count", "job_count"))
    )


def _select_milestones(lines: DataFrame) -> DataFrame:
    return lines.where(log_lines.is_run_boundary(col("log_text"))).select(
        "process_id", "log_text", "as_on"
    )


def _process_metrics(new_milestones: DataFrame, lines: DataFrame) -> DataFrame:
    log_text, metric_columns = col("log_text"), {}
    for predicate, count_column, timestamp_column in _MILESTONES:
        metric_columns |= {
            count_column: predicate(log_text).cast("bigint"),
            timestamp_column: when(predicate(log_text), col("as_on")),
        }
    last_seen_df = lines.selectExpr("process_id", "as_on AS last_seen")
    return new_milestones.withColumns(metric_columns).unionByName(
        last_seen_df, allowMissingColumns=True
    )


def _totals_per_process(figures: DataFrame) -> DataFrame:
    """Aggregate metrics per process. On timestamp ties, status precedence is failure, then success, then start."""
    status_expr = """
        CASE greatest(max(last_start), max(last_success), max(last_failure))
            WHEN max(last_failure) THEN 'failed'
            WHEN max(last_success) THEN 'succeeded'
            WHEN max(last_start) THEN 'running'
            ELSE 'unknown'
        END
    """
    return figures.groupBy("process_id").agg(
        expr(status_expr).alias("status"),
        *(
            zeroifnull(F.sum(count_column)).alias(count_column)
            for _, count_column, _ in _MILESTONES
        ),
        F.max("last_seen").alias("last_seen"),
        *(
            F.max(timestamp_column).alias(timestamp_column)
            for _, _, timestamp_column in _MILESTONES
        ),
    )


def _select_offsets(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_ID_COLUMNS)


def _offset_metrics(new_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Build offset metrics, counting redeliveries as total deliveries minus new offsets."""
    first_deliveries_df = new_offsets.selectExpr(
        "partition_no",
        "msg_offset AS first_offset",
        "msg_offset + 1 AS next_offset",
        "1L AS record_count",
        "-1L AS redelivered",
    )
    return first_deliveries_df.unionByName(
        records.selectExpr("partition_no", "1L AS redelivered"),
        allowMissingColumns=True,
    )


def _progress_per_partition(figures: DataFrame) -> DataFrame:
    return figures.groupBy("partition_no").agg(
        expr("min(first_offset) AS first_offset"),
        expr("max(next_offset) AS next_offset"),
        expr("sum(record_count) AS record_count"),
        expr("sum(redelivered) AS redelivered"),
        expr(
            "max(next_offset) - min(first_offset) - sum(record_count) AS skipped_offsets"
        ),
    )
