"""Continuous loads that store each row exactly once, even with duplicate or late deliveries.

A watermark would drop late rows, and without one the streaming state would grow as large as the table.
Batches are therefore deduplicated against the target table, which also makes replays idempotent.

Batch cost stays constant as the table grows if the table is range-partitioned by its key and the
partition column is included in the keys: only the ranges present in the batch are then read.
"""

from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from loadwright.loader import Loader
from loadwright.operators.control_records import (
    OFFSET_RANGE_EXPR,
    RECORD_ID_COLUMNS,
    is_job,
)
from loadwright.operators.field_map import FieldMap
from loadwright.operators.keys import find_new_rows
from loadwright.operators.spec_tables import with_quarantine_reason
from loadwright.plans.load import Load, Mode, Note
from loadwright.plans.runner import get_error_message
from loadwright.scratch import Scratch
from loadwright.sources.store import Store
from loadwright.streaming.batches import for_each_batch, should_compact
from loadwright.streaming.tallies import SLICE_COLUMN

ACCEPTED_TABLE = "accepted_jobs"
QUARANTINE_TABLE = "quarantined_jobs"
# Key columns for record tables partitioned using ``with_offset_range``.
PARTITIONED_RECORD_ID_COLUMNS = (*RECORD_ID_COLUMNS, SLICE_COLUMN)


def with_offset_range(records: DataFrame) -> DataFrame:
    """Add the offset range column used to partition record tables."""
    return records.withColumn(SLICE_COLUMN, expr(OFFSET_RANGE_EXPR))


def append_continuously(
    loader: Loader,
    stream_df: DataFrame,
    table: str,
    keys: Sequence[str],
    target: Store | None = None,
    every_minutes: float | None = None,
) -> StreamingQuery:
    """Append a stream to a table, in the lake by default. Rows are deduplicated on ``keys``, which must be non-null."""
    target = target or loader.lake

    def append_batch(batch_df: DataFrame, log_event: Note) -> None:
        target_table = target.table(table)
        existing_keys_df = (
            None
            if target_table.schema is None
            else target_table.read_keys(keys, near=batch_df)
        )
        Load(table).from_rows(
            find_new_rows(batch_df, existing_keys_df, keys), target, log_event
        )

    return _start_logged_stream(
        loader, stream_df, Load(table), target, append_batch, every_minutes
    )


def upsert_continuously(
    loader: Loader,
    stream_df: DataFrame,
    table: str,
    field_map: FieldMap,
    version_column: str,
    target: Store | None = None,
    every_minutes: float | None = None,
) -> StreamingQuery:
    """Upsert a stream on the keys in ``field_map``, keeping the highest version regardless of arrival order."""
    target = target or loader.lake
    load = Load(table, Mode.UPSERT, field_map, version=version_column)
    return _start_logged_stream(
        loader,
        stream_df,
        load,
        target,
        lambda batch_df, log_event: load.from_rows(batch_df, target, log_event),
        every_minutes,
    )


def screen_job_records(
    loader: Loader, records: DataFrame, every_minutes: float | None = None
) -> StreamingQuery:
    """Route valid job records to the lake's accepted table and invalid ones, with a reason, to its quarantine table."""
    lake = loader.lake
    jobs_df = with_offset_range(records.where(is_job()))
    lake.table(ACCEPTED_TABLE).ensure(jobs_df.schema, [SLICE_COLUMN])
    lake.table(QUARANTINE_TABLE).ensure(
        jobs_df.withColumn("reason", lit("")).schema, [SLICE_COLUMN]
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = ACCEPTED_TABLE, QUARANTINE_TABLE
        accepted_keys_df, quarantined_keys_df = (
            lake.table(name).read_keys(PARTITIONED_RECORD_ID_COLUMNS, near=batch_df)
            for name in tables
        )
        new_jobs_df = find_new_rows(
            batch_df,
            accepted_keys_df.union(quarantined_keys_df),
            PARTITIONED_RECORD_ID_COLUMNS,
        )
        with Scratch(loader.spark) as scratch:
            validated_df = scratch.keep(with_quarantine_reason(new_jobs_df)).rows
            Load(ACCEPTED_TABLE).from_rows(
                validated_df.where("reason IS NULL").drop("reason"), lake
            )
            Load(QUARANTINE_TABLE).from_rows(
                validated_df.where("reason IS NOT NULL"), lake
            )
        for name in tables if should_compact(batch_id) else ():
            lake.table(name).compact(batch_df)

    return for_each_batch(
        jobs_df, route_batch, loader.checkpoint(ACCEPTED_TABLE), every_minutes
    )


def _start_logged_stream(
    loader: Loader,
    stream_df: DataFrame,
    load: Load,
    target: Store,
    load_batch: Callable[[DataFrame, Note], object],
    every_minutes: float | None,
) -> StreamingQuery:
    """Start a stream that logs each batch as a single-step run, using the table name as the process ID."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = loader.log.open_run(load.table)
        run.note("start")
        try:
            with closing(target):
                load_batch(batch_df, partial(run.note, step=0))
                if should_compact(batch_id) and target.exists(load.table):
                    target.table(load.table).compact(load.fields.apply(batch_df))
        except Exception as error:
            run.note("failure", error=get_error_message(error))
            raise
        run.note("success")

    return for_each_batch(
        stream_df, run_batch, loader.checkpoint(load.table), every_minutes
    )
