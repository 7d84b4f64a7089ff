"""Run each job in a batch of control records exactly once."""

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Row

from loadwright.errors import ShutdownError
from loadwright.folders import Folder
from loadwright.operators.control_records import (
    RECORD_ID_COLUMNS,
    first_per_key,
    is_job,
)
from loadwright.operators.keys import anti_join_unique, filter_by_key_ranges
from loadwright.plans.runner import JobOutcome, JobRunner
from loadwright.scratch import Scratch
from loadwright.sources.journal import Journal

_OUTCOME_SCHEMA = """
    topic string, partition_no int, msg_offset bigint, msg_key string, run_id string,
    process_id string, status string, steps_done int, rows_loaded bigint, error string
"""
_RECORD_KEY_COLUMNS = [*RECORD_ID_COLUMNS, "topic"]


class HandledJob(NamedTuple):
    """A job's outcome, with a label identifying where its spec came from."""

    origin: str
    outcome: JobOutcome


class Dispatcher:
    """Tracks processed records in a durable journal, making redeliveries and replays idempotent."""

    def __init__(self, folder: Folder):
        self._handled = Journal(folder, _OUTCOME_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return one row per processed job record."""
        return self._handled.read()

    def dispatch(
        self, records: DataFrame, runner: JobRunner, deduplicate_by_key: bool = False
    ) -> Iterator[HandledJob]:
        """Run new jobs sequentially in partition and offset order, yielding each as it finishes.

        Only the specs of pending jobs are fetched to the driver, one partition at a time. The data they
        load stays on the cluster.
        """
        jobs = first_per_key(records) if deduplicate_by_key else records.where(is_job())
        unique_jobs = jobs.select(
            *_RECORD_KEY_COLUMNS, "msg_key", "msg_value"
        ).dropDuplicates(_RECORD_KEY_COLUMNS)
        pending = anti_join_unique(
            unique_jobs,
            filter_by_key_ranges(self.outcomes(), jobs, RECORD_ID_COLUMNS),
            _RECORD_KEY_COLUMNS,
        )
        with Scratch(records.sparkSession, "waiting-jobs") as scratch:
            for job in (
                scratch.keep(pending)
                .rows.orderBy(*_RECORD_KEY_COLUMNS)
                .toLocalIterator()
            ):
                yield self._run(job, runner)

    def _run(self, job: Row, runner: JobRunner) -> HandledJob:
        record_id = f"{job.partition_no}-{job.msg_offset}-{quote(job.topic, safe='')}"
        origin = f"{job.topic} partition {job.partition_no} offset {job.msg_offset}"
        if runner.is_stopping():
            raise ShutdownError(f"the job at {origin} is left for the next start")
        outcome = runner.run(
            job.msg_value, job_id=f"{self._handled.folder.path}/{record_id}"
        )
        entry = {
            **job.asDict(),
            "run_id": outcome.run_id,
            "process_id": outcome.process_id,
            "status": outcome.status,
            "steps_done": len(outcome.steps),
            "rows_loaded": sum(step.rows_fetched for step in outcome.steps),
            "error": outcome.error,
        }
        self._handled.append([entry])
        return HandledJob(origin, outcome)
