"""Streaming service that consumes the control topic and runs each incoming job spec."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadwright.loader import Loader
from loadwright.plans.runner import JobRunner
from loadwright.session import has_stopped
from loadwright.streaming.batches import for_each_batch
from loadwright.streaming.topic import read_topic_stream

DEFAULT_BATCH_MINUTES = 1.0

_logger = logging.getLogger(__name__)


def start_service(loader: Loader, until_caught_up: bool = False) -> StreamingQuery:
    """Start the service using the loader's settings.

    A failed job is logged and does not block later jobs. The service is safe to stop at any time:
    on restart it skips records that were already processed and resumes any interrupted job.
    """
    settings = loader.settings
    checkpoint = loader.checkpoint("service")
    minutes = (
        None
        if until_caught_up
        else settings.number("poll.duration.mns", DEFAULT_BATCH_MINUTES)
    )
    query: StreamingQuery | None = None

    def is_stopping() -> bool:
        return has_stopped(loader.spark) or (query is not None and not query.isActive)

    def run_jobs(batch_df: DataFrame, batch_id: int) -> None:
        runner = JobRunner(loader.connections, loader.log, is_stopping)
        for job in loader.dispatcher.dispatch(
            batch_df, runner, settings.is_on("first.record.per.key")
        ):
            _logger.info(
                "batch %d: the job at %s %s", batch_id, job.origin, job.outcome.status
            )

    query = for_each_batch(
        read_topic_stream(loader.spark, settings, checkpoint),
        run_jobs,
        checkpoint,
        minutes,
    )
    return query


def serve(loader: Loader, until_caught_up: bool = False) -> None:
    """Start the service and block until it terminates."""
    start_service(loader, until_caught_up).awaitTermination()
