"""Build the loader and its components from settings."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadwright.errors import SpecError
from loadwright.folders import Folder
from loadwright.plans.dispatcher import Dispatcher, HandledJob
from loadwright.plans.process_log import ProcessLog, make_database_sink
from loadwright.plans.runner import JobOutcome, JobRunner
from loadwright.session import has_stopped
from loadwright.settings import Settings
from loadwright.sources.connections import Connections
from loadwright.sources.jdbc.connection import JdbcConnection
from loadwright.sources.lake import Lake
from loadwright.sources.upsert_format import register_upsert_format

DEFAULT_DATABASE = "loadwright"


class Loader:
    """Runs job specs. All state is stored under the directory set by ``work.folder``:

    * ``lake``: table data for the profiles whose URL is ``lake``;
    * ``process_log``: job logs;
    * ``handled``: the outcome of each control record;
    * ``checkpoints``: streaming checkpoints.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.folder = Folder(spark, settings.require("work.folder"))
        database = settings.get("lake.database", DEFAULT_DATABASE)
        self.lake = Lake(
            spark, database, f"{self.folder.path}/lake", settings.names("lake.aliases")
        )
        self.connections = Connections(settings.profiles(), self.lake)
        self.log = self._open_log()
        self.dispatcher = Dispatcher(self.folder / "handled")
        self._runner = JobRunner(
            self.connections, self.log, partial(has_stopped, spark)
        )
        self._attach_tables()
        if profile := settings.get("upsert.profile"):
            register_upsert_format(spark, self.connections.profile(profile))

    def run(
        self, spec: str | Mapping[str, object], count_targets: bool = False
    ) -> JobOutcome:
        """Run one spec, given as a JSON string or a mapping. See ``JobRunner`` for ``count_targets``."""
        runner = replace(self._runner, count_targets=count_targets)
        return runner.run(spec if isinstance(spec, str) else json.dumps(spec))

    def run_files(self, paths: Iterable[str]) -> list[HandledJob]:
        """Run one spec from each JSON file, in the order given, and return the jobs that failed.

        All files are read first, so a mistyped path doesn't leave a backfill half done.
        """
        try:
            specs = [
                (path, Path(path).read_text(encoding="utf-8-sig")) for path in paths
            ]
        except (OSError, UnicodeError) as error:
            raise SpecError(f"can't read a spec file: {error}") from error
        return _get_failed_jobs(
            HandledJob(path, self.run(spec_json)) for path, spec_json in specs
        )

    def run_records(self, records: DataFrame) -> list[HandledJob]:
        """Run the unprocessed jobs in a DataFrame of control records and return those that failed."""
        return _get_failed_jobs(self.dispatcher.dispatch(records, self._runner))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.folder.path}/checkpoints/{stream_name}"

    def _open_log(self) -> ProcessLog:
        database_sink = None
        if profile := self.settings.get("log.profile"):
            connection = JdbcConnection(self.spark, self.connections.profile(profile))
            columns = self.settings.get("log.columns", "process_id, log_text, as_on")
            database_sink = make_database_sink(
                connection, self.settings.require("log.table"), columns
            )
        return ProcessLog(self.folder / "process_log", database_sink)

    def _attach_tables(self) -> None:
        for table, path in self.settings.under("lake.table.").items():
            if not self.lake.exists(table):
                auto_increment_col = self.settings.get(f"lake.auto-increment.{table}")
                self.lake.attach(
                    table,
                    path,
                    auto_increment_col,
                    self.settings.names(f"lake.partition-by.{table}"),
                )


def _get_failed_jobs(jobs: Iterable[HandledJob]) -> list[HandledJob]:
    return [job for job in jobs if job.outcome.error is not None]
