"""The process log: a line-by-line record of each job run, written as the run progresses."""

import logging
import uuid
from collections.abc import Callable
from contextlib import closing
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from loadwright.folders import Folder
from loadwright.functions.log_lines import MESSAGE_TEMPLATES
from loadwright.sources.jdbc.connection import JdbcConnection
from loadwright.sources.journal import Journal

LINE_SCHEMA = "process_id string, log_text string, as_on timestamp_ntz"
_DETAILS_SCHEMA = "run_id string, line_no int, kind string, step int, row_count bigint"
# These are immediately followed by another line, so they are buffered and written to the same file.
_TRANSIENT_KINDS = {"start", "build", "count", "empty"}

_logger = logging.getLogger(__name__)

type Lines = list[dict[str, Any]]


class ProcessLog:
    """A Parquet folder of log lines, which can be read as a table or as a stream."""

    def __init__(self, folder: Folder, copy_to: Callable[[Lines], None] | None = None):
        self.folder = folder
        self._journal = Journal(folder, f"{LINE_SCHEMA}, {_DETAILS_SCHEMA}")
        self._copy_to = copy_to

    def open_run(self, process_id: str | None) -> "RunLog":
        """Create the log for a new run."""
        return RunLog(process_id, self._append)

    def read(self) -> DataFrame:
        """Return all log lines: process id, text and UTC timestamp, plus the details as structured columns."""
        return self._journal.read()

    def _append(self, lines: Lines) -> None:
        self._journal.append(lines)
        if self._copy_to:
            try:
                self._copy_to(lines)
            except Exception:
                _logger.exception(
                    "log lines are stored in %s but could not be copied",
                    self.folder.path,
                )


class RunLog:
    """The log of a single run. Buffered lines are flushed before any long-running operation starts."""

    def __init__(self, process_id: str | None, sink: Callable[[Lines], None]):
        self.process_id = process_id
        self.run_id = uuid.uuid4().hex
        self._store = sink
        self._waiting: Lines = []
        self._line_no = 0

    def note(self, kind: str, **details: Any) -> None:
        """Log a line by formatting the ``MESSAGE_TEMPLATES`` entry for ``kind`` with ``details``."""
        message = MESSAGE_TEMPLATES[kind].format(**details)
        _logger.info("process %s: %s", self.process_id, message)
        self._line_no += 1
        self._waiting.append(
            {
                "process_id": self.process_id,
                "log_text": message,
                "as_on": datetime.now(UTC).replace(tzinfo=None),
                "run_id": self.run_id,
                "line_no": self._line_no,
                "kind": kind,
                "step": details.get("step"),
                "row_count": details.get("row_count"),
            }
        )
        if kind not in _TRANSIENT_KINDS:
            self._store(self._waiting)
            self._waiting = []


def make_database_sink(
    connection: JdbcConnection, table: str, columns: str
) -> Callable[[Lines], None]:
    """Return a sink that inserts log lines into a table with three ``columns``: process id, text and timestamp."""

    def insert(lines: Lines) -> None:
        with closing(connection), connection.transaction():
            for line in lines:
                values = line["process_id"] or "", line["log_text"], line["as_on"]
                connection.change(
                    f"INSERT INTO {table} ({columns}) VALUES (?, ?, ?)", *values
                )

    return insert
