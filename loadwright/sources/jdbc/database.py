"""A store backed by a JDBC database. Queries and statements are passed through as written."""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadwright.folders import Folder
from loadwright.sources.jdbc.connection import JdbcConnection
from loadwright.sources.jdbc.scan import scan
from loadwright.sources.jdbc.table import DatabaseTable
from loadwright.sources.profiles import Profile
from loadwright.sources.sql_text import mask_literals
from loadwright.sources.store import Split, Store

RECEIPTS_TABLE = "loadwright_receipts"

_DML_PATTERN = re.compile(
    r"\s*(INSERT|UPDATE|DELETE|MERGE|REPLACE|WITH)\b", re.IGNORECASE
)


class Database:
    """The JDBC store for one connection profile. See ``Store`` for the interface that loads use.

    Idempotency records (receipts) are stored in the database unless ``receipts_dir`` is given.
    """

    def __init__(
        self, spark: SparkSession, profile: Profile, receipts_dir: Folder | None = None
    ):
        self.connection = JdbcConnection(spark, profile)
        self._receipts = receipts_dir

    def exists(self, name: str) -> bool:
        return self.connection.has_table(name)

    def read(self, name: str) -> DataFrame:
        return self.query(f"SELECT * FROM {name}")

    def table(self, name: str) -> DatabaseTable:
        return DatabaseTable(name, self.connection)

    def query(self, sql: str, split: Split | None = None) -> DataFrame:
        return scan(self.connection, sql, split)

    def execute(self, statement: str) -> None:
        """Execute a statement. Only DML starts a transaction, since maintenance commands often can't run in one."""
        if _DML_PATTERN.match(mask_literals(statement)):
            self.connection.change(statement)
        else:
            self.connection.run(statement)

    def execute_leading(self, statements: Sequence[str]) -> int:
        self.execute(statements[0])
        return 1

    def once[T](self, idempotency_key: str, action: Callable[[Store], T]) -> T:
        """Run ``action`` once per idempotency key, returning the recorded result on later calls.

        By default, the receipt is a row committed in the same transaction as the action's changes.
        A file-based receipt is written after the changes, so a crash in between repeats the action.
        """
        if self._receipts is not None:
            if not self._receipts.has(idempotency_key):
                self._receipts.write(idempotency_key, json.dumps(action(self)).encode())
            return json.loads(self._receipts.read(idempotency_key))
        table = self._receipts_table()
        if receipt_rows := self.connection.fetch(
            f"SELECT outcome FROM {table} WHERE receipt = ?", idempotency_key
        ):
            return json.loads(receipt_rows[0][0])
        with self.connection.transaction():
            result = action(self)
            self.connection.change(
                f"INSERT INTO {table} VALUES (?, ?)",
                idempotency_key,
                json.dumps(result),
            )
        return result

    def close(self) -> None:
        self.connection.close()

    def _receipts_table(self) -> str:
        table = self.connection.profile.full_name(RECEIPTS_TABLE)
        if not self.exists(table):
            self.connection.run(
                f"CREATE TABLE {table} (receipt VARCHAR(64) NOT NULL PRIMARY KEY, outcome VARCHAR(1000))"
            )
        return table
