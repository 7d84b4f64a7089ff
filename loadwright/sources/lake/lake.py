"""A store backed by a single Spark catalog database, using the Spark SQL dialect."""

import copy
import json
import re
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import reduce
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadwright.errors import SettingsError, TableError
from loadwright.folders import Folder, ManagedFolder
from loadwright.functions.columns import any_of, literal, quoted
from loadwright.operators import merge
from loadwright.sources.lake.catalog import TableLayout, StagedCommit, attach_files
from loadwright.sources.lake.statements import (
    RowChange,
    leading_changes,
    read_row_change,
    written_tables,
)
from loadwright.sources.lake.table import LakeTable
from loadwright.sources.sql_text import replace_qualifier, strip_terminator
from loadwright.sources.store import Split, resolve_column_names

# The current database is session-wide state, so streaming threads would race to set it without this lock.
_CURRENT_DATABASE_LOCK = threading.RLock()


class Lake:
    """A store that resolves unqualified table names in ``database``; see ``Store`` for the interface loads use.

    Data is written under ``folder``. The names in ``aliases`` also resolve to this database,
    so specs written for other databases can be tested here. Each table should have only one
    writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        folder: str,
        aliases: Iterable[str] = (),
    ):
        self.spark = spark
        self.database = database
        self._aliases = list(aliases)
        root = Folder(spark, folder)
        self._staging = ManagedFolder(root, "loads")
        self.receipts = root / "load-receipts"
        self._superseded: dict[str, list[Folder]] = {}
        self._on_staged: Callable[[StagedCommit], None] = self._publish
        if any(root.names()) and not spark.catalog.databaseExists(quoted(database)):
            raise SettingsError(
                f"{root.path} holds a lake, but Spark's catalog has no database {database}."
                " Tables outlive a session only in a lasting metastore."
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(root.path)}"
        )

    def attach(
        self,
        name: str,
        path: str,
        auto_increment: str | None = None,
        partitioned_by: Sequence[str] = (),
    ) -> None:
        """Register a Parquet file or folder as a copy-on-write table, leaving the source files unmodified.

        A write copies the partitions it affects. Unpartitioned files are copied in full on the first write and
        partitioned by ``partitioned_by``. As in any Spark table, the partition columns come last.
        """
        managed_folder = ManagedFolder(self._staging, "attached")
        attach_files(
            self._qualified(name),
            Folder(self.spark, path),
            managed_folder,
            partitioned_by,
            auto_increment,
        )

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def table(self, name: str) -> LakeTable:
        return LakeTable(self._qualified(name), self._staging, self._on_staged)

    def query(self, sql: str, split: Split | None = None) -> DataFrame:
        """Run a Spark SQL query. ``split`` is ignored because Spark partitions file scans automatically."""
        with self._as_current():
            return self.spark.sql(
                f"SELECT * FROM ({self._without_aliases(strip_terminator(sql))}\n)"
            )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, even if it is empty, and return the saved table as a DataFrame."""
        table = self.table(name)
        with table.fetch(df) as extract:
            table.overwrite(extract)
        return self.read(name)

    def execute(self, statement: str) -> None:
        """Run DML on Parquet tables as staged writes, and pass all other statements through to Spark SQL."""
        statement = self._without_aliases(statement)
        change = read_row_change(statement)
        if (
            change is None
            or not TableLayout.of(self.spark, self._qualified(change.table)).takes_files
        ):
            for name in filter(self.exists, written_tables(statement)):
                if TableLayout.of(self.spark, self._qualified(name)).attached:
                    LakeTable(
                        self._qualified(name), self._staging, self._publish
                    ).detach()
            with self._as_current():
                self.spark.sql(statement)
        elif change.verb == "insert":
            self._insert(change)
        elif change.verb == "update" or change.condition:
            self._update_or_delete([change])
        else:
            self.table(change.table).truncate()

    def execute_leading(self, statements: Sequence[str]) -> int:
        """Execute one or more leading statements and return how many ran.

        Consecutive updates and deletes on the same table are batched into one rewrite. A failed rewrite changes
        nothing; the first statement then runs alone, so any error is attributed to the right statement.
        """
        commits, executed_count = [], 0
        with suppress(PySparkException, Py4JJavaError, TableError):
            if (
                len(changes := leading_changes(map(self._without_aliases, statements)))
                > 1
            ):
                self._staging_only(commits)._update_or_delete(changes)
                executed_count = len(changes)
        for commit in commits:
            self._on_staged(commit)
        if not executed_count:
            self.execute(statements[0])
        return executed_count or 1

    def once[T](self, idempotency_key: str, action: Callable[[Self], T]) -> T:
        """Run ``action`` idempotently, committing its staged writes only after a write-ahead log records them."""
        pending_file = f"{idempotency_key}.pending"
        if not self.receipts.has(idempotency_key):
            if not self.receipts.has(pending_file):
                deferred_commits = []
                result = action(self._staging_only(deferred_commits))
                self.receipts.write(
                    pending_file,
                    json.dumps(
                        {"result": result, "publications": deferred_commits}
                    ).encode(),
                )
            for table, staged, replaced in json.loads(self.receipts.read(pending_file))[
                "publications"
            ]:
                self._publish(
                    StagedCommit(
                        table, staged, [tuple(partition) for partition in replaced]
                    )
                )
            self.receipts.rename(pending_file, idempotency_key)
        return json.loads(self.receipts.read(idempotency_key))["result"]

    def close(self) -> None:
        """Do nothing, since there is no connection to close."""

    def _staging_only(self, deferred_commits: list[StagedCommit]) -> Self:
        """Return a copy of this lake that collects writes in ``deferred_commits`` instead of committing them."""
        lake = copy.copy(self)
        lake._on_staged = deferred_commits.append
        return lake

    def _insert(self, change: RowChange) -> None:
        table = self.table(change.table)
        column_names = (
            resolve_column_names(table.rows.schema, change.columns)
            or table.rows.columns
        )
        with table.fetch(self.query(change.query).toDF(*column_names)) as extract:
            table.append(extract)

    def _update_or_delete(self, changes: Sequence[RowChange]) -> None:
        """Apply updates and deletes in order in a single rewrite.

        A row keeps its stored values until a statement first matches it, so one scan finds all affected rows.
        """
        table = self.table(changes[0].table)
        alias = changes[0].alias

        def build_predicate(change: RowChange) -> Column:
            return expr(change.condition or "true")

        def apply_alias(df: DataFrame) -> DataFrame:
            return df.alias(alias) if alias else df

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            with self._as_current():
                return apply_alias(df).where(any_of(map(build_predicate, changes)))

        def apply_change(df: DataFrame, change: RowChange) -> DataFrame:
            target_columns = resolve_column_names(df.schema, list(change.assignments))
            assignments = dict(
                zip(target_columns, map(expr, change.assignments.values()), strict=True)
            )
            with self._as_current():
                if change.verb == "update":
                    return merge.update_where(
                        apply_alias(df), build_predicate(change), assignments
                    )
                return merge.delete_where(apply_alias(df), build_predicate(change))

        requires_join = not all(change.is_row_by_row for change in changes)
        table.rewrite(
            filter_affected_rows,
            lambda df: reduce(apply_change, changes, df),
            requires_join,
        )

    def _publish(self, commit: StagedCommit) -> None:
        """Apply a commit. Superseded managed folders remain for in-flight queries until the table's next commit."""
        staged_folders = [Folder(self.spark, path) for path in commit.staged]
        unused_folders = TableLayout.of(self.spark, commit.table).publish(
            staged_folders, commit.replaced
        )
        for folder in self._superseded.get(commit.table, ()):
            self._staging.remove_if_inside(folder)
        self._superseded[commit.table] = unused_folders

    def _qualified(self, name: str) -> str:
        if not re.fullmatch(r"(`?\w+`?\.){0,2}`?\w+`?", name):
            raise TableError(f"{name!r} is not a table name")
        parts = self._without_aliases(name).replace("`", "").lower().split(".")
        return ".".join(
            map(quoted, parts if len(parts) > 1 else [self.database, *parts])
        )

    def _without_aliases(self, sql: str) -> str:
        quoted_db = quoted(self.database)
        table_exists = self.spark.catalog.tableExists
        return replace_qualifier(
            sql,
            self._aliases,
            quoted_db,
            lambda name: table_exists(f"{quoted_db}.{quoted(name)}"),
        )

    @contextmanager
    def _as_current(self) -> Iterator[None]:
        with _CURRENT_DATABASE_LOCK:
            previous_db = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(self.database)
            try:
                yield
            finally:
                self.spark.catalog.setCurrentDatabase(previous_db)
