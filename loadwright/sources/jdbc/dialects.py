"""Dialect-specific SQL for loading a target table from a staging table. Column names must already be quoted."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from loadwright.sources.profiles import Profile

STAGING_PREFIX = "loadwright_stg_"


def make_staging_name(table: str) -> str:
    """Generate a unique staging table name in the same schema as ``table``."""
    schema, dot, _ = table.rpartition(".")
    return f"{schema}{dot}{STAGING_PREFIX}{uuid.uuid4().hex[:15]}"


@dataclass(frozen=True)
class Transfer:
    """A transfer of rows from ``staging`` into ``table``. ``texts`` is the string-typed subset of ``columns``.

    If ``query`` is set, the rows come from that subquery and ``staging`` is only its alias.
    """

    table: str
    staging: str
    columns: Sequence[str]
    texts: Collection[str] = ()
    query: str | None = None

    @property
    def source(self) -> str:
        """The staging table or aliased subquery to select from."""
        return f"({self.query}) {self.staging}" if self.query else self.staging

    @property
    def names(self) -> str:
        """The comma-separated column names."""
        return ", ".join(self.columns)

    @property
    def values(self) -> str:
        """The comma-separated column names, qualified with ``staging``."""
        return ", ".join(f"{self.staging}.{name}" for name in self.columns)


class Dialect:
    """The standard SQL dialect, also used for Oracle."""

    # SQL type for string columns in new tables, when Spark's default mapping is unsuitable.
    text_type: str | None = None
    # Maximum length of a staged string the database can compare, in UTF-16 code units. None means no limit.
    longest_comparable: int | None = None

    def create_staging(
        self, staging_table: str, target_table: str, columns: Sequence[str]
    ) -> str | None:
        """Return DDL for a staging table with the target's column types, or None to let Spark create it."""
        return f"CREATE TABLE {staging_table} AS SELECT {', '.join(columns)} FROM {target_table} WHERE 1 = 0"

    def insert(self, transfer: Transfer) -> str:
        """Return SQL that inserts all staged rows into the target."""
        return f"INSERT INTO {transfer.table} ({transfer.names}) SELECT {transfer.values} FROM {transfer.source}"

    def delete_slices(self, transfer: Transfer, keys: Sequence[str]) -> str:
        """Return SQL that deletes target rows whose key matches a staged row."""
        join_condition = self._same_key(transfer, keys)
        return f"DELETE FROM {transfer.table} WHERE EXISTS (SELECT 1 FROM {transfer.staging} WHERE {join_condition})"

    def discard_outdated(
        self, transfer: Transfer, keys: Sequence[str], version_column: str
    ) -> str:
        """Return SQL that deletes matched staged rows whose version is null or no higher than the target's."""
        staged_version = self._comparable(transfer, version_column)
        return (
            f"DELETE FROM {transfer.staging} WHERE EXISTS (SELECT 1 FROM {transfer.table} WHERE {self._same_key(transfer, keys)}"
            f" AND ({transfer.table}.{version_column} >= {staged_version} OR {staged_version} IS NULL))"
        )

    def upsert(self, transfer: Transfer, keys: Sequence[str]) -> list[str]:
        """Return statements that upsert the staged rows, which must be unique by key."""
        return [
            f"{self._merge_matches(transfer, keys)} WHEN NOT MATCHED THEN INSERT ({transfer.names}) VALUES ({transfer.values})"
        ]

    def _comparable(self, transfer: Transfer, column: str) -> str:
        return f"{transfer.staging}.{column}"

    def _same_key(self, transfer: Transfer, keys: Sequence[str]) -> str:
        return " AND ".join(
            f"{transfer.table}.{key} = {self._comparable(transfer, key)}"
            for key in keys
        )

    def _merge_matches(self, transfer: Transfer, keys: Sequence[str]) -> str:
        assignments = ", ".join(
            f"{name} = {transfer.staging}.{name}"
            for name in transfer.columns
            if name not in keys
        )
        merge_sql = f"MERGE INTO {transfer.table} USING {transfer.source} ON ({self._same_key(transfer, keys)})"
        return (
            f"{merge_sql} WHEN MATCHED THEN UPDATE SET {assignments}"
            if assignments
            else merge_sql
        )


class MySqlDialect(Dialect):
    """Dialect for MySQL and compatible databases. Upserts detect conflicts through the table's unique index."""

    def upsert(self, transfer: Transfer, keys: Sequence[str]) -> list[str]:
        assignments = ", ".join(
            f"{transfer.table}.{name} = {transfer.staging}.{name}"
            for name in transfer.columns
        )
        return [f"{self.insert(transfer)} ON DUPLICATE KEY UPDATE {assignments}"]


class PostgresDialect(Dialect):
    """Dialect for PostgreSQL and databases with its upsert syntax, such as SQLite. The key needs a unique index."""

    def upsert(self, transfer: Transfer, keys: Sequence[str]) -> list[str]:
        assignments = ", ".join(
            f"{name} = EXCLUDED.{name}" for name in transfer.columns
        )
        return [
            f"{self.insert(transfer)} WHERE 1 = 1 ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {assignments}"
        ]


class DerbyDialect(Dialect):
    """Dialect for Apache Derby. Spark can write null strings only to CLOB columns, which Derby can't compare."""

    longest_comparable = 32672
    text_type = f"VARCHAR({longest_comparable})"

    def create_staging(
        self, staging_table: str, target_table: str, columns: Sequence[str]
    ) -> None:
        return None

    def upsert(self, transfer: Transfer, keys: Sequence[str]) -> list[str]:
        """Use MERGE only for updates, since Derby's MERGE crashes on inserts into a table with an identity column."""
        insert_sql = f"{self.insert(transfer)} WHERE NOT EXISTS (SELECT 1 FROM {transfer.table} WHERE {self._same_key(transfer, keys)})"
        return (
            [insert_sql]
            if set(transfer.columns) == set(keys)
            else [self._merge_matches(transfer, keys), insert_sql]
        )

    def _comparable(self, transfer: Transfer, column: str) -> str:
        staged_column = super()._comparable(transfer, column)
        return (
            f"CAST({staged_column} AS {self.text_type})"
            if column in transfer.texts
            else staged_column
        )


def get_dialect(profile: Profile) -> Dialect:
    """Return the SQL dialect for a profile's database."""
    if profile.url.startswith("jdbc:derby:"):
        return DerbyDialect()
    return {"mysql": MySqlDialect, "postgre": PostgresDialect}.get(
        profile.family, Dialect
    )()
