"""A direct JDBC connection for statements that Spark's JDBC data source can't execute."""

from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from datetime import date

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loadwright.errors import SettingsError
from loadwright.sources.jdbc.dialects import get_dialect
from loadwright.sources.profiles import Profile

# SQLSTATEs that indicate an unknown table or schema.
_UNKNOWN_TABLE_SQLSTATES = {
    "42S02",
    "42P01",
    "3F000",
    "42X05",
    "42Y07",
    "42704",
    "S0002",
}
# Oracle and MySQL report the generic SQLSTATE 42000 with one of these vendor error codes.
_UNKNOWN_TABLE_ERROR_CODES = {942, 1049}


def is_unknown_table_error(sql_state: str | None, error_code: int) -> bool:
    """Return whether an error indicates a missing table, as opposed to insufficient privileges."""
    return sql_state in _UNKNOWN_TABLE_SQLSTATES or (
        sql_state == "42000" and error_code in _UNKNOWN_TABLE_ERROR_CODES
    )


class JdbcConnection:
    """A JDBC connection opened lazily in the Spark driver's JVM, so no Python database client is needed."""

    def __init__(self, spark: SparkSession, profile: Profile):
        self.spark = spark
        self.profile = profile
        self.dialect = get_dialect(profile)
        self._jvm = spark._jvm
        self._open = None
        self._afterwards: ExitStack | None = None

    @property
    def _connection(self):
        if self._open is None:
            self._open = self._connect()
        return self._open

    def _connect(self):
        driver_class = getattr(self._jvm, self.profile.driver_class)
        if not isinstance(driver_class, JavaClass):
            raise SettingsError(
                f"profile {self.profile.name}: {self.profile.driver_class} is in none of Spark's jars"
            )
        properties = self._jvm.java.util.Properties()
        properties.update(self.profile.login)
        if (connection := driver_class().connect(self.profile.url, properties)) is None:
            raise SettingsError(
                f"profile {self.profile.name}: {self.profile.driver_class} doesn't accept the URL"
            )
        return connection

    def close(self) -> None:
        """Close the connection if it is open."""
        connection, self._open = self._open, None
        if connection is not None:
            connection.close()

    def quote(self, identifier: str) -> str:
        """Quote and escape an identifier for this database."""
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. If it doesn't, some databases abort the open transaction."""
        try:
            self.fetch(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if is_unknown_table_error(
                error.java_exception.getSQLState(), error.java_exception.getErrorCode()
            ):
                return False
            raise
        return True

    def fetch(self, sql: str, *parameters: object) -> list[tuple[str | None, ...]]:
        """Run a query and return all rows, with values as strings. Intended for small result sets."""
        with self._prepared(sql, parameters) as statement:
            result_set = statement.executeQuery()
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(result_set.getString(i) for i in column_indexes)
                for _ in iter(result_set.next, False)
            ]

    def count(self, source: str) -> int:
        """Count the rows in a table or an aliased subquery."""
        ((row_count,),) = self.fetch(f"SELECT COUNT(*) FROM {source}")
        return int(row_count)

    def run(self, sql: str) -> None:
        """Execute a statement verbatim. It autocommits unless a transaction has begun."""
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def change(self, sql: str, *parameters: object) -> int:
        """Execute DML in the enclosing transaction, or in a new one, and return the affected row count."""
        with self.transaction():
            self._connection.setAutoCommit(False)
            with self._prepared(sql, parameters) as statement:
                statement.execute()
                return statement.getUpdateCount()

    @contextmanager
    def transaction(self) -> Iterator[ExitStack]:
        """Commit the block's changes atomically. Callbacks on the yielded stack run after commit or rollback.

        The database transaction doesn't begin until the first ``change`` call, so tables that must
        be visible to other connections can still be created before then.
        """
        if self._afterwards is not None:
            yield self._afterwards
            return
        try:
            with ExitStack() as self._afterwards:
                try:
                    yield self._afterwards
                    if not self._connection.getAutoCommit():
                        self._connection.commit()
                finally:
                    self._leave_transaction()
        finally:
            self._afterwards = None

    def _leave_transaction(self) -> None:
        """Roll back uncommitted changes and restore autocommit. A dropped connection is reopened on next use."""
        if self._open is None or self._open.isClosed():
            self._open = None
        elif not self._open.getAutoCommit():
            self._open.rollback()
            self._open.setAutoCommit(True)

    @contextmanager
    def _prepared(self, sql: str, parameters: tuple[object, ...]) -> Iterator:
        with closing(self._connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(parameters, start=1):
                if type(value) is date:
                    value = self._jvm.java.sql.Date.valueOf(value.isoformat())
                statement.setObject(index, value)
            yield statement
