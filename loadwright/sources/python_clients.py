"""DB-API clients for connecting to a profile's database from Python tasks, where JDBC is unavailable."""

import importlib
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any, Self
from urllib.parse import urlsplit

from loadwright.errors import SettingsError
from loadwright.sources.jdbc.dialects import Dialect, MySqlDialect, PostgresDialect
from loadwright.sources.profiles import Profile

# Placeholder template for each DB-API paramstyle; ``place`` is the 1-based parameter position.
_PARAMSTYLE_PLACEHOLDERS = {
    "qmark": "?",
    "format": "%s",
    "pyformat": "%s",
    "numeric": ":{place}",
    "named": ":{place}",
}
# SQLite allows one writer at a time, so other writers wait up to this long for the lock.
_SQLITE_TIMEOUT_SECONDS = 600


@dataclass(frozen=True)
class PythonClient:
    """A DB-API module installed on the executors, with its ``connect`` arguments and SQL dialect."""

    module: str
    arguments: dict[str, Any] = field(repr=False)
    dialect: Dialect
    quote_mark: str = '"'

    @classmethod
    def of(cls, profile: Profile) -> Self:
        """Create a client from the profile's JDBC URL and credentials."""
        _, scheme, address = (*profile.url.split(":", 2), "", "")[:3]
        client_options = dict(profile.client_options)
        if scheme == "sqlite":
            return cls(
                "sqlite3",
                {"database": address, "timeout": _SQLITE_TIMEOUT_SECONDS},
                PostgresDialect(),
            )
        credentials = {"user": profile.user, "password": profile.password}
        if scheme == "oracle":
            return cls(
                "oracledb",
                {"dsn": address.partition("@")[2], **credentials, **client_options},
                Dialect(),
            )
        if scheme not in ("postgresql", "mysql", "mariadb"):
            raise SettingsError(
                f"profile {profile.name}: no Python client is known for its kind of database"
            )
        url = urlsplit(address)
        if url.query and not client_options:
            raise SettingsError(
                f"profile {profile.name}: restate the URL's parameters as client-option settings"
            )
        connect_args = {
            "host": url.hostname,
            **({"port": url.port} if url.port else {}),
            **credentials,
            **client_options,
        }
        if scheme == "postgresql":
            return cls(
                "psycopg", {"dbname": url.path[1:], **connect_args}, PostgresDialect()
            )
        return cls(
            "pymysql",
            {"database": url.path[1:] or None, **connect_args},
            MySqlDialect(),
            "`",
        )

    def quote(self, name: str) -> str:
        """Quote ``name`` as an identifier for this database."""
        return (
            self.quote_mark
            + name.replace(self.quote_mark, self.quote_mark * 2)
            + self.quote_mark
        )

    def markers(self, count: int) -> str:
        """Return ``count`` comma-separated parameter placeholders."""
        placeholder = _PARAMSTYLE_PLACEHOLDERS[
            importlib.import_module(self.module).paramstyle
        ]
        return ", ".join(
            placeholder.format(place=position) for position in range(1, count + 1)
        )

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a cursor on a new connection and commit on success. Closing rolls back uncommitted changes."""
        with closing(
            importlib.import_module(self.module).connect(**self.arguments)
        ) as connection:
            yield connection.cursor()
            connection.commit()
