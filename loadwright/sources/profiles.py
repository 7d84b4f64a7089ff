"""Named connection profiles that job specs use to reference their sources and targets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from loadwright.errors import SpecError
from loadwright.operators.spec_grammar import (
    FAMILIES,
    OTHER_FAMILY,
    QUALIFIED_NAME_FAMILY,
)

# A profile with this URL refers to the loader's lake instead of a JDBC database.
LAKE_URL = "lake"

DEFAULT_CONNECTIONS = 8

_JDBC_DEFAULTS = {
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}


@dataclass(frozen=True)
class Profile:
    """Connection settings for a database.

    * ``connections`` is the maximum number of concurrent connections per read or write.
    * ``parallel_reads`` makes a step read over multiple connections even if its spec doesn't request it.
    * ``insert_only`` is for accounts with only SELECT and INSERT privileges. Nothing is created or dropped.
    * If ``spec_modes`` is false, the database family determines the write mode and the spec's mode is ignored.
    * ``options`` (e.g. ``fetchsize``) are passed to Spark's JDBC source, and ``client_options`` to a Python client.
    """

    name: str
    url: str = field(repr=False)
    driver_class: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    database: str | None = None
    stated_family: str | None = None
    connections: int = DEFAULT_CONNECTIONS
    parallel_reads: bool = True
    insert_only: bool = False
    spec_modes: bool = True
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def family(self) -> str:
        """The database family, which determines a step's default write mode."""
        hint = self.stated_family or self.driver_class or ""
        return next((family for family in FAMILIES if family in hint), OTHER_FAMILY)

    @property
    def login(self) -> dict[str, str]:
        """The JDBC connection properties."""
        properties = {"user": self.user, "password": self.password, **self.options}
        return {name: value for name, value in properties.items() if value is not None}

    @property
    def spark_options(self) -> dict[str, str]:
        """The options for Spark's JDBC source."""
        return {
            "driver": self.driver_class,
            "numPartitions": str(self.connections),
            **_JDBC_DEFAULTS,
            **self.login,
        }

    def full_name(self, table: str) -> str:
        """Return the table name to write to, qualified with the database name for the MySQL family."""
        if self.family != QUALIFIED_NAME_FAMILY:
            return table
        if self.database is None:
            raise SpecError(f"profile {self.name} needs a database name")
        return f"{self.database}.{table}"
