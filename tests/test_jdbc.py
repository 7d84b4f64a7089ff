"""Tests for JDBC reads and writes, using embedded databases."""

import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal
from itertools import product

import duckdb
import pytest

from loadwright import Database, Profile, SettingsError
from loadwright.sources.jdbc.connection import is_unknown_table_error
from loadwright.sources.jdbc.dialects import (
    Dialect,
    MySqlDialect,
    PostgresDialect,
    Transfer,
)
from loadwright.sources.jdbc.scan import build_partition_predicates
from tests.helpers import row_multiset, step

TRANSFER = Transfer("t", "staged", ["id", "name"])


def test_every_row_matches_exactly_one_partition():
    values = ["NULL", "-1", "0", "1", "2", "3"]
    boundaries = [
        (Decimal(0), Decimal(1)),
        (Decimal(0), None),
        (Decimal(2), Decimal(2)),
        (None, Decimal(1)),
        (None, None),
    ]
    predicates = ", ".join(build_partition_predicates(["a", "b"], boundaries))
    with closing(sqlite3.connect(":memory:")) as connection:
        for a, b in product(values, values):
            matches = connection.execute(
                f"SELECT {predicates} FROM (SELECT {a} AS a, {b} AS b)"
            ).fetchone()
            assert sorted(matches) == [0] * len(boundaries) + [1]


@pytest.mark.parametrize("collation", ["BINARY", "NOCASE", "RTRIM"])
def test_every_string_matches_exactly_one_partition_in_any_collation(collation):
    predicates = ", ".join(
        build_partition_predicates(["a"], [("B",), ("Z",), ("a",), ("it's",)])
    )
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(f"CREATE TABLE t (a TEXT COLLATE {collation})")
        connection.executemany(
            "INSERT INTO t VALUES (?)",
            zip([None, "", "A", "a ", "b", "B", "Y", "it's", "z", "é"]),
        )
        assert all(
            sorted(matches) == [0, 0, 0, 0, 1]
            for matches in connection.execute(f"SELECT {predicates} FROM t")
        )


@pytest.mark.parametrize(
    ("jdbc_class", "complaint"),
    [
        ("example.Absent", "none of Spark's jars"),
        ("org.apache.derby.jdbc.EmbeddedDriver", "URL"),
    ],
)
def test_connection_failure_reports_cause(spark, jdbc_class, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Database(spark, Profile("p", "jdbc:example:nowhere", jdbc_class)).exists("t")


@pytest.mark.parametrize(
    "dialect", [Dialect(), PostgresDialect()], ids=["standard", "postgres"]
)
def test_upsert_updates_and_inserts_on_compatible_database(dialect):
    with duckdb.connect() as connection:
        connection.sql(
            "CREATE TABLE t (id INT UNIQUE, name TEXT, note TEXT); INSERT INTO t VALUES (1, 'old', 'kept')"
        )
        connection.sql(dialect.create_staging("staged", "t", ["id", "name"]))
        connection.sql(
            "INSERT INTO staged VALUES (1, NULL), (2, 'new'), (NULL, 'keyless')"
        )
        for statement in dialect.upsert(TRANSFER, ["id"]):
            connection.sql(statement)
        actual = connection.sql("FROM t").fetchall()
    assert row_multiset(actual) == row_multiset(
        [(1, None, "kept"), (2, "new", None), (None, "keyless", None)]
    )


def test_mysql_upsert_uses_on_duplicate_key_update():
    assert MySqlDialect().upsert(TRANSFER, ["id"]) == [
        "INSERT INTO t (id, name) SELECT staged.id, staged.name FROM staged"
        " ON DUPLICATE KEY UPDATE t.id = staged.id, t.name = staged.name"
    ]


@pytest.mark.parametrize(
    ("state", "code", "is_unknown"),
    [
        ("42P01", 0, True),
        ("42000", 942, True),
        ("42501", 0, False),
        ("42000", 1142, False),
        (None, 0, False),
    ],
)
def test_distinguishes_access_denied_from_missing_table(state, code, is_unknown):
    assert is_unknown_table_error(state, code) == is_unknown
