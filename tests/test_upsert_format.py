"""Tests for the ``upsert`` output format, using a SQLite database file."""

import sqlite3

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from loadwright import Profile, SettingsError
from loadwright.jobs.workspace import read_table
from loadwright.sources.python_clients import PythonClient

SCHEMA = "sk int, id int, name string"


def upsert(df: DataFrame, table: str = "accounts", keys: str = "ID") -> None:
    df.coalesce(3).write.format("upsert").options(
        table=table, keys=keys, auto_increment="sk"
    ).save(mode="append")


def test_client_uses_url_and_credentials_from_profile():
    # These are dummy credentials for testing.
    client = PythonClient.of(
        Profile("p", "jdbc:postgresql://db.example:5433/mart", user="u", password="w")
    )
    assert client.module == "psycopg"
    assert client.arguments == {
        "dbname": "mart",
        "host": "db.example",
        "port": 5433,
        "user": "u",
        "password": "w",
    }
    with pytest.raises(SettingsError, match="client-option"):
        PythonClient.of(Profile("p", "jdbc:mysql://db.example/mart?useSSL=true"))
