"""Shared fixtures: a local Spark session, scratch space, shuffle settings and an empty lake."""

import os
import uuid

import pytest

from loadwright import Lake
from loadwright.scratch import Scratch
from loadwright.session import build_session
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "loadwright-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def many_partitions(spark):
    """Spread small inputs across many shuffle partitions to simulate a large table."""
    overrides = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "lake"), aliases=["mart_db"]
    )
