"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from tests.helpers import session_settings, tables_folder


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return tables_folder("sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def tiny_batches(spark):
    """Split small inputs into many Arrow batches to simulate a large table."""
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
