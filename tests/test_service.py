"""Tests for the service and its topic. Each job must take effect exactly once, regardless of when the service stops."""

import threading
import time
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from loadwright import Settings, SettingsError
from loadwright.operators.control_records import RECORD_SCHEMA
from loadwright.sources.journal import Journal
from loadwright.streaming.topic import consumer_properties, from_kafka, kafka_options
from tests.helpers import (
    row_multiset,
    create_df,
    record,
    session_settings,
    step,
    write_parquet,
)


class SimulatedCrash(BaseException):
    """Simulate a process crash. Extends ``BaseException`` to bypass ``except Exception`` handlers."""


def make_insert_step(row_id: int, **members: str) -> dict[str, object]:
    return step("t", f"SELECT {row_id} AS id", **members)


def publish_records(topic_dir: Path, *records: tuple) -> None:
    write_parquet(
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet", RECORD_SCHEMA, records
    )


@pytest.fixture
def topic(tmp_path) -> Path:
    (tmp_path / "topic").mkdir()
    return tmp_path / "topic"


def test_consumer_starts_at_latest_without_auto_commit():
    assert consumer_properties(Settings({})) == {
        "auto.offset.reset": "latest",
        "enable.auto.commit": "false",
    }
    with pytest.raises(SettingsError, match="earliest or latest"):
        consumer_properties(Settings({"auto.offset.reset": "none"}))


def test_kafka_options_include_only_settings_supported_by_spark():
    settings = {
        "bootstrap.servers": "broker.invalid:9092",
        "topic.name": "control",
        "group.id": "loader",
        "topic.option.maxOffsetsPerTrigger": 500,
        "property.auto.offset.reset": "earliest",
        "property.my.property.name": "x",
        "property.key.deserializer": "ignored",
    }
    assert kafka_options(Settings(settings)) == {
        "subscribe": "control",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.group.id": "loader",
        "kafka.my.property.name": "x",
    }


def test_converts_kafka_messages_to_records_with_utc_timestamps(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        messages_df = spark.sql("""
            SELECT CAST(NULL AS binary) AS key, X'7BFF7D' AS value, 'control' AS topic, 3 AS partition, 9L AS offset,
                   TIMESTAMP '2025-01-31 23:00:00.001Z' AS timestamp
        """)
        expected_df = create_df(
            spark,
            RECORD_SCHEMA,
            [record(9, "{�}", None, 3, datetime(2025, 1, 31, 23, 0, 0, 1000))],
        )
        assert (
            from_kafka(messages_df).dtypes,
            row_multiset(from_kafka(messages_df)),
        ) == (expected_df.dtypes, row_multiset(expected_df))
